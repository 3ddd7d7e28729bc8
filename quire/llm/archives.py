"""Web archives (WARC 1.1): writing pages as records and putting them together again.

Files are written by Spark's text writer with the record end as line separator, so they
reach any store Spark writes to. A record whose block is longer than ``segment_bytes`` is
cut into a first record and continuations, which may be read from any file and in any
order. Equal payloads are stored once; other captures of them are revisit records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.stored import stored

RECORD_END = "\r\n\r\n"
REVISIT_BYTES = 1000
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
RECORDS_PER_FILE = 1 << 12
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if len(part) != size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response, with chunked framing taken away."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = head.lower().replace(b" ", b"").split(b"\r\n")
    return dechunked(body) if b"transfer-encoding:chunked" in fields else body


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one capture: a revisit, or a response and its continuations."""
    uri = "".join(url.split()) if url else None
    fields = {"WARC-Record-ID": f"<{name}>", "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", fields | {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": profile}, HTTP_HEAD + b"\r\n")
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record("response", fields, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, at in enumerate(starts, 1):
        part = {"WARC-Segment-Number": number}
        if number > 1:
            fields = {"WARC-Record-ID": f"<{name}:segment:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": f"<{name}>"}
        if number == len(starts):
            part["WARC-Segment-Total-Length"] = len(block)
        yield _record("response" if number == 1 else "continuation", fields | part, block[at : at + segment_bytes])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write each row of ``pages`` as a capture into gzip-compressed archives in ``folder``.

    The payload is the page in UTF-8; null counts as empty. Of pages with equal payloads of
    1,000 bytes or more, the one with the largest id is stored and the others revisit it.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    captures = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.cast("binary").alias("payload"))
    captures = captures.withColumn("digest", F.sha1("payload"))
    long = captures.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
    repeated = long.agg(F.max("id").alias("stored_as"), F.count("*").alias("n")).where("n > 1 and stored_as is not null")
    repeated = stored(repeated.select(F.col("digest").alias("of"), "stored_as"), "repeated-payloads")
    name = lambda key: F.concat(F.lit("urn:capture:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), F.col("digest"))
    captures = captures.join(repeated, F.col("digest") == F.col("of"), "left").select(
        name(F.col("id")).alias("name"), "url", "digest", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("stored_as")) & F.col("stored_as").isNotNull(), name(F.col("stored_as"))).alias("refers_to"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["name"], batch["url"], batch["payload"], batch["digest"], batch["refers_to"])
            made = [r for n, u, p, d, to in rows for r in page_records(n, u, p, d, to, date, segment_bytes)]
            yield pd.DataFrame({"record": made})

    lines = captures.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
    options = {"lineSep": RECORD_END, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    lines.write.options(**options).text(folder)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record, found by the stated lengths.

    Where no record starts, the next one is looked for; what a cut archive still holds is read.
    """
    data = _unpacked(archive)
    at = 0 if data.startswith(b"WARC/") else data.find(b"\nWARC/") + 1 or len(data)
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        _, *lines = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = fields.get("content-length", "")
        if end >= 0 and size.isdecimal():
            yield fields, data[end + 4 : end + 4 + int(size)]
            at = end + 4 + int(size) + len(RECORD_END)
        else:
            at += 1
        if not data.startswith(b"WARC/", at):
            at = data.find(b"\nWARC/", at) + 1 or len(data)


def _unpacked(archive: bytes) -> bytes:
    """The archive without its gzip compression, as far as it can be read."""
    parts = []
    while archive[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(wbits=31)
        try:
            parts.append(member.decompress(archive))
        except zlib.error:
            break
        archive = member.unused_data
    return b"".join(parts) if parts else archive


def _assembled(segments: list) -> tuple[bytes | None, str | None]:
    """(payload, fault) of a capture from its segments in any order; a fault leaves no payload."""
    parts = {s["number"]: s for s in segments}
    block = b"".join(parts[n]["block"] for n in sorted(parts))
    total = next((s["total"] for s in parts.values() if s["total"] is not None and s["total"] == s["total"]), None)
    if sorted(parts) != list(range(1, len(parts) + 1)) or total is None and parts[1]["segmented"]:
        return None, "a segment is missing"
    if total is not None and total != len(block):
        return None, "the segments don't add up to the stated length"
    try:
        return http_payload(block), None
    except ValueError:
        return None, "the chunked framing is broken"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each capture in the archives below ``folder``.

    Columns: ``name`` (record id), ``url``, ``record_type``, ``refers_to`` (record id or
    null), ``stated_digest``, ``payload`` and ``fault``. The payload is null for a revisit and
    for a damaged capture, of which ``fault`` says what is wrong. Captures stored twice under
    one id are returned twice, records without a type or id are passed over.
    """
    schema = ("name string, type string, url string, refers_to string, stated_digest string, "
              "segment struct<number int, total long, segmented boolean, block binary>")

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for f, block in parse_records(archive):
                    if f.get("warc-type") not in ("response", "revisit", "continuation") or "warc-record-id" not in f:
                        continue
                    total, number = (int(f[k]) if f.get(k, "").isdecimal() else None for k in ("warc-segment-total-length", "warc-segment-number"))
                    segment = {"number": number or 1, "total": total, "segmented": number is not None, "block": block}
                    name = f.get("warc-segment-origin-id", f["warc-record-id"])
                    rows.append((name.strip("<>"), f["warc-type"], f.get("warc-target-uri"), f.get("warc-refers-to", "").strip("<>") or None,
                                 f.get("warc-payload-digest"), segment))
                yield pd.DataFrame(rows, columns=["name", "type", "url", "refers_to", "stated_digest", "segment"])

    @F.pandas_udf("payload binary, fault string")
    def assembled(segments: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_assembled(s) for s in segments], columns=["payload", "fault"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    first = F.col("type") != "continuation"
    captures = files.mapInPandas(parsed, schema).groupBy("name").agg(
        F.max(F.when(first, F.col("type"))).alias("record_type"), F.max("url").alias("url"), F.max("refers_to").alias("refers_to"),
        F.max("stated_digest").alias("stated_digest"), F.count_if(first).alias("copies"), F.collect_list("segment").alias("segments"),
    )
    captures = captures.withColumn("whole", assembled("segments"))
    response = F.coalesce(F.col("record_type"), F.lit("response")) == "response"
    captures = captures.withColumn("payload", F.when(response, F.col("whole.payload"))).withColumn("fault", F.when(response, F.col("whole.fault")))
    return captures.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)).cast("int")))).select(
        "name", "url", "record_type", "refers_to", "stated_digest", "payload", "fault"
    )


def capture_report(captures: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every capture read.

    Length and SHA-1 are those of the payload itself; a revisit has those of the capture it
    refers to.
    """
    key = lambda c: F.split_part(c, F.lit(":"), F.lit(3)).try_cast("long")
    read = captures.select("name", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest"))
    read = stored(read, "captures")
    full = stored(read.where("record_type = 'response'").groupBy(F.col("name").alias("target")).agg(
        F.first("bytes").alias("full_bytes"), F.first("digest").alias("full_digest")
    ), "full-payloads")
    return read.join(full, F.col("refers_to") == F.col("target"), "left").select(
        key(F.col("name")).alias("page_id"), F.coalesce("bytes", "full_bytes").alias("payload_bytes"),
        F.coalesce("digest", "full_digest").alias("payload_digest"), "record_type", key(F.col("refers_to")).alias("refers_to"),
    )
