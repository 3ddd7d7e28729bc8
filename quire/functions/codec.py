"""Column builders for digests, surrogate keys, integer cleaning, binary ints and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import CONTROL_OR_SPACE_CLASS

# Pattern of a creation time as the posts table stores it.
STRICT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fingerprint(c: Column | str) -> Column:
    """Lowercase hex MD5 of a string's UTF-8 bytes, or of raw bytes."""
    return F.md5(_col(c))


def pipe_joined(*cols: Column | str) -> Column:
    """Join fields with '|', adding the pipe only after a non-empty prefix.

    A null field contributes the text ``null``. So (a, b) gives ``a|b``, (empty, a)
    gives ``a`` and (a, empty) gives ``a|``.
    """
    fields = F.array(*[F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols])
    return F.aggregate(
        fields,
        F.lit(""),
        lambda acc, x: F.when(acc == "", x).otherwise(F.concat(acc, F.lit("|"), x)),
    )


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the pipe-joined fields, as lowercase hex."""
    return F.md5(pipe_joined(*cols))


def clean_int(c: Column | str) -> Column:
    """Text to a 32-bit int; blank, malformed or overflowing text gives 0.

    Leading and trailing code points up to U+0020 are removed; then only an optional
    sign and ASCII digits are accepted.
    """
    trimmed = F.regexp_replace(
        _col(c), rf"^{CONTROL_OR_SPACE_CLASS}+|{CONTROL_OR_SPACE_CLASS}+\z", ""
    )
    valid = trimmed.rlike(r"^[+-]?[0-9]+\z")
    return F.coalesce(F.when(valid, trimmed.try_cast("int")), F.lit(0))


def decode_int32(c: Column | str) -> Column:
    """First four bytes as a signed big-endian int; fewer than four bytes fail the job."""
    b = _col(c)
    unsigned = F.conv(F.hex(F.substring(b, 1, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned).cast("int")
    return F.when(
        F.octet_length(b) < 4,
        F.raise_error(F.lit("binary int cell holds fewer than four bytes")),
    ).otherwise(signed)


def key_suffix(c: Column | str) -> Column:
    """Text after the first '_' of a key, or the whole key when it has none."""
    k = _col(c)
    return F.substring(k, F.instr(k, "_") + 1, 2**31 - 1)


def parse_strict_time(c: Column | str, zone: str = "UTC") -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` in ``zone``; any other form or a missing local time is null.

    A value is accepted only if formatting the instant back in the zone gives the same
    text, which rules out impossible dates and clock times skipped by the zone.
    """
    text = _col(c)
    parts = [F.regexp_extract(text, STRICT_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    y, mo, d, h, mi, s = parts
    in_zone = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit(zone))
    as_utc = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    wall_clock_kept = F.unix_micros(F.from_utc_timestamp(in_zone, zone)) == F.unix_micros(as_utc)
    ok = text.rlike(STRICT_TIME_PATTERN) & (s < 60) & wall_clock_kept
    return F.when(ok, in_zone)
