"""How far the sources of each language differ in their words, and the words that set each apart.

Texts are indexed in a single pass: a task counts terms in memory until its postings fill
the space they may take, writes them out as a run sorted by term, and starts anew. The runs
meet in shards by the hash of the term, where Spark merges them in order and adds up equal
entries.

Every source and language gives each kept term a smoothed weight in billionths. Two sources
are as far apart as their weights for all kept terms together. Most terms are missing from
most sources, so a pair starts from the distance of two sources without any term, which
follows from their sizes alone. That is corrected for the terms one of the two holds, told by
how many terms a source holds how often, and then, in a stream over the shards, for the terms
that both hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.stored import stored

MIN_DOCS = 30
SMOOTHING = 5
TOP_TERMS = 50
BLOCK_POSTINGS = 1 << 19  # (language, source, term) entries that a task holds before it writes a run

#: Letters A-Z in lower case; a-z and all bytes of other scripts as they are; anything else separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_RUN = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters and characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split()


def _sorted_run(counts: dict, docs: dict) -> Iterator[pa.RecordBatch]:
    rows = sorted((lang, term, source) for (lang, source), held in docs.items() for term in held)
    columns = [*zip(*rows)] or [(), (), ()]
    n = [counts[lang, source][term] for lang, term, source in rows]
    in_docs = [docs[lang, source][term] for lang, term, source in rows]
    texts = [pa.array(c, pa.binary()).cast(pa.string()) for c in columns]
    yield from pa.Table.from_arrays([*texts, pa.array(n, pa.int64()), pa.array(in_docs, pa.int64())], schema=_RUN).to_batches(1 << 16)


def _index(block_postings: int):
    """(lang, term, source, n, docs) in sorted runs; a row without a term counts the documents of its source."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for text, lang, source in zip(*(column.cast(pa.binary()).to_pylist() for column in batch.columns)):
                terms, of_docs = terms_of(text), docs[lang, source]
                held -= len(of_docs)
                counts[lang, source].update(terms)
                of_docs.update({b"", *terms})
                held += len(of_docs)
                if held >= block_postings:
                    yield from _sorted_run(counts, docs)
                    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from _sorted_run(counts, docs)

    return runs


def term_frequencies(docs: DataFrame, min_docs: int, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """(lang, term, source, n, n_lang, first): counts of the terms in ``min_docs`` documents of their language.

    ``docs`` has the columns text, lang and source, without nulls. ``first`` is 1 in one row of
    each term and 0 in the others. Every source also has a row with an empty term.
    """
    runs = docs.select("text", "lang", "source").mapInArrow(_index(block_postings), "lang string, term string, source string, n long, docs long")
    merged = runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    whole = merged.select(
        "lang", "term", "source", "n", F.sum("n").over(of_term).alias("n_lang"), F.sum("docs").over(of_term).alias("docs"),
        (F.row_number().over(of_term.orderBy("source")) == 1).cast("int").alias("first"),
    )
    return whole.where((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs")


def _weight(n: str, total: str) -> Column:
    """Share of a term in billionths, rounded down, and one more; null for a language without kept terms."""
    return F.expr(f"1 + (1000000000BD * ({n} + {SMOOTHING})) div nullif({total} + {SMOOTHING} * kept, 0)")


def _corrections(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums for each two sources over the terms that both hold, of rows sorted by term and source."""
    term = rows["term"].to_numpy()
    lang, source = rows["lang"].to_numpy(), rows["source"].to_numpy()
    p, base = rows["p"].to_numpy(np.int64), rows["base"].to_numpy(np.int64)
    group = np.cumsum(np.append(False, (term[1:] != term[:-1]) | (lang[1:] != lang[:-1])))
    parts = []
    for apart in range(1, int(np.bincount(group).max())):
        a = np.flatnonzero(group[apart:] == group[:-apart])
        b = a + apart
        far = np.abs(p[a] - p[b]) - np.abs(p[a] - base[b]) - np.abs(p[b] - base[a]) + np.abs(base[a] - base[b])
        parts.append(pd.DataFrame({"lang": lang[a], "source": source[a], "item": source[b], "value": far}))
    found = pd.concat(parts) if parts else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
    return found.groupby(["lang", "source", "item"], as_index=False)["value"].sum()


def _held_by_both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Corrections batch by batch; the rows of a batch's last term wait for the next batch."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (rows["term"] == rows["term"].iloc[-1]) & (rows["lang"] == rows["lang"].iloc[-1]) if len(rows) else None
        rest = rows if last is None else rows[last]
        if last is not None and not last.all():
            yield _corrections(rows[~last])
    if rest is not None and len(rest):
        yield _corrections(rest)


def _pair_distances(weights: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("other"))
    none_held = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    none_held = none_held.select("lang", "source", "item", F.coalesce(F.col("kept") * F.abs(F.col("base") - F.col("other")), F.lit(0)).alias("value"))

    # Sources hold thousands of terms, but only at a few different weights.
    heights = weights.groupBy("lang", "source", "base", "p").agg(F.count("*").alias("terms")).join(other, "lang")
    change = F.col("terms") * (F.abs(F.col("p") - F.col("other")) - F.abs(F.col("base") - F.col("other")))
    one_holds = heights.where(F.col("source") != F.col("item")).groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))

    rows = weights.select("lang", "term", "source", "p", "base").repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    both_hold = rows.mapInPandas(_held_by_both, "lang string, source string, item string, value long")
    both_hold = both_hold.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    both_ways = one_holds.union(both_hold)
    both_ways = both_ways.union(both_ways.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return none_held.union(both_ways).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    In part ``pair`` the items are the other sources of the language, farthest first, with the
    sum of all differences in weight, in billionths. In part ``term`` they are the
    ``top_terms`` terms that the source uses most beyond their weight in the language. Equal
    values rank by item in byte order. Terms are runs of letters and of characters beyond
    ASCII, A-Z in lower case; kept are those in at least ``min_docs`` documents of the language.

    Null texts, languages and sources count as empty ones, and repeated rows as often as they
    occur. A source without terms is compared like others; in a language without kept terms all
    distances are 0. Counts are exact over all rows, and so are the weights.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    found = stored(term_frequencies(texts, min_docs, block_postings), "term-frequencies")
    langs = found.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum(F.when(F.col("term") != "", F.col("first")).otherwise(0)).alias("kept"))
    groups = found.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    groups = stored(groups.withColumn("base", _weight("0", "total")), "source-totals")
    weights = found.where(F.col("term") != "").join(groups, ["lang", "source"])
    weights = stored(weights.select("lang", "term", "source", "base", _weight("n", "total").alias("p"), _weight("n_lang", "lang_total").alias("q")), "term-weights")

    terms = weights.where(F.col("p") > F.col("q")).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    pairs = _pair_distances(weights, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(terms).where(F.col("rank") <= top_terms).union(ranked(pairs))
