"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Equal fingerprints are merged first, so thousands of copies cost as much as one text in
the search; the rest meet through vantage-point trees, and linked texts form groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import components
from quire.llm.simhash import fingerprint
from quire.llm.stored import stored
from quire.llm.vantage import near_links

WIDTH = 4
MAX_DISTANCE = 4


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, max_distance: int) -> DataFrame:
    """(id, text_key, bits, first) for every row; ``first`` is the row its group is known by."""
    prints = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), fingerprint(F.col(text_col), width).alias("bits")
    )
    prints = stored(prints, "fingerprints")
    order = F.struct(F.col("id").isNull().alias("nameless"), "id", "text_key")
    distinct = stored(prints.groupBy("bits").agg(F.min(order).alias("first")), "distinct")
    links = near_links(distinct.select("bits"), max_distance)
    group = components(links, "a", "b").withColumnRenamed("node", "bits")
    grouped = distinct.join(group, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.select("bits", "component").join(firsts, "component").select("bits", "first")
    return prints.join(named, "bits")


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Texts are linked if their fingerprints over ``width``-word shingles differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over such links,
    the row's own included. Null and empty texts have fingerprint zero and are linked like
    others. Rows without an id get the id of their group, null if it has none. Repeated
    rows are returned as often as they occur.
    """
    rows = _grouped(docs, id_col, text_col, width, max_distance)
    printed = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return rows.select(F.col("id").alias(id_col), printed, F.col("first.id").alias("component_id"))


def without_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    A row that is repeated with the same id and text stays once. Rows without an id count
    as the largest.
    """
    rows = _grouped(docs, id_col, text_col, width, max_distance)
    mine = F.struct(F.col("id").isNull().alias("nameless"), "id", "text_key")
    copies = stored(rows.where(mine != F.col("first")).select(F.struct("id", "text_key").alias("key")).distinct(), "copies")
    # One key of exactly the same type, in which null ids are equal, for both steps: the texts are shuffled once.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")).cast(copies.schema["key"].dataType)
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return keyed.join(copies, "key", "left_anti").dropDuplicates(["key"]).select("row.*")
