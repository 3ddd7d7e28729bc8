"""Connected components of a link table, by rounds of joins and aggregations.

Each round turns every node towards the smallest node among its neighbours: first larger
neighbours are linked to that minimum (large star), then smaller ones (small star). Links
never outnumber those of the round before, components end up as stars around their
smallest node, and the number of rounds grows with the logarithm of their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.stored import stored


def _linked_to_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over rows (node, other) with node > other."""
    around = links.select("node", "other")
    if larger:
        around = around.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = around.join(smallest, "node")
    if larger:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = moved.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            smallest.select("node", F.col("least").alias("other"))
        )
    return moved.where(F.col("node") != F.col("other")).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``component`` is the smallest node reachable over the links in columns ``a`` and
    ``b``. Links of a node to itself and links with a null end are ignored.
    """
    now = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    ).distinct()
    now, before = stored(now, "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select("node", F.col("other").alias("component"))
        now, before = stored(_linked_to_minimum(_linked_to_minimum(now, True), False), "links"), mark
