"""All pairs of 64-bit fingerprints within a few differing bits, by vantage-point trees.

Two fingerprints that differ in at most ``d`` bits differ in at most one bit in one of
``d // 2 + 1`` bit blocks. Each block gets a vantage-point tree: a node splits the blocks
by their Hamming distance to a vantage value, at the median. By the triangle inequality a
value one bit away lies on the same side unless its distance is next to the boundary, so
a fingerprint has one home leaf and visits the few leaves whose bounds its ball overlaps.

The trees are shaped by a bounded sample. They only decide where fingerprints meet; which
pairs are found doesn't depend on them. Every leaf is matched exactly in one task, in
slices if many fingerprints live there, and reports each fingerprint's leader in that leaf
instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.stored import stored

SAMPLE = 1 << 16  # fingerprints that shape the trees
LEAF = 512  # fingerprints aimed at in a leaf
SLICE = 1 << 13  # home fingerprints matched by one task
CELLS = 1 << 22  # distances computed at a time


@dataclass
class VantageTree:
    """Nodes in order of creation; a leaf has radius -1 and its number in ``low``."""

    vantage: list[int] = field(default_factory=list)
    radius: list[int] = field(default_factory=list)
    low: list[int] = field(default_factory=list)
    high: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def over(cls, values: np.ndarray, leaf_size: float) -> VantageTree:
        tree = cls()
        tree._grow(np.sort(values), leaf_size, np.random.default_rng(0))
        return tree

    def _grow(self, values: np.ndarray, leaf_size: float, rng: np.random.Generator) -> int:
        at = len(self.vantage)
        for column in (self.vantage, self.radius, self.low, self.high):
            column.append(-1)
        if len(values) > max(1, leaf_size) and values[0] != values[-1]:
            vantage = values[rng.integers(len(values))]
            distance = np.bitwise_count(values ^ vantage)
            radius = min(int(np.median(distance)), int(distance.max()) - 1)
            near = distance <= radius
            self.vantage[at], self.radius[at] = int(vantage), radius
            self.low[at] = self._grow(values[near], leaf_size, rng)
            self.high[at] = self._grow(values[~near], leaf_size, rng)
        else:
            self.low[at], self.leaves = self.leaves, self.leaves + 1
        return at

    def visits(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, leaf, home): leaves that hold anything within ``reach`` of each value.

        Of two leaves whose values may match, only the one with the larger number is
        visited from the other, so no pair meets twice.
        """
        homes = np.zeros(len(values), np.int64)
        found: list[tuple[np.ndarray, int]] = []
        todo = [(0, np.arange(len(values)), np.ones(len(values), bool))]
        while todo:
            node, rows, home = todo.pop()
            if not len(rows):
                continue
            if self.radius[node] < 0:
                homes[rows[home]] = self.low[node]
                found.append((rows, self.low[node]))
                continue
            distance = np.bitwise_count(values[rows] ^ np.uint64(self.vantage[node])).astype(np.int64)
            near = distance <= self.radius[node]
            low, high = distance - reach <= self.radius[node], distance + reach > self.radius[node]
            todo.append((self.low[node], rows[low], (home & near)[low]))
            todo.append((self.high[node], rows[high], (home & ~near)[high]))
        rows = np.concatenate([r for r, _ in found]) if found else np.empty(0, np.int64)
        leaf = np.repeat([n for _, n in found], [len(r) for r, _ in found]) if found else np.empty(0, np.int64)
        keep = leaf >= homes[rows]
        return rows[keep], leaf[keep], (leaf == homes[rows])[keep]


def leaders(bits: np.ndarray, homes: np.ndarray, max_distance: int) -> np.ndarray:
    """For each position the smallest position it is linked to, directly or not.

    Links join a position in ``homes`` with any other one at most ``max_distance`` away.
    """
    lead = np.arange(len(bits))
    step = max(1, CELLS // max(1, len(bits)))
    for at in range(0, len(homes), step):
        some = homes[at : at + step]
        i, j = np.nonzero(np.bitwise_count(bits[some, None] ^ bits[None]) <= max_distance)
        i = some[i]
        while True:
            least = np.minimum(lead[i], lead[j])
            before = lead.copy()
            for ends in (i, j, before[i], before[j]):
                np.minimum.at(lead, ends, least)
            lead = lead[lead]
            if np.array_equal(lead, before):
                break
    return lead


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` has one row for each different fingerprint, a signed 64-bit integer ``bits``.
    Pairs within the distance are connected by the links returned, each of which stands for
    such a pair or a chain of them.
    """
    parts = max_distance // 2 + 1
    reach = max_distance // parts
    edges = [64 * k // parts for k in range(parts + 1)]
    total = prints.count()
    draw = F.pmod(F.xxhash64("bits"), F.lit(1 << 30))
    sample = prints.where(draw < int((1 << 30) * min(1.0, SAMPLE / max(1, total)))).select("bits").toPandas()["bits"]
    sample = sample.to_numpy(np.int64).view(np.uint64)

    def block(bits: np.ndarray, k: int) -> np.ndarray:
        return (bits >> np.uint64(edges[k])) & np.uint64((1 << (edges[k + 1] - edges[k])) - 1)

    trees = [VantageTree.over(block(sample, k), LEAF * len(sample) / max(1, total)) for k in range(parts)]
    shared = prints.sparkSession.sparkContext.broadcast(trees)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["bits"].to_numpy(np.int64)
            for k, tree in enumerate(shared.value):
                rows, leaf, home = tree.visits(block(bits.view(np.uint64), k), reach)
                yield pd.DataFrame({"part": k, "leaf": leaf, "home": home, "bits": bits[rows]})

    def match(group: pd.DataFrame) -> pd.DataFrame:
        bits = group["bits"].to_numpy(np.int64)
        lead = leaders(bits.view(np.uint64), np.flatnonzero(group["home"]), max_distance)
        linked = lead != np.arange(len(lead))
        return pd.DataFrame({"a": bits[linked], "b": bits[lead[linked]]})

    sent = stored(prints.mapInPandas(send, "part int, leaf long, home boolean, bits long"), "leaves")
    crowded = sent.where("home").groupBy("part", "leaf").count().where(F.col("count") > SLICE)
    slices = crowded.select("part", "leaf", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    # In a crowded leaf each slice of the home rows meets all rows of the leaf.
    dealt = sent.join(slices, ["part", "leaf"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    dealt = dealt.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    own = F.pmod(F.xxhash64("bits"), F.col("slices")) == F.col("slice")
    dealt = dealt.select("part", "leaf", "slice", (F.col("home") & own).alias("home"), "bits")
    return dealt.groupBy("part", "leaf", "slice").applyInPandas(match, "a long, b long")
