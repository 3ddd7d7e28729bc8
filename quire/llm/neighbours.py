"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are clustered around centroids fitted on a bounded sample, and every vector is
written to the list of its nearest centroid and, near a boundary, to those of others
almost as near. A query walks a graph of the centroids that every task holds in memory and
takes all lists whose centroids are at most ``ratio`` times as far as the nearest, and the next
nearest ones as long as these hold too few vectors. The ratio is
measured: a few queries are answered exactly first, and it is set so that the wanted share
of their neighbours is found. Long lists are split into parts that different tasks search.

The largest inner product becomes the smallest distance by one more coordinate, which
fills every vector up to the norm of the longest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.stored import stored

LIST_SIZE = 8192  # vectors aimed at in a list, and at most in a part of one
MAX_LISTS = 4096
SAMPLE_PER_LIST = 16  # vectors for each centroid, to fit it on
LLOYD_STEPS = 10
DEGREE = 16  # links of each centroid in the graph
QUERY_BLOCK = 1 << 16  # queries that meet a list in one task, on average
CELLS = 1 << 22  # inner products held at a time
COPIES = 2  # lists a vector may be in
BOUNDARY = 1.03  # times the distance to the nearest centroid
PROBES = 64  # queries answered exactly to measure the ratio
RECALL = 0.97


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _nearest(points: np.ndarray, centroids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(centroids, distances) of the ``k`` nearest to each point, worked out for some points at a time."""
    step, found = max(1, CELLS // len(centroids)), []
    for at in range(0, len(points), step):
        distance = _distances(points[at : at + step], centroids)
        order = distance.argsort(1, kind="stable")[:, :k]
        found.append((order, np.take_along_axis(distance, order, 1)))
    return np.concatenate([order for order, _ in found]), np.concatenate([far for _, far in found])


@dataclass
class ListIndex:
    """Centroids of the posting lists, the graph that links them, and the longest norm."""

    centroids: np.ndarray
    links: np.ndarray
    norm: float
    ratio: float = 1.0
    sizes: np.ndarray | None = None  # vectors nearest to each centroid, so that copies count once

    @classmethod
    def fit(cls, vectors: np.ndarray, lists: int, norm: float) -> ListIndex:
        index = cls(np.empty(0), np.empty(0), norm)
        points = index.lifted(vectors)
        rng = np.random.default_rng(0)
        centroids = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(LLOYD_STEPS):
            nearest = _nearest(points, centroids, 1)[0][:, 0]
            sums, sizes = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
            np.add.at(sums, nearest, points)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        near = _nearest(centroids, centroids, DEGREE + 1)[0][:, 1:]
        ring = np.roll(np.arange(len(centroids)), 1)[:, None]  # keeps the graph in one piece
        index.centroids, index.links = centroids, np.hstack([near, ring])
        return index

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.norm**2 - (vectors**2).sum(1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, list) for each list that each vector is written to."""
        order, far = _nearest(self.lifted(vectors), self.centroids, COPIES)
        row, rank = np.nonzero(far <= BOUNDARY * far[:, :1])
        return row, order[row, rank]

    def seen_from(self, query: np.ndarray) -> np.ndarray:
        """Distances from the query to all centroids, the query scaled to the longest norm."""
        return _distances(self._aim(query), self.centroids)[0]

    def _aim(self, query: np.ndarray) -> np.ndarray:
        return np.append(query * (self.norm / np.linalg.norm(query)), 0.0)[None]

    def lists_for(self, query: np.ndarray, k: int) -> list[int]:
        """Lists that hold more than ``k`` different vectors, if there are so many: the near ones and the next."""
        chosen = self._near_lists(query)
        held = self.sizes[chosen].sum()
        if held <= k:
            for node in self.seen_from(query).argsort(kind="stable").tolist():
                if held > k:
                    break
                if node not in chosen:
                    chosen.append(node)
                    held += self.sizes[node]
        return chosen

    def _near_lists(self, query: np.ndarray) -> list[int]:
        """Lists at most ``ratio`` times as far as the nearest, found by walking the graph."""
        aim, seen, reached, todo, best = self._aim(query), {0}, {}, [], np.inf
        fresh = np.array([0])
        while True:
            for node, far in zip(fresh.tolist(), _distances(aim, self.centroids[fresh])[0].tolist()):
                reached[node] = far
                heapq.heappush(todo, (far, node))
                best = min(best, far)
            # Nodes a little beyond the limit are walked too: lists behind them may be near.
            if not todo or todo[0][0] > 1.2 * self.ratio * best and len(reached) > 4 * DEGREE:
                return [node for node, far in reached.items() if far <= self.ratio * best]
            node = heapq.heappop(todo)[1]
            fresh = np.array([n for n in dict.fromkeys(self.links[node].tolist()) if n not in seen], np.int64)
            seen.update(fresh.tolist())


def _best(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, vector position, score) of each query's ``k`` best, ties to smaller ids."""
    rows, places, scores = [], [], []
    nth = len(ids) - min(k, len(ids))
    step = max(1, CELLS // len(ids))
    for at in range(0, len(queries), step):
        products = queries[at : at + step] @ vectors.T
        products[own[at : at + step, None] == ids[None]] = -np.inf
        limits = np.partition(products, nth, axis=1)[:, nth]
        for q, (row, limit) in enumerate(zip(products, limits), at):
            # Rounding may differ between equal vectors here, so ties are settled on exact scores.
            near = np.flatnonzero((row > -np.inf) & (row >= limit - 1e-9 * min(abs(limit), 1e300)))
            exact = (vectors[near] * queries[q]).sum(1)
            order = np.lexsort((ids[near], -exact))[:k]
            rows.append(np.full(len(order), q))
            places.append(near[order])
            scores.append(exact[order])
    return np.concatenate(rows), np.concatenate(places), np.concatenate(scores)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _measured_ratio(index: ListIndex, rows: DataFrame, probes: pd.DataFrame, k: int) -> float:
    """The ratio at which the wanted share of the probes' exact neighbours lies in chosen lists."""
    queries, own = _matrix(probes["vector"]), probes["id"].to_numpy()

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame({"query": [], "score": [], "id": [], "vector": []})
        for batch in batches:
            q, at, score = _best(queries, own, batch["id"].to_numpy(), _matrix(batch["vector"]), k)
            new = pd.DataFrame({"query": q, "score": score, "id": batch["id"].to_numpy()[at], "vector": batch["vector"].to_numpy()[at]})
            found = new if found.empty else pd.concat([found, new])
            found = found.sort_values(["score", "id"], ascending=[False, True]).groupby("query").head(k)
        yield found

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    nearest = rows.mapInPandas(exact, "query long, score double, id long, vector array<double>")
    nearest = nearest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toPandas()
    if nearest.empty:
        return 1.0
    position, home = index.homes(_matrix(nearest["vector"]))
    seen = np.stack([index.seen_from(q) for q in queries])
    needed = seen[nearest["query"].to_numpy(np.int64)[position], home] / seen.min(1)[nearest["query"].to_numpy(np.int64)[position]]
    return float(np.quantile(pd.Series(needed).groupby(position).min(), RECALL)) + 1e-9


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", list_size: int = LIST_SIZE) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors found with the largest inner products.

    Scores are inner products of the original vectors in double precision; equal ones rank
    by smaller id. A vector is no neighbour of a query with the same id. Vectors that are
    null, zero, of another length than most, or hold null or non-finite components take no
    part, nor do rows without an id; rows repeated with one id count once. With fewer than
    ``k`` candidates all that are found are returned.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))

    rows = stored(usable(vectors).dropDuplicates(["id"]), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).alias("norm")
    )
    common = lengths.orderBy(F.desc("n"), "length").first()
    answer = f"query_id long, rank int, {id_col} long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], answer)
    rows = rows.where(F.size("vector") == common["length"])
    asked = usable(queries).where(F.size("vector") == common["length"]).dropDuplicates(["id"])

    lists = int(np.clip(common["n"] // list_size, 1, MAX_LISTS))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(draw < SAMPLE_PER_LIST * max(lists, 64) / common["n"]).select("vector").toPandas()["vector"]
    sample = _matrix(sample if len(sample) else rows.limit(1).toPandas()["vector"])
    index = ListIndex.fit(sample, lists, common["norm"])
    probes = asked.orderBy(F.xxhash64("id")).limit(PROBES).toPandas()
    if len(probes):
        index.ratio = _measured_ratio(index, rows, probes, k)
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, home = shared.value.homes(_matrix(batch["vector"]))
            yield batch.iloc[row].assign(list=home, nearest=np.diff(row, prepend=-1) > 0)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = [filled.value.lists_for(q, k) for q in _matrix(batch["vector"])]
            yield batch.assign(list=chosen).explode("list").astype({"list": "int64"})

    def search(asking: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or listed.empty:
            return pd.DataFrame({"query_id": [], id_col: [], "score": []})
        ids, own = listed["id"].to_numpy(), asking["id"].to_numpy()
        q, at, score = _best(_matrix(asking["vector"]), own, ids, _matrix(listed["vector"]), k)
        return pd.DataFrame({"query_id": own[q], id_col: ids[at], "score": score})

    schema = "id long, vector array<double>, list long"
    postings = stored(rows.mapInPandas(post, f"{schema}, nearest boolean"), "postings")
    sizes = postings.where("nearest").groupBy("list").count().toPandas()  # at most MAX_LISTS rows
    index.sizes = np.bincount(sizes["list"], sizes["count"], len(index.centroids))
    filled = vectors.sparkSession.sparkContext.broadcast(index)
    postings = postings.drop("nearest")
    # A list is cut into parts by its length, and copied once for every block of its own queries.
    asking = stored(asked.mapInPandas(ask, schema), "asked-lists")
    blocks = asking.groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks"))
    parts = postings.groupBy("list").agg(F.ceil(F.count("*") / list_size).cast("int").alias("parts"))
    meetings = F.broadcast(stored(parts.join(blocks, "list"), "list-meetings"))  # at most MAX_LISTS rows
    part, block = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.pmod(F.xxhash64("id"), "blocks").cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    listed = postings.join(meetings, "list").withColumn("part", part).withColumn("block", every("blocks")).drop("parts", "blocks")
    asking = asking.join(meetings, "list").withColumn("block", block).withColumn("part", every("parts")).drop("parts", "blocks")
    meeting = ["list", "part", "block"]
    found = asking.groupBy(*meeting).cogroup(listed.groupBy(*meeting)).applyInPandas(
        search, f"query_id long, {id_col} long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), id_col, "score")
