"""Exact search for the largest inner products, best first through M-trees.

One more coordinate fills every vector up to the norm of the longest, so that the largest inner
product becomes the smallest distance, for which the triangle inequality holds.

The top of the tree is a bounded number of vectors, each the centre of a region that holds the
vectors nearest to it. Regions are cut into trees of bounded size, which tasks build and store
page by page. A page holds a limited number of entries: vectors, or centres of further pages
with a radius that covers all below them. Each entry knows its distance to the centre of its
page, so most are passed over without working out their own distance.

Every query first searches the region nearest to it. The worst of its best results then rules
out the regions, pages and entries that can't hold a better one; all others are searched.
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

SCALE = 256  # steps in one
LARGEST = 1 << 21  # steps; keeps inner products exact in double precision
PAGE = 128  # entries in a page
FANOUT = 64  # pages below a page, at most
TREE_SIZE = 4096  # vectors in a tree, on average
MAX_REGIONS = 1024
QUERY_BLOCK = 4096  # queries that meet a tree in one task, on average


@dataclass
class Space:
    """Distances between vectors that are filled up to ``square``, the squared norm of the longest."""

    square: float

    def heights(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square - (vectors**2).sum(1), 0))

    def between(self, vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Distances of stored vectors to a stored one."""
        return np.sqrt(((vectors - centre) ** 2).sum(1) + (self.heights(vectors) - self.heights(centre[None])) ** 2)

    def from_query(self, squares: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distances from queries of these squared norms to stored vectors with these inner products."""
        return np.sqrt(np.maximum(squares + self.square - 2 * scores, 0))

    @property
    def slack(self) -> float:
        """More than rounding can change any distance."""
        return 1e-9 * (1 + self.square**0.5)


def tree_pages(ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray, space: Space) -> list[dict]:
    """The pages of an M-tree over ``vectors``, the root first; ``centre`` is that of the root."""
    pages: list[dict] = []

    def add(rows: np.ndarray, centre: np.ndarray) -> int:
        place = len(pages)
        pages.append({})
        far = space.between(vectors[rows], centre)
        if len(rows) <= PAGE:
            pages[place] = {"entries": vectors[rows], "to_centre": far, "radius": np.zeros(len(rows)), "below": ids[rows], "leaf": True}
            return place
        fanout = min(FANOUT, -(-2 * len(rows) // PAGE))
        centres = vectors[rows[np.linspace(0, len(rows) - 1, fanout).astype(int)]]
        home = np.stack([space.between(vectors[rows], c) for c in centres]).argmin(0)
        if (home == home[0]).all():  # copies of one vector
            home = np.arange(len(rows)) * fanout // len(rows)
        used = np.unique(home)
        groups = [rows[home == k] for k in used]
        radius = np.array([space.between(vectors[group], centres[k]).max() for k, group in zip(used, groups)])
        below = np.array([add(group, centres[k]) for k, group in zip(used, groups)])
        pages[place] = {"entries": centres[used], "to_centre": space.between(centres[used], centre), "radius": radius, "below": below, "leaf": False}
        return place

    add(np.arange(len(ids)), centre)
    return pages


def search_tree(pages: list[dict], queries: np.ndarray, own: np.ndarray, from_root: np.ndarray, k: int, least: np.ndarray, space: Space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of the ``k`` best vectors of a tree for each query, none below its score in ``least``.

    ``from_root`` holds the distances from the queries to the centre of the root, ``own`` an id
    for each to pass over. Of equal scores the smaller ids are found. The queries go through the
    tree together, page by page in the order of the closest bound; each leaves a page out once
    its own bound rules it out.
    """
    squares, least = (queries**2).sum(1), least.copy()
    scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    reach = space.from_query(squares, least) + space.slack
    todo = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)), from_root)]
    while todo:
        _, place, who, bound, far = heapq.heappop(todo)
        page, still = pages[place], bound <= reach[who]
        who, far = who[still], far[still]
        near = (np.abs(far[:, None] - page["to_centre"]) - page["radius"] <= reach[who, None]).any(0)
        products = queries[who] @ page["entries"][near].T
        below = page["below"][near]
        if page["leaf"]:
            row, column = np.nonzero((products >= least[who, None]) & (below != own[who, None]))
            better = who[np.unique(row)]
            rows = np.concatenate([who[row], np.repeat(better, k)])
            new_scores = np.concatenate([products[row, column], scores[better].ravel()])
            new_ids = np.concatenate([below[column], ids[better].ravel()])
            order = np.lexsort((new_ids, -new_scores, rows))
            best = order[np.searchsorted(rows[order], better)[:, None] + np.arange(k)]
            scores[better], ids[better] = new_scores[best], new_ids[best]
            least[better] = np.maximum(least[better], scores[better, -1])
            reach[better] = space.from_query(squares[better], least[better]) + space.slack
        else:
            away = space.from_query(squares[who, None], products)
            bounds = np.maximum(away - page["radius"][near], 0)
            for column, child in enumerate(below.tolist()):
                open_to = np.flatnonzero(bounds[:, column] <= reach[who])
                if len(open_to):
                    heapq.heappush(todo, (bounds[open_to, column].min(), child, who[open_to], bounds[open_to, column], away[open_to, column]))
    row, rank = np.nonzero(scores > -np.inf)
    return row, ids[row, rank], scores[row, rank]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


_PAGES = "region int, part int, page int, leaf boolean, entries binary, to_centre array<double>, radius array<double>, below array<long>"


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = SCALE, tree_size: int = TREE_SIZE,
) -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` vectors with the largest inner products.

    Components are rounded down to whole steps of ``1 / scale``, and scores are exact inner
    products of these steps; equal ones rank by smaller id. The result is that of comparing
    every query with every vector. A vector is no match for a query with the same id; with
    fewer than ``k`` others all are returned. Vectors that are null, empty, of another length
    than most, or hold null or non-finite components take no part, nor do rows without an id;
    of rows with the same id that with the smallest vector counts. Components beyond ``LARGEST``
    steps count as that many.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & (F.size(vector) > 0)
    steps = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), steps.alias("vector"))
        return rows.groupBy("id").agg(F.min("vector").alias("vector"))

    rows = stored(usable(vectors), "search-vectors")
    norm = F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    common = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), norm.alias("square")).orderBy(F.desc("n"), "length").first()
    if common is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    rows = rows.where(F.size("vector") == common["length"])
    asked = usable(queries).where(F.size("vector") == common["length"])
    space = Space(common["square"])
    regions = int(np.clip(common["n"] // tree_size, 1, MAX_REGIONS))
    centres = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(regions).toPandas()["vector"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = np.stack([space.between(_matrix(batch["vector"]), c) for c in centres])
                yield batch.assign(region=far.argmin(0), far=far.min(0))

    placed = stored(rows.mapInPandas(place, "id long, vector array<int>, region int, far double"), "regions")
    sizes = placed.groupBy("region").agg(F.max("far").alias("radius"), F.ceil(F.count("*") / tree_size).cast("int").alias("parts"))
    sizes = stored(sizes, "region-sizes")  # at most MAX_REGIONS rows, like all that is broadcast here
    known = sizes.toPandas().set_index("region").reindex(range(len(centres)), fill_value=0)
    radius, parts = known["radius"].to_numpy(), known["parts"].to_numpy()

    def build(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        pages = tree_pages(members["id"].to_numpy(), _matrix(members["vector"]), centres[key[0]], space)
        packed = [page | {"entries": page["entries"].astype(np.int32).tobytes(), "page": at} for at, page in enumerate(pages)]
        return pd.DataFrame(packed).assign(region=key[0], part=key[1])[["region", "part", "page", "leaf", "entries", "to_centre", "radius", "below"]]

    dealt = placed.join(F.broadcast(sizes.select("region", "parts")), "region").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    pages = stored(dealt.select("id", "vector", "region", "part").groupBy("region", "part").applyInPandas(build, _PAGES), "tree-pages")

    def search(key: tuple, asking: pd.DataFrame, stored_pages: pd.DataFrame) -> pd.DataFrame:
        tree = stored_pages.sort_values("page").to_dict("records") if len(asking) else []
        for page in tree:
            page["entries"] = np.frombuffer(page["entries"], np.int32).reshape(len(page["below"]), -1).astype(np.float64)
        if not tree:
            return pd.DataFrame({"query_id": [], id_col: [], "score": []})
        queries, own = _matrix(asking["vector"]), asking["id"].to_numpy()
        from_root = space.from_query((queries**2).sum(1), queries @ centres[key[0]])
        row, ids, scores = search_tree(tree, queries, own, from_root, k, asking["least"].to_numpy(), space)
        return pd.DataFrame({"query_id": own[row], id_col: ids, "score": scores.astype(np.int64)})

    def visit(first: bool):
        """Queries with each tree they search: those of the nearest region, or of all others in reach."""

        def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if batch.empty:
                    continue
                queries = _matrix(batch["vector"])
                squares, least = (queries**2).sum(1), batch["least"].to_numpy()
                away = np.where(parts > 0, space.from_query(squares[:, None], queries @ centres.T), np.inf)
                home = np.arange(len(centres)) == away.argmin(1)[:, None]
                in_reach = away - radius <= (space.from_query(squares, least) + space.slack)[:, None]
                row, region = np.nonzero(home if first else in_reach & (parts > 0) & ~home)
                part = np.concatenate([np.arange(parts[r]) for r in region] or [[]])
                row, region = np.repeat(row, parts[region]), np.repeat(region, parts[region])
                yield batch.iloc[row].assign(region=region, part=part)

        return trees

    def searched(asking: DataFrame, first: bool) -> DataFrame:
        name = "first" if first else "further"
        asking = stored(asking.mapInPandas(visit(first), "id long, vector array<int>, least double, region int, part int"), f"{name}-visits")
        blocks = asking.where("part = 0").groupBy("region").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks"))
        blocks = F.broadcast(stored(blocks, f"{name}-blocks"))
        asking = asking.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")
        copies = pages.join(blocks, "region").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        meeting = ["region", "part", "block"]
        found = asking.groupBy(*meeting).cogroup(copies.groupBy(*meeting)).applyInPandas(search, f"query_id long, {id_col} long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
        return stored(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), f"{name}-results")

    near = searched(asked.withColumn("least", F.lit(float("-inf"))), first=True)
    limits = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    further = searched(asked.join(limits, "id", "left").select("id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")), first=False)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    ranked = near.union(further).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), id_col, "score")
