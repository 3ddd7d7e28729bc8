"""Exact vector search and vector codes against plain comparisons; all vectors are made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from quire.llm import metric_tree
from quire.llm.metric_tree import Space, largest_products, search_tree, tree_pages
from quire.llm.vector_codes import Codebooks, encoded, fit_codebooks, in_steps, nearest_entries, vector_codes

ODD = [(9000, None), (9001, [float("nan")] * 6), (9002, [1.0, None] * 3), (9003, [1.0]), (9004, []), (None, [0.5] * 6), (9050, [0.0] * 6)]
SCHEMA = "vec_id long, embedding array<double>, label int, id long"


def made_vectors(spark, n: int, copies: int = 0):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(12, 6))
    data = centres[rng.integers(12, size=n)] + 0.1 * rng.normal(size=(n, 6))
    data[:copies] = data[0]
    rows = [(k, v.tolist(), k % 3 or None, -k) for k, v in enumerate(data)] + [(k, v, None, 0) for k, v in ODD]
    usable = {k: v for k, v in ((r[0], r[1]) for r in rows) if k is not None and v and len(v) == 6 and None not in v and np.isfinite(v).all()}
    return spark.createDataFrame(rows, SCHEMA), np.array(list(usable)), np.floor(np.array(list(usable.values())) * 256)


def brute_force(ids, vectors, wanted, k):
    found = set()
    for q in np.flatnonzero(wanted):
        scores = vectors @ vectors[q]
        others = np.flatnonzero(ids != ids[q])
        best = others[np.lexsort((ids[others], -scores[others]))][:k]
        found |= {(int(ids[q]), rank + 1, int(ids[at]), int(scores[at])) for rank, at in enumerate(best)}
    return found


def test_search_equals_brute_force(spark):
    vectors, ids, steps = made_vectors(spark, 900, copies=300)
    for tree_size in (4096, 60):
        got = largest_products(vectors, vectors.where(F.col("vec_id") % 10 == 0), tree_size=tree_size).collect()
        assert {tuple(r) for r in got} == brute_force(ids, steps, ids % 10 == 0, 5)


def test_few_and_repeated_vectors(spark):
    vectors, ids, steps = made_vectors(spark, 3)
    got = largest_products(vectors.union(vectors), vectors).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(ids, steps, ids >= 0, 5))
    assert largest_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_deep_trees_find_all_and_pass_over_pages(monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 4)
    monkeypatch.setattr(metric_tree, "FANOUT", 3)
    rng = np.random.default_rng(2)
    vectors = np.floor(40 * rng.normal(size=(20, 5))[rng.integers(20, size=500)] + 3 * rng.normal(size=(500, 5)))
    vectors[100:180] = vectors[100]
    ids, space = rng.permutation(500), Space(float((vectors**2).sum(1).max()))
    pages = tree_pages(ids, vectors, vectors[0], space)
    read = set()

    class Counted(dict):
        def __getitem__(self, name):
            read.add(id(self))
            return super().__getitem__(name)

    for q in range(0, 500, 25):
        far = space.from_query((vectors[[q]] ** 2).sum(1), vectors[[q]] @ vectors[0])
        read.clear()
        _, got, scores = search_tree([Counted(p) for p in pages], vectors[[q]], ids[[q]], far, 7, np.array([-np.inf]), space)
        assert [(ids[q], n + 1, *pair) for n, pair in enumerate(zip(got, scores))] == sorted(brute_force(ids, vectors, ids == ids[q], 7))
        assert len(read) < len(pages)


def test_nearest_entries_by_average():
    rng = np.random.default_rng(3)
    entries = rng.integers(-4, 4, size=(16, 3))
    entries[9] = entries[2]
    parts = rng.integers(-6, 6, size=(2000, 3))
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    index, far = nearest_entries(parts, entries)
    assert (index == distances.argmin(1)).all() and (far == distances.min(1)).all()


def test_codes_equal_plain_rounds(spark):
    vectors, _, _ = made_vectors(spark, 300)
    rows = sorted((r.id is None, r.id, r.steps, r.label) for r in in_steps(vectors.drop("id")).where("id is not null").collect())
    steps = np.array([r[2] for r in rows])
    parts = np.array_split(steps, 8, axis=1)
    books = [part[:16].copy() for part in parts]
    for _ in range(6):
        for part, book in zip(parts, books):
            home = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            for k in set(home.tolist()):
                book[k] = part[home == k].sum(0) // (home == k).sum()
    far = [((part[:, None] - book) ** 2).sum(2) for part, book in zip(parts, books)]
    errors = sum(d.min(1) for d in far)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    of_label = {label: sum(int(e) for e, r in zip(errors, rows) if r[3] == label) for label in {r[3] for r in rows}}
    want = {(r[1], "".join(f"{d[n].argmin():02x}" for d in far), int(errors[n]), of_label[r[3]], digest) for n, r in enumerate(rows)}
    assert {tuple(r) for r in vector_codes(vectors.where("vec_id is not null")).collect()} == want


def test_codes_give_back_near_vectors(spark):
    vectors, _, _ = made_vectors(spark, 400)
    rows = in_steps(vectors)
    books = fit_codebooks(rows, parts=3)
    exact = {r.id: np.array(r.steps) / books.scale for r in rows.collect()}
    for r in encoded(rows, books).collect():
        again = books.decode(np.frombuffer(bytes.fromhex(r.code), np.uint8)[None])[0]
        assert np.isclose(((again - exact[r.id]) ** 2).sum() * books.scale**2, r.error)
    assert isinstance(books, Codebooks) and vector_codes(vectors.limit(0)).count() == 0
