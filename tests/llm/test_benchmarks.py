"""Benchmark passages against a comparison of every window with every item; all texts are made up for the test."""

from collections import Counter

import numpy as np

from quire.llm.benchmarks import benchmark_passages

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("ma", "ne", "ri", "so", "tu", "la", "pe")]


def shingles(words: list[str]) -> list[tuple]:
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best_window(text: str | None, item: str) -> tuple | None:
    """(similarity, first word) of the window most like the item, if it is like it at all."""
    parts, wanted = shingles((text or "").lower().split()), shingles(item.split())
    best = (0.0, 0)
    for start in range(max(len(parts) - len(wanted), 0) + 1):
        window = parts[start : start + len(wanted)]
        shared = (Counter(window) & Counter(wanted)).total()
        best = max(best, (shared / (len(window) + len(wanted) - shared), -start))
    return (round(best[0], 6), -best[1]) if best[0] >= 0.8 else None


def changed(rng, words: list[str], kind: int) -> list[str]:
    """An item with words replaced, cut off, added, left out or moved round, up to the limit and beyond."""
    words, n = list(words), int(rng.integers(1, max(2, len(words) // 6)))
    at = int(rng.integers(len(words) - n))
    if kind == 0:
        words[at : at + n] = rng.choice(WORDS, n)
    elif kind == 1:
        words = words[:-n]
    elif kind == 2:
        words[at:at] = rng.choice(WORDS, n)
    elif kind == 3:
        del words[at : at + n]
    elif kind == 4:
        words = words[n:]
    return words


def test_passages_equal_a_comparison_of_all_windows(spark):
    rng = np.random.default_rng(12)
    items = [list(rng.choice(WORDS, rng.integers(16, 70))) for _ in range(25)] + [["echo"] * 20, ["one", "two", "three", "four"]]
    texts = [None, "", "echo " * 3000, "echo " * 21, "one two three four"]
    for k in range(600):
        before, after = (list(rng.choice(WORDS, rng.integers(0, 40) * (rng.random() < 0.7))) for _ in range(2))
        texts.append(" ".join([*before, *changed(rng, items[k % 25], k % 6), *after]))
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string")
    listed = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 6), r.first_word) for r in benchmark_passages(docs, listed).collect()}
    want = {(d, i): best_window(t, " ".join(item)) for d, t in enumerate(texts) for i, item in enumerate(items[:26])}
    want = {key: best for key, best in want.items() if best}
    assert len(want) > 200 and got == want


def test_no_documents_or_no_items(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert benchmark_passages(docs, items).count() == 1
    assert benchmark_passages(docs.where("false"), items).count() == 0
    assert benchmark_passages(docs, items.where("false")).count() == 0
