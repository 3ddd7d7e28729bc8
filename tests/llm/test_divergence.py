"""Divergence of sources against a plain count; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from quire.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, term string"


def plain_count(rows, min_docs, top):
    in_docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in row[:3]) for row in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def weights(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        overall = weights(sum((counts[lang, s] for s in names), Counter()))
        of = {s: weights(counts[lang, s]) for s in names}
        for s in names:
            far = {o: sum(abs(of[s][t] - of[o][t]) for t in kept) for o in names if o != s}
            more = {t: of[s][t] - overall[t] for t in kept if counts[lang, s][t] and of[s][t] > overall[t]}
            for part, items, limit in (("pair", far, None), ("term", more, top)):
                ranked = sorted(items.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
                found |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


def test_divergence_equals_plain_count(spark):
    rng = random.Random(1)
    words = ["Ab", "ab", "é", "É", "x1y", "foo", "日本", "ß", "ba-r", "q", "W", "\U0001f600", "r"]
    rows = [(" ".join(rng.choices(words[: rng.randint(1, 13)], k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice("abcd"), "") for _ in range(200)]
    rows += [(None, "rare", "a", None), ("", "rare", "b", None), ("one", "rare", None, None), ("ab " * 50_000, "en", "long", None)] + rows[:3]
    docs = spark.createDataFrame(rows, SCHEMA)
    for block_postings in (1 << 19, 20):
        got = source_divergence(docs, min_docs=15, top_terms=5, block_postings=block_postings).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_count(rows, 15, 5)


def test_no_documents_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
