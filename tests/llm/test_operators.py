"""Corpus operators against brute force, round trips and held-out rows; all texts are made up for the tests."""

import gzip
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import neighbours, personal
from quire.llm.archives import capture_report, page_records, parse_records, read_archives, write_archives
from quire.llm.benchmarks import benchmark_passages, without_benchmark_passages
from quire.llm.boilerplate import without_boilerplate
from quire.llm.jobs import document_languages, document_quality
from quire.llm.mixing import mixed
from quire.llm.near_copies import near_copy_groups, without_near_copies
from quire.llm.neighbours import nearest_neighbours
from quire.llm.personal import personal_data, span_report, without_personal_data
from quire.llm.simhash import majority_bits, shingle_hashes
from quire.session import run_dir

DOCS = "doc_id long, text string, source string"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(words))


# ---- Near copies -----------------------------------------------------------------


def near_texts() -> list[tuple]:
    texts = [prose(k, 300) for k in range(30)]
    changed = [t.rsplit(" ", 1)[0] + " end" for t in texts[:15]]
    return [(k, t, "s") for k, t in enumerate([*texts, *changed, *texts[:5], "", None, "One two", "one  TWO"])]


def test_near_copies_equal_brute_force(spark):
    rows = near_texts()
    bits = [majority_bits(shingle_hashes(t or "", 4)) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(bits):
            group[i] = min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {k: (f"{bits[k]:016x}", group[k]) for k in range(len(rows))}


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(near_texts() + near_texts()[:3] + [(None, prose(99, 50), None)], DOCS)
    groups = {r.component_id for r in near_copy_groups(docs).collect() if r.component_id is not None}
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*groups, None], key=str)


# ---- Personal data ---------------------------------------------------------------

PERSONAL = [
    "write to a.b+c@mail.example.org, or x@y", "at 10.0.0.1 or 1.2.3.4.5 or 300.1.1.1", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +49 (30) 1234-567 or +1 2", "\U0001f600 é me@host.com +4930123456789", "a@b.c.d@e.f", "", None, "1" * 30, "..@..", "4111111111111111 5",
]


def expected_spans(text: str) -> str:
    def luhn(number: str) -> bool:
        digits = [int(d) for d in reversed(re.sub("[^0-9]", "", number))]
        return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0

    def digits(number: str) -> int:
        return len(re.sub("[^0-9]", "", number))

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda v: 12 <= digits(v) <= 19 and luhn(v)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= digits(v) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_texts_are_shuffled_once_when_copies_go(spark):
    docs = spark.createDataFrame([(n, f"made up text number {n % 3}", "web") for n in range(9)], DOCS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = without_near_copies(docs)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the documents and the list of copies
        assert kept.count() == len({r.component_id for r in near_copy_groups(docs).collect()})
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pattern_spans_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    got = {r.doc_id: r.base_sha256 for r in span_report(personal_data(docs)).collect()}
    want = {k: hashlib.sha256(expected_spans(t or "").encode()).hexdigest() for k, t in enumerate(PERSONAL)}
    assert {k for k in want if got[k] != want[k]} == set()


def test_replacement_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "ask me@host.com now"), (2, None), (3, "nothing")], "doc_id long, text string")
    assert dict(without_personal_data(docs).collect()) == {1: "ask [email] now", 2: None, 3: "nothing"}


def test_disclosing_words_are_marked_wherever_they_stand(spark):
    far = prose(1, 40)
    texts = ["Zorvex " + f"{x} " * 80 + "me@host.com" + f" {x}" * 80 for x in "xyz"]
    texts += [f"{far} the ZORVEX, {far} zorvex", "Zorvexes", *(prose(100 + k, 60) for k in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "term"] for r in personal_data(docs).collect()}
    assert {k: spans for k, spans in got.items() if spans} == {
        k: [m.span() for m in re.finditer(r"\bzorvex\b", text, re.I)] for k, text in enumerate(texts[:4])
    }
    assert dict(without_personal_data(docs).collect())[3] == f"{far} the [term], {far} [term]"


def test_near_copies_are_no_proof(spark):
    page = prose(5, 200).split()
    page[100] = "me@host.com"
    other = [*page[:101], "changed", *page[102:]]
    texts = [" ".join(page), " ".join(other), *(prose(300 + k, 200) for k in range(300))]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, _key string")
    assert [r.doc_id for r in personal_data(docs).where("exists(spans, s -> s.kind = 'term')").collect()] == []
    assert without_personal_data(docs).where("text = ''").count() == 0


def test_only_texts_with_disclosing_words_are_joined_again(spark, monkeypatch):
    plans, store = {}, personal.stored
    monkeypatch.setattr(personal, "stored", lambda df, name: plans.update({name: df._jdf.queryExecution().executedPlan().toString()}) or store(df, name))
    texts = ["Zorvex " + f"{x} " * 80 + "me@host.com" + f" {x}" * 80 for x in "xyz"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a zorvex"), (None, "a zorvex"), (None, "zorvex"), (7, None), (7, ""), *((100 + k, prose(100 + k, 60)) for k in range(200))]
    got = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = Counter((r.doc_id, s.start, s.end) for r in got for s in r.spans if s.kind == "term")
    assert len(got) == len(rows) and terms == {(0, 0, 6): 2, (1, 0, 6): 1, (2, 0, 6): 1, (None, 2, 8): 2, (None, 0, 6): 1}
    assert "LeftSemi" in plans["disclosing-terms"]


# ---- Lines, benchmarks, mixing ------------------------------------------------------


def test_template_lines_go_and_others_stay(spark):
    rows = [(k, f"Menu\n{prose(k, 8)}\n\n Menu ", "a") for k in range(40)] + [(90, "Menu", "b"), (91, None, "a"), (92, "", None)]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[3] == (f"{prose(3, 8)}\n", 2)
    assert (got[90], got[91][0], got[92]) == (("Menu", 0), None, ("", 0))


ALPHABETS = {"latin": "abcdfgh", "cyrillic": "абвгджзк", "chinese": "的一是不了在人有我他这中大来上个国"}


@pytest.mark.parametrize("script", ALPHABETS)
def test_template_lines_go_and_articles_of_near_copies_stay(spark, script):
    rng, letters = np.random.default_rng(4), list(ALPHABETS[script])
    gap = "" if script == "chinese" else " "

    def text(words: int) -> list[str]:
        return ["".join(rng.choice(letters, 2 if script == "chinese" else 5)) for _ in range(words)]

    article = [text(60) for _ in range(3)]
    rows = [(k, f"{gap.join(text(40))}\n" + "Share this\n" * (k % 50 == 0) + "Read more\n" * (k % 20 == 1) + gap.join(text(20)), "a") for k in range(400)]
    for k in range(20):
        words = [list(line) for line in article]
        words[k % 3][2 * k + 5] = "changed"
        rows.append((2000 + k, "\n".join(map(gap.join, words)), "a"))
    got = {r.doc_id: r.dropped_lines for r in without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert {k for k, n in got.items() if n} == {k for k in range(400) if k % 50 == 0 or k % 20 == 1}


def test_dropped_lines_equal_a_plain_count(spark):
    rng = np.random.default_rng(8)
    rows = []
    for k in range(500):
        lines = [prose(10_000 + 3 * k + n, 12) for n in range(3)]
        lines += [f"template {n}" for n in range(30) if rng.random() < n / 600]
        rows.append((k, "\n".join(rng.permutation(lines)), "ab"[k % 2]))
    on_pages: dict = {}
    for k, text, host in rows:
        for line in set(text.split("\n")):
            on_pages.setdefault((host, line), set()).add(k)
    frequent = {key for key, pages in on_pages.items() if len(pages) > 0.02 * 250 and len(pages) >= 5}
    got = {r.doc_id: r.dropped_lines for r in without_boilerplate(spark.createDataFrame(rows, DOCS), max_share=0.02).collect()}
    assert got == {k: sum((host, line) in frequent for line in text.split("\n")) for k, text, host in rows}


def test_columns_with_any_names_are_kept(spark):
    names = ["_host", "_frequent", "lines", "row", "_source", "_draw", "draw", "_text_key", "text_key", "id", "host", "_id", "_key", "weight"]
    rows = [(k, f"{prose(k, 30)}\nMenu", "a", *[f"{n}{k}" for n in names]) for k in range(20)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {n} string" for n in names))
    items = spark.createDataFrame([(1, prose(99, 40))], "item_id long, text string")
    for result in (without_boilerplate(docs), mixed(docs), without_near_copies(docs), without_personal_data(docs), without_benchmark_passages(docs, items)):
        kept = [n for n in names if n != "weight" or "places" not in result.columns]
        assert {tuple(r) for r in result.select("doc_id", *kept).collect()} == {(k, *[f"{n}{k}" for n in kept]) for k in range(20)}


def test_benchmark_items_are_found_in_changed_form(spark):
    item = prose(7, 60)
    changed = " ".join("new" if k == 30 else w for k, w in enumerate(item.split()))
    rows = [(1, f"{prose(1, 500)} {item} {prose(2, 90)}", "s"), (2, f"{prose(3, 40)} {changed.upper()}", "s"), (3, prose(4, 400), "s"), (4, None, "s"), (5, "", None)]
    docs, items = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(70, item), (71, None), (72, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word) for r in benchmark_passages(docs, items).collect()}
    assert got == {(1, 70, 500), (2, 70, 40)}
    assert {r.doc_id for r in without_benchmark_passages(docs, items).collect()} == {3, 4, 5}


def test_mix_keeps_every_row_and_the_limit_on_passes(spark):
    rows = [(k, prose(k, 20), "big") for k in range(400)] + [(500 + k, prose(k, 20), "small") for k in range(10)] + [(600, None, None)]
    got = mixed(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows) and all(r.places for r in got)
    assert max(len(r.places) for r in got) <= 4
    assert math.isclose(sum({r.source: r.weight for r in got}.values()), 1)


# ---- Archives ------------------------------------------------------------------------


def test_archives_give_back_every_page(spark):
    long = "é" * 700_000
    rows = [(1, "u", long), (2, "u", long), (3, None, "short"), (4, "v", "short"), (5, "w", None), (6, "w", "")]
    folder = run_dir(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in capture_report(read_archives(spark, folder)).collect()}
    sha = [hashlib.sha1((h or "").encode()).hexdigest() for _, _, h in rows]
    assert got == {
        1: (1_400_000, sha[0], "revisit", 2), 2: (1_400_000, sha[1], "response", None), 3: (5, sha[2], "response", None),
        4: (5, sha[3], "response", None), 5: (0, sha[4], "response", None), 6: (0, sha[5], "response", None),
    }


def test_damaged_archives_give_what_they_hold(spark):
    made = lambda name, text, size=64: list(page_records(name, "u", text.encode(), "0", None, "d", size))
    long, missing, wrong, bad = made("a", "long " * 40), made("b", "gone " * 40), made("c", "more " * 40), made("d", "short", 1000)[0]
    wrong[-1] = wrong[-1].replace(b"Total-Length: ", b"Total-Length: 9")
    records = [*long[::-1], *missing[:1], *missing[2:], *wrong, bad.replace(b"5\r\nshort", b"9\r\nshort"), b"no record", *made("e", "last", 1000)]
    records.insert(3, b"WARC/1.1\r\nContent-Length: none\r\n\r\n")
    folder = run_dir(spark, "damaged")
    lines = spark.createDataFrame([(r.decode(),) for r in records], "value string").coalesce(1)
    lines.write.options(lineSep="\r\n\r\n").text(folder)
    got = {r.name: (r.payload and bytes(r.payload).decode(), r.fault) for r in read_archives(spark, folder).collect()}
    assert got == {
        "a": ("long " * 40, None), "b": (None, "a segment is missing"), "c": (None, "the segments don't add up to the stated length"),
        "d": (None, "the chunked framing is broken"), "e": ("last", None),
    }
    packed = gzip.compress(b"".join(r + b"\r\n\r\n" for r in made("f", "kept", 1000) + made("g", "cut " * 5000, 1 << 20)))
    assert [f["warc-record-id"] for f, _ in parse_records(packed[: len(packed) - 20])][0] == "<f>"


# ---- Search and models ------------------------------------------------------------------


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    data = (centres[rng.integers(20, size=1500)] + 0.3 * rng.normal(size=(1500, 16))).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2020, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0)).collect()
    found: dict[int, set] = {}
    for r in got:
        found.setdefault(r.query_id, set()).add(r.vec_id)
        assert r.score == pytest.approx(float(data[r.query_id].astype(float) @ data[r.vec_id].astype(float)))
    assert set(found) == set(range(0, 1500, 20)) and all(len(x) == 20 for x in found.values())
    scores = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    recall = [len(found[q] & set(np.argsort(-scores[q])[:20].tolist())) / 20 for q in found]
    assert np.mean(recall) >= 0.9


def test_every_query_gets_all_its_neighbours_from_small_lists(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 8))
    homes = np.concatenate([np.repeat(np.arange(40), 3), np.repeat(np.arange(40, 60), 60), np.full(700, 59)])
    data = centres[homes] + 0.05 * rng.normal(size=(len(homes), 8))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 3 == 0), list_size=40).collect()
    found: dict[int, set] = {k: set() for k in range(0, len(data), 3)}
    for r in got:
        found[r.query_id].add(r.vec_id)
    assert {len(x) for x in found.values()} == {20}
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    recall = np.mean([len(x & set(np.argsort(-scores[q])[:20].tolist())) / 20 for q, x in found.items()])
    print("recall", recall)
    assert recall >= 0.9


def test_neighbours_are_the_same_for_any_block_of_queries(spark, monkeypatch):
    rng = np.random.default_rng(7)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rng.normal(size=(400, 6)))], "vec_id long, embedding array<double>").cache()
    search = lambda: sorted(map(tuple, nearest_neighbours(vectors, vectors.where("vec_id % 4 = 0"), k=5, list_size=80).collect()))
    whole = search()
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    monkeypatch.setattr(neighbours, "CELLS", 64)
    assert search() == whole


def test_languages_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, tables).where("held_out")
    known = spark.read.parquet(f"{tables}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.85


def test_quality_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, tables).where("held_out").join(labels, "doc_id").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    above = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert above > 0.7
