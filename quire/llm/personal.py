"""Personal data in texts: patterns, and terms that give a protected value away.

E-mail and IP addresses, card and phone numbers are found by pattern. A value found is
protected, and the words of texts that mention it are weighed by what they tell about it: a
word ``t`` discloses a value ``e`` if their pointwise mutual information reaches a share of
the information in ``e`` itself, ``log(N p(e,t) / p(e) p(t)) >= share * log(1 / p(e))``.
They are counted together once for each text that mentions the value, and once for each that
has the word near a mention; either count can tell. Copies and near copies of a text count
once. Such words are marked wherever they stand, also in texts without the value.

Positions count code points from 0, with the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.sketches import least_shingles
from quire.llm.stored import stored

# Possessive forms match what the greedy ones would, without retries inside long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"\p{L}{3,}+"

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
CONTEXT = 60  # code points looked at on both sides of a mention
DISCLOSURE = 0.8
MIN_MENTIONS = 2
KEY_PARTS = 1 << 20  # text keys are sorted into so many parts, to list those that hold a wanted text
BANDS = 3  # pairs of sketch entries; near copies agree in one at least


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    worths = F.transform(F.split(F.reverse(_digits(number)), "(?!^)(?!$)"), worth)
    return F.aggregate(worths, F.lit(0), lambda total, x: total + x) % 10 == 0


def _matches(text: Column, pattern: str | Column) -> Column:
    """array of struct(start, end, value) of all matches, from the matches and the gaps between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        match = F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(x["value"].isNull(), done["out"]).otherwise(F.concat(done["out"], match)).alias("out"))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda d: d["out"])


def _base_spans(text: Column) -> Column:
    """array of struct(start, rank, end, kind, value) of all pattern matches, in order."""
    count = lambda x: F.length(_digits(x["value"]))
    # A quick look at the text first: most hold no match, and most patterns need a rare character.
    found = {
        "email": (text.contains("@"), EMAIL, lambda x: F.lit(True)),
        "ip": (text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), IP, lambda x: x["value"].rlike(IP_PARTS)),
        "card": (text.rlike(CARD), CARD, lambda x: _passes_luhn(x["value"])),
        "phone": (text.rlike(r"\+[0-9]"), PHONE, lambda x: count(x).between(9, 15)),
    }
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def spans(rank: int, kind: str) -> Column:
        hint, pattern, passes = found[kind]
        kept = F.transform(F.filter(_matches(text, pattern), passes), lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")))
        return F.when(hint, kept).otherwise(none)

    return F.array_sort(F.concat(*[spans(rank, kind) for rank, kind in enumerate(KINDS)]))


def _words(text: Column) -> Column:
    """array of the different words of a text."""
    return F.array_distinct(F.filter(F.split(text, r"\P{L}+"), lambda w: F.length(w) >= 3))


def _key(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with a label in place of each span; of overlapping ones the first has it."""

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        shown = F.when(s["start"] >= done["at"], label(s)).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], gap, shown).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, first, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))


def _with_origin(texts: DataFrame) -> DataFrame:
    """``texts`` with ``origin`` in place of ``sketch``: one number for all near copies of a text."""
    band = lambda k: F.xxhash64(k, F.col("sketch")[2 * k], F.col("sketch")[2 * k + 1])
    banded = texts.select("text_key", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("band"))
    firsts = banded.groupBy("band").agg(F.min("text_key").alias("origin"))
    origins = banded.join(firsts, "band").groupBy("text_key").agg(F.min("origin").alias("origin"))
    return texts.drop("sketch").join(origins, "text_key")


def _disclosing_words(rows: DataFrame, keyed: DataFrame, disclosure: float, min_mentions: int) -> DataFrame:
    """(word): keys of the words that disclose a protected value."""
    total = float(rows.count())
    everywhere = keyed.select(F.explode(F.array_distinct(F.transform(_words(F.col("text")), _key))).alias("word"))
    everywhere = stored(everywhere.groupBy("word").agg(F.count("*").alias("n_word")), "word-counts")
    texts = rows.where(F.size("spans") > 0).drop("id").dropDuplicates(["text_key"])
    texts = stored(_with_origin(texts), "texts-with-values")
    mentions = texts.select("origin", "text_key", "spans", F.explode(F.arrays_zip("spans", "contexts")).alias("m"))
    mentions = mentions.select("origin", "text_key", "spans", F.concat("m.spans.kind", F.lit(":"), F.lower("m.spans.value")).alias("value"), "m.contexts.*")

    def telling(together: DataFrame, values: DataFrame) -> DataFrame:
        together = together.groupBy("value", "word").agg(F.count_distinct("origin").alias("both")).where(F.col("both") >= min_mentions)
        shared = F.log(F.lit(total) * F.col("both") / (F.col("n_value") * F.greatest("n_word", "both")))
        told = together.join(values, "value").join(everywhere, "word")
        return told.where(shared >= disclosure * F.log(F.lit(total) / F.col("n_value"))).select("word")

    values = mentions.groupBy("value").agg(F.count_distinct("origin").alias("n_value")).where(F.col("n_value") >= min_mentions)
    values = stored(values, "repeated-values")

    words = mentions.join(values.select("value"), "value").withColumn("word", F.explode(_matches(F.col("context"), WORD)))
    start, end = F.col("from") + F.col("word.start"), F.col("from") + F.col("word.end")
    cut = (F.col("word.start") == 0) & (F.col("from") > 0) | (F.col("word.end") == F.length("context")) & ~F.col("last")
    words = words.select("origin", "spans", "value", _key(F.col("word.value")).alias("word"), start.alias("start"), end.alias("end"), cut.alias("cut"))
    inside = F.exists("spans", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"]))
    near = stored(words.where(~F.col("cut") & ~inside).select("value", "word", "origin"), "words-near-values")
    of_near = near.groupBy("value").agg(F.count_distinct("origin").alias("n_value"))

    # A more frequent word can't reach the share, even if it stands in every text with the value.
    most = F.col("n_value") * F.pow(F.lit(total) / F.col("n_value"), F.lit(1 - disclosure)) + 1
    held = mentions.select("text_key", "value", "origin").distinct().join(values, "value")
    others = texts.select("text_key", F.explode("others").alias("word")).join(everywhere, "word")
    others = others.join(held, "text_key").where(F.col("n_word") <= most).select("value", "word", "origin")
    return stored(telling(near, of_near).union(telling(others, values)).distinct(), "disclosing-words")


def _disclosing_terms(rows: DataFrame, keyed: DataFrame, disclosure: float, min_mentions: int) -> DataFrame:
    """(id, text_key, terms) for texts with words that disclose a protected value."""
    told = _disclosing_words(rows, keyed, disclosure, min_mentions)
    found = keyed.select("id", "text_key", F.explode(_words(F.col("text"))).alias("form")).withColumn("word", _key(F.col("form")))
    found = found.join(told, "word").groupBy("id", "text_key").agg(F.array_join(F.collect_set("form"), "|").alias("forms"))
    found = found.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.concat(F.lit(r"(?<!\p{L})(?:"), "forms", F.lit(r")(?!\p{L})")).alias("pattern"))
    found = stored(found, "texts-with-terms")
    # Few texts hold such words. The others go before the join, which may shuffle; the list of parts never has more than KEY_PARTS rows.
    part = lambda key: F.pmod(key, F.lit(KEY_PARTS)).cast("int")
    parts = F.broadcast(found.select(part("_key").alias("part")).distinct())
    texts = keyed.join(parts, part("text_key") == F.col("part"), "left_semi")
    texts = texts.join(found, texts["id"].eqNullSafe(found["_id"]) & (texts["text_key"] == found["_key"]))
    terms = F.transform(_matches(F.col("text"), F.col("pattern")), lambda x: F.struct(
        x["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), x["end"].alias("end"), F.lit(TERM).alias("kind")))
    return texts.select("id", "text_key", terms.alias("terms")).dropDuplicates(["id", "text_key"])


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = DISCLOSURE, min_mentions: int = MIN_MENTIONS,
) -> DataFrame:
    """(id, text_key, spans) for every row, ``spans`` an ordered array of struct(start, rank, end, kind).

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and ``term``, the last for words that
    disclose a value that is mentioned with them in at least ``min_mentions`` texts that
    aren't near copies. Terms don't overlap other spans, which may overlap each other.
    ``text_key`` is the XXH64 of the text. Null and empty texts have no spans; repeated rows
    are returned as often as they occur.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")

    def context(s: Column) -> Column:
        start = F.greatest(s["start"] - CONTEXT, F.lit(0))
        return F.struct(start.alias("from"), F.substring(text, start + 1, s["end"] + CONTEXT - start).alias("context"), (s["end"] + CONTEXT >= F.length(text)).alias("last"))

    others = F.array_distinct(F.transform(_words(_replaced(text, F.col("spans"), lambda s: F.lit(" "))), _key))
    some = F.size("spans") > 0
    rows = keyed.withColumn("spans", _base_spans(text)).select(
        "id", "text_key", "spans", F.transform("spans", context).alias("contexts"),
        F.when(some, others).alias("others"), F.when(some, least_shingles(text, 2 * BANDS)).alias("sketch"),
    )
    rows = stored(rows, "personal-data")
    terms = stored(_disclosing_terms(rows, keyed, disclosure, min_mentions), "disclosing-terms")
    terms = terms.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "terms")
    joined = rows.join(terms, rows["id"].eqNullSafe(terms["_id"]) & (rows["text_key"] == terms["_key"]), "left")
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    spans = F.when(F.col("terms").isNull(), base).otherwise(F.array_sort(F.concat(base, apart)))
    return joined.select(F.col("id").alias(id_col), "text_key", spans.alias("spans"))


def span_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts for each kind, the SHA-256 of the pattern spans and all spans as text, for every row of ``found``."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != TERM)
    counts = [count(kind) for kind in KINDS]
    return found.select(id_col, *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: float) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, as in ``[email]``.

    Of overlapping spans the first is replaced, with the rest of the others. Null texts stay null.
    """
    found = personal_data(docs, id_col, text_col, **limits).dropDuplicates([id_col, "text_key"])
    found = found.select(F.col(id_col).alias("_id"), "text_key", "spans")
    joined = docs.join(found, docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["text_key"]))
    clean = _replaced(docs[text_col], F.col("spans"), lambda s: F.concat(F.lit("["), s["kind"], F.lit("]")))
    return joined.select(*[clean.alias(c) if c == text_col else docs[c] for c in docs.columns])
