"""Finding benchmark passages in documents, exact or slightly changed.

Words are runs of letters and digits in lower case. Windows as long as an item are cut from
the documents and looked up by their SimHash fingerprints; what the lookup gives is compared
exactly, as shingles of five words weighted by how often they occur.

* Windows that can't reach the similarity to any item aren't fingerprinted: too few of their
  shingles stand in items of that length. The bound is exact, so no match is lost to it.
* A fingerprint has four blocks of 16 bits. If two differ in at most ``RADIUS`` bits, one of the
  blocks differs in at most ``REACH``. Items are few, so each is listed under every value in
  reach of its blocks, and a window is looked up under its own four values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.sketches import named
from quire.llm.stored import stored

WIDTH = 5
MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 4, 16
REACH = 4
RADIUS = BLOCKS * (REACH + 1) - 1  # 19; at a similarity of 0.8 at most 10 bits differ on average, and 19 are 3 deviations more
STRETCH = 1024  # window starts cut from one piece of a text, so that long texts aren't copied for every window


def _words(text: Column) -> Column:
    """The hashed words of ``text``."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), ""), lambda word: F.xxhash64(word))


def _shingles(words: Column) -> Column:
    """The hashed five-word shingles in order; none of fewer words."""
    hashed = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WIDTH)]))
    return F.slice(hashed, 1, F.greatest(F.size(words) - (WIDTH - 1), F.lit(0)))


def _fingerprint(words: Column) -> Column:
    """SimHash: each of 64 bits is set if it is set in more than half of the word hashes."""

    def bit(k: Column) -> Column:
        ones = F.aggregate(words, F.lit(0), lambda n, h: n + F.call_function("getbit", h, k).cast("int"))
        return F.when(2 * ones > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(0)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _blocks(bits: Column) -> Column:
    return F.array(*[F.shiftright(bits, BLOCK_BITS * k).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int") for k in range(BLOCKS)])


def _in_reach(value: Column) -> Column:
    """All block values that differ from ``value`` in at most ``REACH`` bits."""
    changes = ",".join(str(c) for c in range(1 << BLOCK_BITS) if c.bit_count() <= REACH)
    return F.transform(F.split(F.lit(changes), ",").cast("array<int>"), lambda change: value.bitwiseXOR(change))


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists, a shingle weighing as often as it occurs."""

    def times(shingles: Column, one: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == one))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _starts(places: Column, length: Column, min_similarity: float) -> Column:
    """Where windows of ``length`` shingles can be similar enough to an item of that length.

    ``places`` are the sorted positions of shingles that stand in such items. Two lists of n shingles
    with similarity s share 2ns / (1 + s) of them, so a window needs as many places. A text shorter
    than the item is one window, which needs ns.
    """
    need = F.ceil(2 * length * min_similarity / (1 + min_similarity) - 1e-9).cast("int")
    need_short = F.ceil(length * min_similarity - 1e-9).cast("int")

    def around(place: Column, i: Column) -> Column:
        """Starts of the windows whose first place is this one."""
        earliest = F.get(places, i + need - 1) - length + 1
        after_last = F.coalesce(F.get(places, i - 1) + 1, F.lit(0))
        return F.when(earliest <= place, F.sequence(F.greatest(earliest, after_last), place)).otherwise(F.array().cast("array<int>"))

    short = F.when(F.get(places, need_short - 1) < length, F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
    return F.array_union(short, F.flatten(F.transform(places, around)))


def _windows(keyed: DataFrame, listed: DataFrame, min_similarity: float) -> DataFrame:
    """(id, text_key, start, length, words) of every window that may be similar to an item."""
    known = listed.select("length", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.collect_set("length").alias("lengths"))
    # An outer explode: before a plain one Spark tests the list, which would split the text for every word.
    in_docs = keyed.select("id", "text_key", F.posexplode_outer(named(_words(F.col("text")), _shingles)).alias("pos", "shingle"))
    shared = in_docs.join(stored(known, "item-shingles"), "shingle").select("id", "text_key", "pos", F.explode("lengths").alias("length"))
    places = shared.groupBy("id", "text_key", "length").agg(F.sort_array(F.collect_set("pos")).alias("places"))
    starts = places.select("id", "text_key", "length", F.explode(_starts(F.col("places"), F.col("length"), min_similarity)).alias("start"))
    pieces = starts.groupBy("id", "text_key", (F.col("start") - F.col("start") % STRETCH).alias("base")).agg(
        F.collect_list(F.struct("start", "length")).alias("cuts"), F.max(F.col("start") + F.col("length")).alias("end")
    )
    found = pieces.groupBy("id", "text_key").agg(F.collect_list(F.struct("base", "end", "cuts")).alias("pieces"))
    found = stored(found.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "pieces"), "window-places")

    def piece_words(words: Column) -> Column:
        return F.transform("pieces", lambda p: F.struct(
            p["base"].alias("base"), p["cuts"].alias("cuts"), F.size(words).alias("n_words"),
            F.slice(words, p["base"] + 1, p["end"] - p["base"] + (WIDTH - 1)).alias("words"),
        ))

    texts = keyed.join(found, keyed["id"].eqNullSafe(found["_id"]) & (keyed["text_key"] == found["_key"]))
    pieces = texts.select("id", "text_key", F.explode_outer(named(_words(F.col("text")), piece_words)).alias("p")).select("id", "text_key", "p.*")
    cut = F.transform("cuts", lambda c: F.struct(
        c["start"].alias("start"), c["length"].alias("length"),
        F.slice("words", c["start"] - F.col("base") + 1, c["length"] + (WIDTH - 1)).alias("words"),
    ))
    windows = pieces.select("id", "text_key", "n_words", F.explode_outer(cut).alias("w")).select("id", "text_key", "n_words", "w.*")
    whole = F.size("words") == F.col("length") + (WIDTH - 1)
    return windows.where(whole | ((F.col("start") == 0) & (F.size("words") == F.col("n_words")))).drop("n_words")


def benchmark_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """(id, item, first_word, similarity, text_key) for every document and benchmark item it holds.

    The place given is the most similar one, or the first of equals; ``first_word`` counts
    words from 0, and ``text_key`` is the XXH64 of the text. Null and empty texts hold nothing, items of
    fewer than five words aren't looked for, and rows repeated with the same id and text
    are reported once. Rows without an id are reported with a null id.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    listed = items.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("item_words"))
    listed = listed.where(F.size("item_words") >= WIDTH).withColumn("item_key", F.xxhash64("item", "item_words")).dropDuplicates(["item_key"])
    listed = listed.select("item", "item_key", _shingles(F.col("item_words")).alias("shingles"), _fingerprint(F.col("item_words")).alias("item_bits"))
    listed = stored(listed.withColumn("length", F.size("shingles")), "items")

    windows = stored(_windows(keyed, listed, min_similarity).withColumn("window_key", F.xxhash64("length", "words")), "windows")
    # Copies of a passage are the same window, which is looked up and compared once.
    different = windows.groupBy("window_key", "length").agg(F.first("words").alias("words"))
    different = stored(different.withColumn("bits", _fingerprint(F.col("words"))), "window-fingerprints")

    lookup = listed.select("item_key", "item_bits", "length", F.posexplode(_blocks(F.col("item_bits"))).alias("block", "near"))
    lookup = lookup.select("item_key", "item_bits", "length", "block", F.explode(_in_reach(F.col("near"))).alias("value"))
    near = different.select("window_key", "bits", "length", F.posexplode(_blocks(F.col("bits"))).alias("block", "value"))
    near = near.join(stored(lookup, "item-fingerprints"), ["length", "block", "value"])
    near = near.where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS).select("window_key", "item_key").distinct()

    pairs = near.join(different.select("window_key", "words"), "window_key").join(listed.select("item_key", "item", "shingles"), "item_key")
    alike = pairs.withColumn("similarity", named(_shingles(F.col("words")), lambda window: _similarity(window, F.col("shingles"))))
    alike = stored(alike.where(F.col("similarity") >= min_similarity).select("window_key", "item", "similarity"), "similar-windows")
    return windows.select("id", "text_key", "start", "window_key").join(alike, "window_key").groupBy("id", "text_key", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    ).select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("first_word"), F.col("best.similarity").alias("similarity"), "text_key")


def without_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item, exact or slightly changed."""
    found = benchmark_passages(docs, items, id_col, text_col).select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"))
    found = stored(found.distinct(), "leaks")
    same = docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["_key"])
    return docs.join(found, same, "left_anti")
