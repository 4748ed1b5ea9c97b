"""Benchmark passages inside documents.

A passage can only be like a benchmark item if they share a shingle, so every
shingle of every document is looked up among the items' shingles. Each hit says
where an item of that length would lie; this window gets a SimHash fingerprint.
An index over blocks of fingerprint bits finds every item whose fingerprint
differs in RADIUS bits or fewer: with one block more than that, at least one
block must be equal. The similarity of the full shingle sets then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import word_array

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 12
BITS = 64


def _shingles(words: Column, weighed: bool = False) -> Column:
    """Hash of each run of SHINGLE_WORDS words; ``weighed`` ones are structs with the bytes of the run."""

    def one(i: Column) -> Column:
        run = [F.get(words, i + k) for k in range(SHINGLE_WORDS)]
        size = sum((F.octet_length(w) for w in run[1:]), F.octet_length(run[0]))
        return F.struct(F.xxhash64(*run).alias("hash"), size.alias("size")) if weighed else F.xxhash64(*run)

    some = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), one)
    none = F.array().cast("array<struct<hash:bigint,size:int>>" if weighed else "array<bigint>")
    return F.when(F.size(words) >= SHINGLE_WORDS, some).otherwise(none)


def _weight(shingles: Column) -> Column:
    """Bytes in the shingles: runs of long words tell more than runs of short ones."""
    return F.aggregate(shingles, F.lit(0).cast("bigint"), lambda total, x: total + x["size"])


def _with_fingerprint(windows: DataFrame, key: list[str]) -> DataFrame:
    """``windows(key..., words)`` with the SimHash of their words, one bit per majority.

    Two bit counters share each sum, so a window may hold two thousand million words.
    """
    half = BITS // 2
    pair = F.lit(1 | 1 << half)
    hashed = windows.select(*key, F.explode("words").alias("word")).withColumn("h", F.xxhash64("word"))
    sums = hashed.groupBy(*key).agg(
        F.count("*").alias("n"),
        *[F.sum(F.shiftrightunsigned("h", k).bitwiseAND(pair)).alias(f"s{k}") for k in range(half)],
    )

    def bit(count: Column, place: int) -> Column:
        return F.when(2 * count > F.col("n"), F.shiftleft(F.lit(1).cast("bigint"), place)).otherwise(F.lit(0).cast("bigint"))

    fingerprint = F.lit(0).cast("bigint")
    for k in range(half):
        low, high = F.col(f"s{k}").bitwiseAND(F.lit((1 << half) - 1)), F.shiftrightunsigned(F.col(f"s{k}"), half)
        fingerprint = fingerprint.bitwiseOR(bit(low, k)).bitwiseOR(bit(high, k + half))
    return sums.select(*key, fingerprint.alias("fingerprint"))


def _blocks(fingerprint: Column) -> Column:
    """RADIUS + 1 parts of the fingerprint's bits, with their numbers."""
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("number"),
                    F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
                )
                for k, (low, high) in enumerate(zip(edges, edges[1:]))
            ]
        )
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word, n_words)`` of every item found in a document.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` are compared in lower
    case over their whole texts. Similarity is shared over all shingles, weighted by their
    length, and at least SIMILARITY; the best window of a document is returned
    for each item. Items of fewer than SHINGLE_WORDS words say too little to be
    recognised and are never found. NULL texts hold nothing. Rows that share a
    ``doc_id`` are searched one by one and count as one document.
    """
    items = benchmark.select("item_id", word_array(F.lower("text")).alias("words")).filter(
        F.size("words") >= SHINGLE_WORDS
    )
    items = stored(items, "items")
    # Small for any benchmark that is small; Spark broadcasts it by its file size, or shuffles.
    places = stored(
        items.select(F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"))).alias("offset", "shingle")),
        "item-shingles",
    )

    # Only numbers are looked up; the words of a document join its own windows once.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    words = word_array(F.lower("text"))
    hits = (
        texts.select("doc_id", "version", words.alias("words"))
        .select("doc_id", "version", F.size("words").alias("size"), F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
        .join(places, "shingle")
    )
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("size") - F.col("n_words")))
    spots = hits.groupBy("doc_id", "version").agg(F.collect_set(F.struct(start.alias("start_word"), "n_words")).alias("spots"))
    windows = stored(
        texts.join(spots, ["doc_id", "version"])
        .select("doc_id", "version", words.alias("words"), F.explode("spots").alias("spot"))
        .select("doc_id", "version", "spot.*", F.expr("slice(words, spot.start_word + 1, spot.n_words)").alias("words")),
        "windows",
    )

    key = ["doc_id", "version", "start_word", "n_words"]
    of_windows = _with_fingerprint(windows, key)
    of_items = _with_fingerprint(items, ["item_id"])
    near = (
        of_windows.select("*", _blocks(F.col("fingerprint")).alias("block"))
        .join(
            of_items.select("item_id", F.col("fingerprint").alias("other"), _blocks(F.col("fingerprint")).alias("block")),
            "block",
        )
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS)
        .select(*key, "item_id")
        .distinct()
    )
    common, every = F.array_intersect("own", "shingles"), F.array_union("own", "shingles")
    return (
        near.join(windows.select(*key, _shingles(F.col("words"), weighed=True).alias("own")), key)
        .join(items.select("item_id", _shingles(F.col("words"), weighed=True).alias("shingles")), "item_id")
        .withColumn("similarity", _weight(common) / _weight(every))
        .filter(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("before"), "n_words")).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"), "best.n_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
