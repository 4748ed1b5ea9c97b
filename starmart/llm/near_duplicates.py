"""Near-duplicate groups of documents by circulant MinHash.

Two permutations serve for all signature coordinates: the first scatters the
shingles over a ring of 2^32 places, the second orders the places, and
coordinate k reads that order after a circular shift by k. Documents that agree
in a band of coordinates are candidates; a pair becomes a link only when the
Jaccard similarity of the full shingle sets confirms it.

Copies (equal shingle sets) are one class from the start and never meet each
other in a pair. Inside a bucket, members are first compared with one pivot: the document that
meets most others, then others in turn.
Members that remain outside the bucket's largest component are then compared with
every member they could still link with, as their common shingles allow. A large
group of near copies so costs few comparisons per member and still loses none of
the links that connect it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import stored
from starmart.llm.words import MULTIPLIER, chunks, lower_words, mixed, window_hashes

BANDS = 50
ROWS_PER_BAND = 7
PIVOT_ROUNDS = 3
# A shingle is rare in a cluster of candidates when at most so many of them have it.
RARE = 32
# Shingles whose signatures are worked out together; they fit a core's cache.
BLOCK = 32_768


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` lower-cased words (all words if fewer)."""
    words = lower_words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(window_hashes(hashes, width))


def _scrambled(x: np.ndarray, spare: np.ndarray) -> None:
    """Permute the 2^32 places of the ring, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    np.right_shift(x, np.uint32(16), out=spare)
    np.bitwise_xor(x, spare, out=x)


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` circulant MinHash coordinates for each non-empty set."""
    out = np.empty((len(sets), size), np.uint32)
    for start, end in chunks([len(s) for s in sets], BLOCK):
        places = (np.concatenate(sets[start:end]) >> np.uint64(32)).astype(np.uint32)
        x, spare = np.empty_like(places), np.empty_like(places)
        _scrambled(places, spare)
        firsts = np.cumsum([0] + [len(s) for s in sets[start : end - 1]])
        for k in range(size):
            np.add(places, np.uint32(k + 1), out=x)
            _scrambled(x, spare)
            out[start:end, k] = np.minimum.reduceat(x, firsts)
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band and row, different between bands."""
    parts = signature.astype(np.uint64).reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        keys = mixed(keys * MULTIPLIER + parts[:, :, k])
    return keys.view(np.int64)


def _sketcher(width: int, bands: int, rows: int):
    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch["text"]]
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = np.empty(len(sets), object)
            if full:
                found = band_keys(signatures([sets[i] for i in full], bands * rows), bands)
                for i, row in zip(full, found):
                    keys[i] = row
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n_shingles": [len(s) for s in sets],
                    "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "bands": keys,
                }
            )

    return sketch


def _set_reader(width: int):
    @F.pandas_udf("array<bigint>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, width).view(np.int64) for text in texts])

    return shingles


def _similar_sizes(a: str, b: str, percent: int) -> Column:
    """Sets of these sizes can reach the similarity at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= percent * union).select("a", "b")


def _labelled(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Bucket members with the component found so far; unlinked classes are their own."""
    if components is None:
        return members.withColumn("component", F.col("id"))
    return members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(id, n_shingles, component)`` for each row of ``docs``.

    Documents are linked when their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of ``percent`` or more; ``component`` is the smallest id
    reachable over links. A pair at exactly 80 % is missed as a candidate with a
    probability of about 8 in a million, and pairs above it far more rarely.

    NULL texts and texts without a word have no shingles and link with nothing.
    Rows that share an id count as one document. Rows without an id take part in
    no group and get a NULL component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(
        texts.mapInPandas(
            _sketcher(shingle_words, BANDS, ROWS_PER_BAND),
            "id bigint, n_shingles bigint, content binary, bands array<bigint>",
        ),
        "sketches",
    )
    usable = sketches.filter("id is not null and content is not null")
    classes = usable.groupBy("content").agg(
        F.min("id").alias("first_id"), F.min_by(F.struct("n_shingles", "bands"), "id").alias("sketch")
    )
    entries = classes.select(
        F.col("first_id").alias("id"), "sketch.n_shingles", F.explode("sketch.bands").alias("bucket")
    )
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(entries.join(shared, "bucket"), "buckets")

    # The document that meets most others is the likeliest original of its copies.
    candidates = members.groupBy("id").agg(F.sum("n").alias("met"))
    members = stored(members.drop("n").join(candidates, "id"), "members")
    sets = stored(
        texts.join(candidates, "id", "left_semi").select("id", _set_reader(shingle_words)("text").alias("shingles")),
        "shingles",
    )

    copies = usable.join(classes.select("content", "first_id"), "content").select(
        F.col("first_id").alias("a"), F.col("id").alias("b")
    )
    links, components = None, None
    for turn in range(PIVOT_ROUNDS + 1):
        now = _labelled(members, components)
        pairs = _with_pivot(now, turn) if turn < PIVOT_ROUNDS else _with_outsiders(now, sets, percent)
        pairs = (
            pairs.filter(_similar_sizes("size_a", "size_b", percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        found = stored(_confirmed(pairs, sets, percent), "links")
        links = found if links is None else links.unionByName(found)
        components = connected_components(links)

    # Copies follow their class; a shared id joins the classes of its rows.
    ids = usable.groupBy("id").agg(F.count_distinct("content").alias("n")).filter("n > 1")
    if not ids.isEmpty():
        components = connected_components(links.unionByName(copies.filter("a <> b")))
    of_class = classes.select("content", F.col("first_id").alias("id")).join(components, "id", "left")
    of_class = of_class.select("content", F.coalesce("component", "id").alias("component"))
    return sketches.join(of_class, "content", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )


def _with_pivot(members: DataFrame, turn: int) -> DataFrame:
    """Each member with the likeliest of its buckets' pivots that is in another component."""
    order = F.xxhash64("bucket", "id", F.lit(turn)) if turn else F.struct("met", "id")
    pivots = members.groupBy("bucket").agg(
        F.max_by(F.struct("id", "n_shingles", "component"), order).alias("pivot")
    )
    beside = (
        members.join(pivots, "bucket")
        .filter(F.col("component") != F.col("pivot.component"))
        .groupBy(F.col("id").alias("a"), F.col("pivot.id").alias("b"))
        .agg(
            F.count("*").alias("bands"),
            F.any_value("n_shingles").alias("size_a"),
            F.any_value("pivot.n_shingles").alias("size_b"),
        )
    )
    # The pivot met in most bands is the most alike.
    return (
        beside.groupBy("a")
        .agg(F.max_by(F.struct("b", "size_a", "size_b"), F.struct("bands", "b")).alias("best"))
        .select("a", "best.*")
    )


def _with_outsiders(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket that could still connect two components.

    Shingles that few documents of a cluster have (a cluster is what shared buckets
    connect) are rare. Without a common rare shingle, the other shingles of the
    smaller set bound the similarity. Pairs that this bound rules out are looked up
    by their common rare shingles instead, at most ``RARE`` partners for each. So a
    large group whose members each changed something else makes few pairs, and none
    that can be a link is left out. A pair that shares several buckets comes from the
    smallest of them only.
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = (
        parts.groupBy("bucket")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .select("bucket", "largest")
    )
    opened = stored(members.join(largest, "bucket"), "open")
    firsts = opened.groupBy("bucket").agg(F.min("id").alias("b"))
    meetings = opened.join(firsts, "bucket").select(F.col("id").alias("a"), "b").distinct()
    clusters = connected_components(meetings).withColumnRenamed("component", "cluster")
    entries = sets.join(clusters, "id").select(
        "cluster", "id", F.size("shingles").cast("bigint").alias("n_shingles"), F.explode("shingles").alias("shingle")
    )
    few = entries.groupBy("cluster", "shingle").agg(F.count("*").alias("n")).filter(F.col("n") <= RARE)
    rare = stored(entries.join(few, ["cluster", "shingle"]), "rare")

    # At most one bucket per band, so the lists stay short.
    documents = opened.groupBy("id", "n_shingles", "component").agg(F.collect_set("bucket").alias("buckets"))
    documents = documents.join(rare.groupBy("id", "n_shingles").agg(F.count("*").alias("rare")), ["id", "n_shingles"], "left")
    documents = documents.select(
        "id",
        "component",
        F.col("n_shingles").alias("size"),
        (F.col("n_shingles") - F.coalesce("rare", F.lit(0))).alias("usual"),
        "buckets",
    )
    usual = F.least("usual_a", "usual_b")
    possible = _reaches(usual, percent)

    a, b = _two_sides(opened.select("bucket", "id", "largest").join(documents, "id"), "bucket")
    by_bucket = (
        a.filter("component_a <> largest_a")
        .join(b, "bucket")
        .filter("component_a <> component_b")
        .filter((F.col("component_b") == F.col("largest_b")) | (F.col("id_a") < F.col("id_b")))
        .filter(possible)
        .filter(F.array_min(F.array_intersect("buckets_a", "buckets_b")) == F.col("bucket"))
    )
    a, b = _two_sides(rare.filter("n > 1").select("cluster", "shingle", "id").join(documents.drop("buckets"), "id"), "cluster", "shingle")
    by_rare = (
        a.join(b, ["cluster", "shingle"])
        .filter("id_a < id_b and component_a <> component_b")
        .filter(_similar_sizes("size_a", "size_b", percent) & ~possible)
        .groupBy("id_a", "id_b", "size_a", "size_b", "usual_a", "usual_b")
        .agg(F.count("*").alias("common"))
        .filter(_reaches(usual + F.col("common"), percent))
    )
    columns = [F.col("id_a").alias("a"), F.col("id_b").alias("b"), "size_a", "size_b"]
    return by_bucket.select(columns).unionByName(by_rare.select(columns))


def _reaches(common: Column, percent: int) -> Column:
    """Sets of ``size_a`` and ``size_b`` with that many common shingles are similar enough."""
    return 100 * common >= percent * (F.col("size_a") + F.col("size_b") - common)


def _two_sides(rows: DataFrame, *keys: str) -> list[DataFrame]:
    """``rows`` twice for a join with itself on ``keys``, other columns ending in ``_a`` and ``_b``."""
    rest = [c for c in rows.columns if c not in keys]
    return [rows.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in rest]) for side in "ab"]


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Documents without words are kept. Repeated rows of a kept id stay once; rows
    without an id cannot be told apart from each other and are left out.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, percent=percent)
    kept = groups.filter("id = component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
