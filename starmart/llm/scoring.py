"""Language-model scores of documents: stupid backoff over three-word sequences.

Every word and every sequence of up to three words counts, however rare. Documents
are read in chunks. A chunk asks once for each of its sequences, by a 64-bit hash;
ranges of hashes are added up side by side, and each chunk gets its answers in the
order in which it asked. So a sequence that is everywhere costs one entry a chunk.
A document is scored by what the *other* documents hold: its own counts are taken
off first, so that it cannot vouch for itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import shuffle_files_removed, stored
from starmart.llm.words import MULTIPLIER, chunks, lower_words

BACKOFF = 0.4
WIDTH = 3  # words in the longest sequences
CHUNK_CHARS = 6 << 20
# Words of the corpus for each range of hashes, so that a range fits into memory at any size.
RANGE_WORDS = 1 << 21
LEAST_BITS = 10
# Turns in which the hashes are added up, each with its part of them, so that less lies on disk at once.
TURNS = 2

CHUNKS = "doc_ids array<bigint>, sizes array<bigint>, kinds binary, words binary, n_words bigint"
CHUNK_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("kinds", pa.binary()),
        ("words", pa.binary()),
        ("n_words", pa.int64()),
    ]
)
ASKED = "chunk bigint, part bigint, steps binary, counts binary"
ANSWERS = "chunk bigint, part bigint, others binary"


def _packed(values: np.ndarray) -> bytes:
    """Unsigned numbers: the bytes that the largest one needs, lowest bytes of all numbers first."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    out = np.zeros((columns.shape[1], 8), np.uint8)
    out[:, : packed[0]] = columns.T
    return out.view("<u8").ravel()


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents: hashes of the distinct words, and each document's words as places among them."""
    for batch in batches:
        texts = [text.as_py() for text in batch.column("text")]
        for start, end in chunks([len(text or "") for text in texts], CHUNK_CHARS):
            places: defaultdict[bytes, int] = defaultdict()
            places.default_factory = places.__len__  # a new word gets the next place
            read = map(lower_words, texts[start:end])
            found = [np.fromiter(map(places.__getitem__, words), np.uint64, len(words)) for words in read]
            kinds = np.fromiter(map(xxhash.xxh3_64_intdigest, places), np.uint64, len(places))
            sizes = [len(words) for words in found]
            row = {
                "doc_ids": batch.column("doc_id")[start:end].to_pylist(),
                "sizes": sizes,
                "kinds": _packed(kinds),
                "words": _packed(np.concatenate(found)),
                "n_words": sum(sizes),
            }
            yield pa.RecordBatch.from_pylist([row], CHUNK_SCHEMA)


def _sequences(row: dict, width: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Document of each word of a chunk; per length, where sequences end; and the hashes of all sequences."""
    sizes = np.array(row["sizes"], np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    before = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words = _unpacked(row["kinds"])[_unpacked(row["words"]).astype(np.int64)]
    hashes, ends = [words], [np.arange(len(owner))]
    longer = words
    for n in range(1, width):
        # Word hashes are random in every bit, so one multiplication is enough to tell orders apart.
        longer = (longer ^ (longer >> np.uint64(32))) * MULTIPLIER
        longer = np.concatenate([words[:1], longer[:-1] + words[1:]])
        ends.append(np.flatnonzero(before >= n))
        hashes.append(longer[ends[n]])
    return owner, ends, np.concatenate(hashes)


def _ask(batches: Iterable[pa.RecordBatch], width: int, bits: int, turn: int) -> Iterator[pa.RecordBatch]:
    """A chunk's distinct hashes of this turn with their counts, in ascending order, one row per range of hashes."""
    for batch in batches:
        for row in batch.to_pylist():
            hashes = _sequences(row, width)[2]
            hashes = np.sort(hashes[(hashes >> np.uint64(32)) * np.uint64(TURNS) >> np.uint64(32) == turn])
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
            hashes, counts = hashes[starts], np.diff(starts, append=len(hashes))
            parts, starts = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
            inside = hashes & np.uint64((1 << (64 - bits)) - 1)
            # Steps from one hash to the next need fewer bytes than the hashes.
            steps = [_packed(np.diff(h, prepend=np.uint64(0))) for h in np.split(inside, starts[1:])[: len(parts)]]
            counts = [_packed(c) for c in np.split(counts, starts[1:])[: len(parts)]]
            columns = [pa.array([row["chunk"]] * len(parts), pa.int64()), pa.array(parts.astype(np.int64))]
            columns += [pa.array(steps, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "part", "steps", "counts"])


def _answer(asked: pa.Table) -> pa.Table:
    """For each chunk, how often the other chunks hold what it asked for."""
    hashes = [np.cumsum(_unpacked(steps.as_py()), dtype=np.uint64) for steps in asked["steps"]]
    counts = np.concatenate([_unpacked(c.as_py()) for c in asked["counts"]]).astype(np.int64)
    _, where = np.unique(np.concatenate(hashes), return_inverse=True)
    others = np.bincount(where, counts).astype(np.int64)[where] - counts
    others = np.split(others, np.cumsum([len(h) for h in hashes])[:-1])
    return asked.select(["chunk", "part"]).append_column("others", pa.array([_packed(o) for o in others], pa.binary()))


def _elsewhere(hashes: np.ndarray, owner: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How often documents other than its own hold each sequence; ``others`` has the other chunks' counts."""
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    starts = np.flatnonzero(new)
    totals = np.repeat(others + np.diff(starts, append=len(order)), np.diff(starts, append=len(order)))
    # Sequences of one length are in the order of their documents, so a document's equal ones are neighbours.
    starts = np.flatnonzero(new | np.concatenate([[True], owner[1:] != owner[:-1]]))
    own = np.diff(starts, append=len(order))
    out = np.empty(len(order), np.int64)
    out[order] = totals - np.repeat(own, own)
    return out


def _scorer(width: int, total: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        sizes = np.array(row["sizes"], np.int64)
        scores = np.zeros(len(sizes))
        if row["n_words"]:
            owner, ends, hashes = _sequences(row, width)
            others = [_unpacked(o.as_py()) for o in answers.sort_by("part")["others"]]
            counts = _elsewhere(hashes, np.concatenate([owner[e] for e in ends]), np.concatenate(others).astype(np.int64))
            counts = np.split(counts, np.cumsum([len(e) for e in ends])[:-1])
            shorter = np.log(np.maximum(counts[0], 1))
            each = shorter - np.log(np.maximum(total - sizes, 1))[owner]
            for end, count in zip(ends[1:], counts[1:]):
                known = np.log(np.maximum(count, 1))
                each[end] = np.where(count > 0, known - shorter[end - 1], np.log(BACKOFF) + each[end])
                shorter[end] = known
            scores = np.bincount(owner, each, len(sizes))
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": sizes, "score": scores})

    return score


def score_documents(docs: DataFrame, *, width: int = WIDTH) -> DataFrame:
    """``(doc_id, n_words, log_probability, perplexity)`` for each document of ``docs(doc_id, text)``.

    ``log_probability`` is the natural logarithm per word under the counts of all
    other documents, for sequences of up to ``width`` words; copies of a document
    do count for it. Texts without a word get NULL for both. Rows that share an id
    are scored as one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    read = stored(docs.mapInArrow(_read, CHUNKS).withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    total = read.agg(F.sum("n_words")).first()[0] or 0
    bits = max(LEAST_BITS, (total // RANGE_WORDS).bit_length())
    turns = []
    for turn in range(TURNS):
        asked = read.mapInArrow(partial(_ask, width=width, bits=bits, turn=turn), ASKED)
        with shuffle_files_removed(docs.sparkSession):
            turns.append(stored(asked.groupBy("part").applyInArrow(_answer, ANSWERS), "answers"))
    answers = reduce(DataFrame.unionAll, turns)
    scored = (
        read.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(_scorer(width, total), "doc_id bigint, n_words bigint, score double")
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("score"))
    )
    per_word = F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words"))
    return scored.select("doc_id", "n_words", per_word.alias("log_probability"), F.exp(-per_word).alias("perplexity"))
