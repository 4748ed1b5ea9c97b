"""Token encoding, whitening and the conversation trie against the library, plain algebra and brute force.

All texts, vectors and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm import pieces, prefix_trie, queries, whitening


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# ------------------------------------------------------------------ pieces


def odd_texts(rng, n):
    letters = ["aeinrst", " ab\n", "01-=_*#/.", " ▁\t", "éßçΩж中文🙂́"]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(80))) for _ in range(n)]
    return [None, "", " ", " " * 70, "<s> </s> <0x41>", "\x00a", "x" * 3000, "the " * 3000, *texts]


def test_encoding_and_decoding_equal_the_library(spark, model_path):
    library, model = SentencePieceProcessor(model_file=model_path), pieces.read_model(model_path)
    texts = odd_texts(random.Random(5), 3000)
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    encoded = rows.withColumn("ids", pieces.encode_text(F.col("text"), model))
    for row in encoded.withColumn("decoded", pieces.decode_ids(F.col("ids"), model)).collect():
        ids = library.encode(row.text or "")
        assert row.ids == ids and row.decoded == library.decode(ids), repr(row.text)


def test_any_ids_are_decoded_as_the_library_does(model_path):
    library, codec = SentencePieceProcessor(model_file=model_path), pieces.Codec(pieces.read_model(model_path))
    rng = random.Random(6)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(300), rng.randrange(32000)]) for _ in range(rng.randrange(8))]
        assert codec.decode(ids) == library.decode(ids), ids


# --------------------------------------------------------------- whitening


def expected_whitening(vectors):
    x = np.floor(256 * np.array(vectors, float)).astype(int)
    fit = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    centred = x - fit.mean(0)
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    return len(fit), deviation, centred @ components[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def test_whitening_equals_plain_algebra(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (60, 6)) * [1, 2, 3, 4, 5, 6]
    vectors = [*vectors.tolist(), *vectors[:20].tolist()]
    unusable = [None, [], [0.5] * 5, [0.5] * 5 + [None], [0.5] * 5 + [float("nan")], [float("inf")] * 6]
    rows = spark.createDataFrame(list(enumerate([*vectors, *unusable])), "id int, vector array<double>").repartition(4)
    n, deviation, whitened, explained = expected_whitening(vectors)
    got = whitening.whitened_vectors(rows, components=4).collect()
    assert Counter(row.id for row in got) == {i: 4 for i in range(len(vectors))}
    signs = {row.component: np.sign(row.whitened * whitened[0, row.component - 1]) for row in got if row.id == 0}
    for row in got:
        at = row.component - 1
        assert row.n == n and int(row.deviation) == deviation[row.id] and row.identity_error < 1e-9
        assert row.whitened == pytest.approx(signs[row.component] * whitened[row.id, at], abs=1e-9)
        assert row.explained == pytest.approx(explained[at], rel=1e-9)


def test_equal_variances_and_flat_directions(spark):
    corners = [[a, b, 0.25] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    rows = spark.createDataFrame(list(enumerate(corners)), "id int, vector array<double>")
    got = whitening.whitened_vectors(rows).collect()
    assert {row.component for row in got} == {1, 2} and all(row.identity_error < 1e-9 for row in got)
    assert all(row.explained == pytest.approx(0.5) for row in got)
    assert whitening.whitened_vectors(rows.limit(1)).isEmpty()
    assert whitening.whitened_vectors(rows.limit(0)).isEmpty()


def test_close_eigenvalues_and_large_entries_stay_exact(spark):
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.normal(size=(5, 5)))[0]
    matrix = np.rint(turned @ np.diag([1e9 + 2, 1e9, 1e5, 10, 1]) @ turned.T * 1e4).astype(np.int64).astype(object)
    matrix = matrix @ matrix.T
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for at in (0, 3, -7):
        value, shifted = 0, at * np.eye(5, dtype=int).astype(object) - matrix
        for c in polynomial:
            value = value * at + c
        assert value == determinant(shifted.tolist())


def determinant(m):
    if len(m) == 1:
        return m[0][0]
    return sum((-1) ** j * m[0][j] * determinant([row[:j] + row[j + 1 :] for row in m[1:]]) for j in range(len(m)))


# -------------------------------------------------------------------- trie


def brute_trie(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        parent = members[node[:-1]][0] if node else None
        leaves = sum(not children[b] for b in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((convs[0], len(node), parent, len(convs), children[node], leaves, saved, digest))
    return out


@pytest.mark.parametrize("shard_nodes", [200_000, 40])
def test_trie_equals_brute_force(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(prefix_trie, "SHARD_NODES", shard_nodes)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 4)
    rng = random.Random(3)
    said = [("user", "hé"), ("user", ""), ("", "yes"), ("assistant", "yes")]
    conversations = {c: tuple(rng.choice(said) for _ in range(rng.randrange(6))) for c in range(-20, 80)}
    conversations |= {c: (said[0],) * 12 for c in range(100, 140)}
    turns = [(c, i, r or None, t or None, 1) for c, said in conversations.items() for i, (r, t) in enumerate(said)]
    rows = spark.createDataFrame(turns, "conv_id bigint, position int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = [tuple(row) for row in prefix_trie.prefix_trie(rows, ids).collect()]
    expected = brute_trie(conversations)
    assert len(got) == len(expected) and set(got) == expected


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, position int, role string, text string")
    assert prefix_trie.prefix_trie(turns, turns.select("conv_id")).isEmpty()


# ----------------------------------------------------------------- queries


def test_queries_return_their_columns(spark, odd_dir, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    texts = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.document_pieces(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for row in rows[::10]:
        ids = library.encode(texts[row.doc_id] or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert tuple(row) == (row.doc_id, len(ids), *digests)
    whitened = queries.whitened_embeddings(spark, odd_dir)
    assert dict(whitened.dtypes) == {
        "vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint",
        "whitened": "double", "explained": "double", "identity_error": "double",
    }
    assert whitened.where("identity_error < 0.0001 AND deviation >= 0").count() == whitened.count() > 0
