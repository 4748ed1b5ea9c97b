"""Texts within a few edits of each other, against comparing every pair."""

from __future__ import annotations

import random

import pytest

from starmart.operators.similar import similar_texts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rng: random.Random, text: str) -> str:
    """A made-up misspelling: up to three characters taken out, put in or replaced."""
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "A", "É", "𝄞"]) + text[at + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("most", [1, 2])
def test_equals_comparing_every_pair(spark, most):
    rng = random.Random(most)
    left = ["".join(rng.choice("ABÉ𝄞") for _ in range(n)) for n in [*range(1, 20), 2, 3, 3, 4, 4, 5, 60]]
    right = [changed(rng, text) for text in left for _ in range(4)]
    frames = [spark.createDataFrame([(t,) for t in [*texts, None, "", texts[0]]], f"{name} string") for texts, name in ((left, "a"), (right, "b"))]
    expected = {(a, b, edits(a, b)) for a in left for b in right if b and edits(a, b) <= most}
    got = [tuple(row) for row in similar_texts(*frames, "a", "b", most, short=8).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
