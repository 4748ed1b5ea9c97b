"""Language identification by rank-order profiles.

A profile lists the most frequent 1- to 3-letter sequences of a language by
rank. A text is given the language whose profile its own ranking is closest
to: the sum, over the text's sequences, of how far out of place each one is.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PROFILE_SIZE = 400
# Documents per language from which profiles are learned, on average.
SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"

_BITS = 21  # of a code point
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Each code point that is a letter; a space in the place of all others."""
    return np.array([c if chr(c).isalpha() else _SPACE for c in range(sys.maxunicode + 1)], np.int64)


def sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-letter sequences of ``text`` as numbers, with their counts.

    Words are in lower case and border on one space, which counts as a letter;
    sequences reach into one word only.
    """
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    a = _letters()[points]
    a = a[np.append(True, (a[1:] != _SPACE) | (a[:-1] != _SPACE))]
    if len(a) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = (a[:-1] << _BITS) | a[1:]
    triples = (pairs[:-1] << _BITS) | a[2:]
    return np.unique(np.concatenate([a[a != _SPACE], pairs, triples[a[1:-1] != _SPACE]]), return_counts=True)


def ranking(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent sequences of ``text``, most frequent first; ties in code point order."""
    found, counts = sequences(text)
    return found[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of the learned sequences per language; ``size`` where a language lacks one."""

    languages: list[str]
    known: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, rows: list[tuple[str, int, int]], size: int = PROFILE_SIZE) -> Profiles:
        """From ``(language, sequence, rank)`` rows."""
        languages = sorted({row[0] for row in rows})
        known = np.array(sorted({row[1] for row in rows}), np.int64)
        ranks = np.full((len(known), len(languages)), size, np.int64)
        for language, sequence, rank in rows:
            ranks[np.searchsorted(known, sequence), languages.index(language)] = rank
        return cls(languages, known, ranks, size)

    def identify(self, text: str | None) -> tuple[str, float]:
        """Closest language and a score: 1 for a text ranked like the profile, 0 for nothing in common."""
        return self.identify_with_lead(text)[:2]

    def identify_with_lead(self, text: str | None) -> tuple[str, float, float]:
        """Closest language, its score, and how far that is above the next language's score."""
        own = ranking(text, self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        ranks = np.where((self.known[at] == own)[:, None], self.ranks[at], self.size)
        places = np.arange(len(own))[:, None]
        distance = np.where(ranks < self.size, np.abs(ranks - places), self.size).sum(axis=0)
        best, most = int(distance.argmin()), self.size * len(own)
        next_best = np.delete(distance, best).min(initial=most)
        return self.languages[best], 1.0 - float(distance[best]) / most, float(next_best - distance[best]) / most


def _count_sequences(batches):
    for batch in batches:
        parts = []
        for language, texts in batch.groupby("lang")["text"]:
            found, counts = zip(*map(sequences, texts))
            kinds, where = np.unique(np.concatenate(found), return_inverse=True)
            n = np.bincount(where, np.concatenate(counts), len(kinds)).astype(np.int64)
            parts.append(pd.DataFrame({"lang": language, "sequence": kinds, "n": n}))
        if parts:
            yield pd.concat(parts)


def learn_profiles(
    labelled: DataFrame, *, size: int = PROFILE_SIZE, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> Profiles:
    """Profiles from the rows of ``labelled(doc_id, text, lang)`` that have a language and a text.

    Languages with more than ``sample_per_language`` documents give a sample of
    about that size, chosen by a hash of the id, so the model costs the same
    for any corpus. Only the profiles reach the driver.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg((F.lit(float(sample_per_language)) / F.count("*")).alias("share"))
    place = (F.xxhash64(F.coalesce("doc_id", F.lit(-1))) % 1_000_000 + 1_000_000) % 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").filter(place < F.col("share") * 1_000_000).select("lang", "text")
    counts = (
        sample.mapInPandas(_count_sequences, "lang string, sequence bigint, n bigint")
        .groupBy("lang", "sequence")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence")) - 1
    top = counts.select("lang", "sequence", rank.alias("rank")).filter(F.col("rank") < size)
    return Profiles.of([tuple(row) for row in top.collect()], size)


def identify_language(text: Column, profiles: Profiles) -> Column:
    """``struct<lang, score, lead>`` for each text; lang ``und``, the others 0 where it is NULL or has no letter."""

    @F.arrow_udf("lang string, score double, lead double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.identify_with_lead(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))],
            ["lang", "score", "lead"],
        )

    return identify.asNondeterministic()(text)
