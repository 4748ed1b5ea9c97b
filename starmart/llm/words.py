"""Words as every text operator here counts them: runs of characters other
than a space or the control characters from tab to carriage return."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def spaced(text: Column) -> Column:
    """``text`` with every white-space character turned into a space."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def word_array(text: Column) -> Column:
    """Array of the words of ``text``; empty for texts without a word, NULL for NULL."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text``, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def lower_words(text: str | None) -> list[bytes]:
    """Words of ``text`` as UTF-8 with A-Z in lower case; other letters keep their case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` word hashes; of the whole sequence if it is shorter."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * MULTIPLIER + hashes[k : k + n]
    return mixed(out)


def chunks(lengths: Sequence[int], limit: int) -> list[tuple[int, int]]:
    """Ranges of consecutive items whose lengths add up to ``limit`` at most, or single items."""
    out, start, total = [], 0, 0
    for i, n in enumerate(lengths):
        if i > start and total + n > limit:
            out.append((start, i))
            start, total = i, 0
        total += n
    if start < len(lengths):
        out.append((start, len(lengths)))
    return out
