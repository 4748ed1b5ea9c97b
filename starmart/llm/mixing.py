"""Mix sources to target weights by fitting word budgets.

Every source gets a budget of words. Whole passes over the source come first;
the rest of the budget is fitted from a histogram of exact document lengths: an
even share of every length, then a bounded-knapsack search over what is still
missing. Which documents of a length are taken follows a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.storage import stored
from starmart.llm.words import word_count

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
# Words left for the exact search; the histogram's even share covers the rest.
SEARCH_WORDS = 100_000
CELLS = 1024  # parts of a length's seeded order, so that no task ranks a whole length


def targets(sizes: Sequence[int], weights: Sequence[float], most: int = MAX_PASSES) -> list[float]:
    """Budget per source: all words shared by weight, none above ``most`` times its size."""
    out = [0.0] * len(sizes)
    left, active = float(sum(sizes)), set(range(len(sizes)))
    while active:
        unit = left / sum(weights[i] for i in active)
        full = {i for i in active if unit * weights[i] > most * sizes[i]}
        for i in full or active:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(out[i] for i in full)
        active = active - full if full else set()
    return out


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words add up to ``budget``, or just under."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # Integer arithmetic: the products outgrow 64 bits on large sources.
    take = np.array([int(n) * budget // total for n in counts], np.int64)
    left = budget - int((lengths * take).sum())
    for i in np.random.default_rng(seed).permutation(len(lengths)):
        if left - lengths[i] >= SEARCH_WORDS and take[i] < counts[i]:
            take[i] += 1
            left -= int(lengths[i])
    # Sums within reach are the bits of one number; each step notes the new ones.
    reach, within, steps = 1, (1 << (left + 1)) - 1, []
    for i in range(len(lengths)):
        spare, part = min(int(counts[i] - take[i]), left // int(lengths[i])), 1
        while spare > 0 and not reach >> left & 1:
            part = min(part, spare)
            new = (reach << (part * int(lengths[i]))) & within & ~reach
            if new:
                steps.append((i, part, new))
                reach |= new
            spare, part = spare - part, part * 2
    at = reach.bit_length() - 1
    for i, part, new in reversed(steps):
        if new >> at & 1:
            take[i] += part
            at -= part * int(lengths[i])
    return take


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.sort_values("size")
    take = fit_budget(histogram["size"].to_numpy(), histogram["n"].to_numpy(), int(histogram["budget"].iloc[0]))
    return pd.DataFrame({"number": histogram["number"], "size": histogram["size"], "quota": take})


def mix_plan(docs: DataFrame, *, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` for every row of ``docs(doc_id, text, source)``.

    Sources in code point order, NULL last, have ``weights`` in turn. ``copies`` is
    how often the mix holds the document: 0 to 3. A source's copies add up to
    its target in words, as closely as its document lengths allow. Texts without
    a word weigh nothing and follow their source's whole passes. Equal input rows
    and seed give equal plans.
    """
    spark = docs.sparkSession
    place = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), "sizes"
    )
    # One row per source reaches the driver.
    sources = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sources.sort(key=lambda row: (row.source is None, row.source or ""))
    budgets = targets([row.words for row in sources], [weights[i % len(weights)] for i in range(len(sources))])
    rows = []
    for number, (row, target) in enumerate(zip(sources, budgets)):
        passes = min(MAX_PASSES, int(target // row.words)) if row.words else 0
        budget = 0 if passes == MAX_PASSES else round(target - passes * row.words)
        rows.append(Row(number=number, name=row.source, source_size=row.words, target=target, passes=passes, budget=budget))
    plan = spark.createDataFrame(
        rows, "number int, name string, source_size bigint, target double, passes int, budget bigint"
    )
    sized = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "cell", F.shiftrightunsigned("place", 54)
    )

    partial = sized.filter("budget > 0 and size > 0")
    lengths = partial.groupBy("number", "size").agg(F.count("*").alias("n"), F.first("budget").alias("budget"))
    quotas = lengths.groupBy("number").applyInPandas(_fit_source, "number int, size bigint, quota bigint")
    quotas = stored(quotas.filter("quota > 0"), "quotas")

    # The quota ends inside one cell of the length's order; only that cell is ranked.
    of_length = Window.partitionBy("number", "size")
    cells = partial.groupBy("number", "size", "cell").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(of_length.orderBy("cell"))
    last = (
        cells.withColumn("upto", upto)
        .join(quotas, ["number", "size"])
        .filter("upto - n < quota and quota <= upto")
        .select("number", "size", "cell", (F.col("quota") - F.col("upto") + F.col("n")).alias("wanted"))
    )
    rank = F.row_number().over(of_length.orderBy("place", "doc_id"))
    cuts = (
        partial.join(last, ["number", "size", "cell"])
        .withColumn("rank", rank)
        .filter("rank = wanted")
        .select("number", "size", F.col("place").alias("cut"), F.col("cell").alias("cut_cell"))
    )
    inside = (F.col("cell") < F.col("cut_cell")) | ((F.col("cell") == F.col("cut_cell")) & (F.col("place") <= F.col("cut")))
    copies = F.col("passes") + F.coalesce(inside.cast("int"), F.lit(0))
    return sized.join(cuts, ["number", "size"], "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it, numbered in ``copy``.

    Rows without an id cannot be planned and are left out; repeated rows of an id stay once per copy.
    """
    plan = mix_plan(docs, weights=weights, seed=seed).filter("doc_id is not null and copies > 0")
    copies = plan.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    names = [c for c in docs.columns if c != "copy"]
    repeated = F.explode(F.sequence(F.lit(1), copies["copies"])).alias("copy")
    return docs.select(names).join(copies, "doc_id").select(*names, repeated)
