"""Quality rules: hard limits, then robust multivariate outliers.

Each document becomes a vector of transformed text statistics. For every
language and source, the minimum covariance determinant method estimates the
centre and covariance of the ordinary documents: starting from the documents
nearest to the median, it repeats "fit, measure, keep the nearest share". A
document is rejected when its Mahalanobis distance from that fit is too large.

Everything is column expressions and grouped sums; a group of any size costs a
few sums per task, and no texts move.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import SPACES, spaced, word_array

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Statistics in the vector, and the spread each is assumed to have before any
# document is seen. That prior weighs as much as PRIOR_DOCS documents: it decides
# in groups of a few documents and fades in large ones.
SPREADS = {"length": 1.0, "word_length": 0.08, "symbols": 0.05, "dup_lines": 0.15, "repeats": 0.15}
PRIOR_DOCS = 20
CORE = 0.75  # share of a group that the estimate rests on
STEPS = 3
MEDIAN_DISTANCE = 4.35  # of a chi-square variable with 5 degrees of freedom
MAX_DISTANCE = 100.0  # squared; ordinary documents stay far below


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found at least twice in ``words``.

    Each window becomes one number: its hash in the high bits, its position in
    the low ones. Sorted, equal windows are neighbours and still know their place.
    """
    n = F.size(words)
    bits = F.length(F.bin(n))

    def placed(w: Column, shift: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), shift)
            .bitwiseOR(i.cast("bigint")),
        )

    def like_next(windows: Column, shift: Column, step: int) -> Column:
        """Windows equal to the one ``step`` places on."""
        return F.filter(
            windows, lambda x, j: F.call_function("shiftright", x.bitwiseXOR(F.get(windows, j + step)), shift) == 0
        )

    def places(windows: Column, shift: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) - 1
        return F.sort_array(F.transform(windows, lambda x: x.bitwiseAND(low)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, j: F.least(F.lit(3).cast("bigint"), F.coalesce(F.get(at, j + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def counted(windows: Column, shift: Column) -> Column:
        def all_of(first: Column) -> Column:
            both = F.array_union(first, like_next(windows, shift, -1))
            return F.when(F.size(first) == 0, F.lit(0).cast("bigint")).otherwise(_bound(places(both, shift), covered))

        return _bound(like_next(windows, shift, 1), all_of)

    def count(both: Column) -> Column:
        w, shift = both["words"], both["bits"]
        return _bound(F.sort_array(placed(w, shift)), lambda s: counted(s, shift))

    found = _bound(F.struct(words.alias("words"), bits.alias("bits")), count)
    return F.when(n >= 3, found).otherwise(F.lit(0)).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    All are 0 for NULL and empty texts.
    """
    text = F.coalesce("text", F.lit(""))
    full_lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return docs.select(
        *[c for c in docs.columns if c != "text"],
        _bound(
            word_array(text),
            lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), repeated_words(w).alias("n_repeat_words")),
        ).alias("_words"),
        F.length(F.replace(spaced(text), F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
        _bound(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        (F.size(F.split(text, "\n"))).cast("bigint").alias("_lines"),
    ).select("*", "_words.*").drop("_words")


def _vector() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / words),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / F.col("_lines")),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _distance(x: Column, centre: Column, factor: Column) -> Column:
    """Squared Mahalanobis distance by forward substitution with the covariance's lower factor."""
    solved: list[Column] = []
    for i in range(len(SPREADS)):
        value = x[i] - centre[i]
        for k in range(i):
            value = value - factor[i * (i + 1) // 2 + k] * solved[k]
        solved.append(value / factor[i * (i + 1) // 2 + i])
    return sum((v * v for v in solved[1:]), solved[0] * solved[0])


def _fit(core: DataFrame) -> DataFrame:
    """Centre and covariance per group of ``core(lang, source, x)``."""
    names = list(SPREADS)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = core.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(len(names))],
        *[F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}{j}") for i, j in pairs],
    )
    weight = F.col("n") + PRIOR_DOCS
    return sums.select(
        "lang",
        "source",
        F.array(*[f"m{i}" for i in range(len(names))]).alias("centre"),
        *[
            ((F.col(f"c{i}{j}") * F.col("n") + (PRIOR_DOCS * SPREADS[names[i]] ** 2 if i == j else 0.0)) / weight).alias(f"c{i}{j}")
            for i, j in pairs
        ],
    )


def _factored(fit: DataFrame) -> DataFrame:
    """The covariance's lower Cholesky factor, row by row."""
    size = len(SPREADS)
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            fit = fit.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return fit.select("lang", "source", "centre", F.array(*[f"l{i}{j}" for i in range(size) for j in range(i + 1)]).alias("factor"))


def _beside(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their language and source in ``groups``."""
    same = [rows[c].eqNullSafe(groups[c]) for c in ("lang", "source")]
    return rows.join(groups, same, how).drop(groups["lang"], groups["source"])


def _measured(stats: DataFrame, fit: DataFrame, how: str = "inner") -> DataFrame:
    """``stats`` with the distance of each document from its group's fit."""
    distance = _distance(F.col("x"), F.col("centre"), F.col("factor"))
    return _beside(stats, fit, how).withColumn("distance", distance).drop("centre", "factor")


def _nearest(measured: DataFrame, share: float) -> DataFrame:
    """The nearest ``share`` of each group."""
    limits = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", share, 1000).alias("limit"))
    return _beside(measured, limits).filter("distance <= limit")


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs(doc_id, text, lang, source)`` with its statistics and verdict.

    ``base_failed``: under 50 words, or over half of the words in repeated
    3-word windows. ``kept``: passes those limits and is no outlier for its
    language and source. NULL languages and sources are groups of their own.
    """
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = stored(stats.select("*", failed.alias("base_failed"), F.array(*_vector()).alias("x")).drop("_lines"), "statistics")

    able = stats.filter("not base_failed").select("lang", "source", "x")
    size = len(SPREADS)
    medians = able.groupBy("lang", "source").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(size)]).alias("centre")
    )
    spread = [s if i == j else 0.0 for i, s in enumerate(SPREADS.values()) for j in range(i + 1)]
    fit = medians.withColumn("factor", F.array(*map(F.lit, spread)))
    for _ in range(STEPS):
        core = _nearest(_measured(able, fit), CORE)
        fit = stored(_factored(_fit(core)), "fit")
    # The core is narrower than its group; matching the median distance undoes that.
    typical = _measured(able, fit).groupBy("lang", "source").agg(
        F.greatest(F.percentile_approx("distance", 0.5, 1000), F.lit(MEDIAN_DISTANCE)).alias("typical")
    )
    distance = F.col("distance") * MEDIAN_DISTANCE / F.col("typical")
    measured = _beside(_measured(stats, fit, "left"), typical, "left").withColumn("distance", distance)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", kept.alias("kept"), "distance",
    )
