"""Whitening of embeddings from exact integer statistics.

Vectors are scaled to whole numbers, so their scatter matrix is exact whatever
the order of the rows. Its characteristic polynomial comes from its values modulo
many primes, one Spark task per few primes; counting sign changes locates each
eigenvalue; and one step of inverse iteration with long integers gives its
component. Neither close nor equal eigenvalues cost precision.

Only sums over all rows reach the driver: their number is the square of the
dimension, which is meant to be a few hundred at most.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate, combinations_with_replacement
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored

SCALE = 256
# Scaled entries beyond this size cannot be summed exactly.
LARGEST = 2**40
EXACT_FLOAT = 2**53
# Bits to which eigenvalues are found, compared to the sum of all, and further bits of the elimination.
ROOT_BITS = 160
GUARD_BITS = 128
PRIMES_PER_TASK = 8


@dataclass
class Whitening:
    """Mean and leading components of a set of ``n`` whole-number vectors, largest variance first."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_vector(vector: Column) -> Column:
    """``floor(256 * entry)`` of each entry; NULL if an entry is missing, not finite or beyond 2**40."""
    scaled = F.transform(vector, lambda c: c.cast("double") * SCALE)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(F.when(usable, scaled), lambda c: F.floor(c)))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of lists of ``width`` integers."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b`` of integer matrices, as Python integers where floats or 64 bits would not hold them."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT_FLOAT:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def scatter_sums(vectors: DataFrame) -> np.ndarray:
    """``sum(z * z')`` of ``z = (1, vector)`` over the rows of ``vectors(vector)``, exact."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0), len(batch.column(0)[0]))
                rows = np.hstack([np.ones((len(rows), 1), np.int64), rows])
                total = total + _product(rows.T, rows)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            sums = pa.array([Decimal(x) for x in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "sum"])

    parts = vectors.select("vector").mapInArrow(partial, "i int, j int, sum decimal(38,0)")
    entries = parts.groupBy("i", "j").agg(F.sum("sum").alias("sum")).collect()
    size = 1 + max((row.j for row in entries), default=-1)
    total = np.zeros((size, size), object)
    for row in entries:
        total[row.i, row.j] = total[row.j, row.i] = int(row["sum"])
    return total


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial modulo a prime below 2**31, leading coefficient first, by reduction to Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        at = k + pivots[0]
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        for low, shift in ((factors & 0xFFFF, 0), (factors >> 16, 16)):
            h[:, k] = (h[:, k] + (h[:, k + 1 :] @ low % p << shift)) % p
    polynomials = np.zeros((d + 1, d + 1), np.int64)  # of the leading blocks, constant coefficient first
    polynomials[0, 0] = 1
    path = np.zeros(d, np.int64)  # products of the entries below the diagonal
    for k in range(1, d + 1):
        if k > 1:
            path = path * h[k - 1, k - 2] % p
        path[k - 1] = 1
        weights = h[:k, k - 1] * path[:k] % p
        low, high = (weights & 0xFFFF) @ polynomials[:k] % p, (weights >> 16) @ polynomials[:k] % p
        polynomials[k, 1:] = polynomials[k - 1, :-1]
        polynomials[k] = (polynomials[k] - low - (high << 16)) % p
    return polynomials[d, ::-1].tolist()


def _primes(product: int) -> list[int]:
    """Primes below 2**31, from the largest, until they multiply to ``product``."""
    small = [2, 3, 5, 7]  # these bases decide every number below 3.2 billion
    found, candidate, total = [], 2**31 + 1, 1
    while total < product:
        candidate -= 2
        odd = (candidate - 1) // ((candidate - 1) & (1 - candidate))
        for base in small:
            x, exponent = pow(base, odd, candidate), odd
            while exponent != candidate - 1 and x not in (1, candidate - 1):
                x, exponent = x * x % candidate, exponent * 2
            if x != candidate - 1 and exponent != odd:
                break
        else:
            found.append(candidate)
            total *= candidate
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact characteristic polynomial of a matrix of integers without negative eigenvalues, leading coefficient first."""
    # Each coefficient is a sum of products of eigenvalues, so (1 + mean eigenvalue)**d bounds it.
    bound = (2 + int(np.trace(matrix)) // len(matrix)) ** len(matrix)
    primes = _primes(2 * bound + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["p", "residues"])

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    table = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks)
    found = table.mapInArrow(residues, "p bigint, residues array<bigint>").collect()
    product = prod(primes)
    total = [0] * (len(matrix) + 1)
    for row in found:
        others = product // row.p
        weight = others * pow(others, -1, row.p)
        total = [t + weight * r for t, r in zip(total, row.residues)]
    return [x - product if 2 * x > product else x for x in (t % product for t in total)]


def _roots_above(polynomial: list[int], at: int) -> int:
    """Number of roots above ``at`` of a polynomial whose roots are all real: the sign changes after shifting it by ``at``."""
    shifted = []
    while polynomial:
        *polynomial, last = accumulate(polynomial, lambda value, c: value * at + c)
        shifted.append(last)
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], bound: int, most: int) -> list[tuple[int, int]]:
    """The largest positive roots, rounded down to whole numbers, each with its multiplicity.

    All roots are real and at most ``bound``. Roots that only fractions tell apart count as equal.
    """
    wanted = min(most, _roots_above(polynomial, 0))
    found: list[tuple[int, int]] = []
    above = 0  # roots above the present one
    while above < wanted:
        low, high, below = 0, bound, _roots_above(polynomial, 0)  # the root lies in (low, high]
        while high - low > 1:
            middle = (low + high) // 2
            if below == above + 1:  # only this root is left between them, so the sign tells its side
                value = 0
                for c in polynomial:
                    value = value * middle + c
                right = value != 0 and (value > 0) == (below % 2 == 0)
                count = below if right else above
            else:
                count = _roots_above(polynomial, middle)
            if count > above:
                low, below = middle, count
            else:
                high = middle
        found.append((low, below - above))
        above, bound = below, low
    return found


def null_space(matrix: np.ndarray, size: int) -> np.ndarray:
    """Unit columns that span the ``size`` directions which an almost singular integer matrix shrinks most.

    One step of inverse iteration from fixed random columns; the elimination keeps GUARD_BITS further bits.
    """
    d, rng = len(matrix), random.Random(0)
    bits = max(int(x).bit_length() for x in matrix.flat)
    start = np.array([[rng.randrange(1, 2**20) << bits + GUARD_BITS for _ in range(size)] for _ in range(d)], object)
    rows = np.hstack([matrix << GUARD_BITS, start])
    for k in range(d):
        at = k + max(range(d - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, at]] = rows[[at, k]]
        factors = (rows[k + 1 :, k] << bits + GUARD_BITS) // (rows[k, k] or 1)
        rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:] >> bits + GUARD_BITS
    solution = np.zeros((d, size), object)
    for k in reversed(range(d)):
        solution[k] = (rows[k, d:] - rows[k, k + 1 : d] @ solution[k + 1 :]) // (rows[k, k] or 1)
    largest = max(abs(x) for x in solution.flat) or 1
    return np.linalg.qr(np.array([[x / largest for x in row] for row in solution]))[0]


def learn_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Mean and up to ``components`` leading components of the distinct rows of ``vectors(vector)``; None without rows.

    Directions in which the rows do not vary have no component.
    """
    sums = scatter_sums(vectors)
    if not len(sums):
        return None
    n, mean = sums[0, 0], sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(mean, mean)  # n * n times the covariance
    trace = int(np.trace(scatter))
    shift = max(0, ROOT_BITS - trace.bit_length())
    roots = []
    if trace:
        polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
        finer = [c << shift * power for power, c in enumerate(polynomial)]
        roots = largest_roots(finer, trace << shift, components)
    found, values = [np.empty((len(mean), 0))], []
    for root, size in roots:
        # The eigenvalue lies between two neighbouring whole numbers; their middle is never one itself.
        middle = 2 * root + 1
        found.append(null_space((scatter << shift + 1) - middle * np.eye(len(mean), dtype=int).astype(object), size))
        values += [middle / (trace << shift + 1)] * size
    explained = np.array(values[:components])
    return Whitening(
        n, mean.tolist(), np.hstack(found)[:, :components], explained * (trace / (n * n)), explained
    )


def whiten(vector: Column, model: Whitening) -> Column:
    """``struct<deviation, whitened>`` of each whole-number vector.

    ``deviation`` is the squared distance of ``n`` times the vector from the sum of
    all, exact (NULL beyond 38 digits); ``whitened`` has the vector's coordinate on each component, in
    standard deviations.
    """

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def apply(column: pa.Array) -> pa.Array:
        sums = np.array(model.sums, object)
        rows = _matrix(column, len(sums))
        exact = rows if np.abs(rows).max(initial=0) < 2**24 else rows.astype(object)
        squares = (exact * exact).sum(1).astype(object)
        crossed = _product(rows, sums[:, None])[:, 0]
        deviation = model.n * model.n * squares - 2 * model.n * crossed + (sums * sums).sum()
        centred = rows - np.array([s / model.n for s in model.sums])
        whitened = centred @ model.components / np.sqrt(model.variances)
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1])
        return pa.StructArray.from_arrays(
            [
                pa.array([Decimal(x) if x < 10**38 else None for x in deviation], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(ends, pa.array(whitened.ravel())),
            ],
            ["deviation", "whitened"],
        )

    return apply(vector)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened(whitened)`` and the identity matrix."""
    pairs = list(combinations_with_replacement(range(components), 2))
    if not pairs:
        return 0.0
    covariances = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]
    row = whitened.agg(*covariances).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whitened_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each usable row of ``vectors(id, vector)`` once per component, numbered from 1.

    Repeated vectors count once in the statistics. Rows are left out whose vector is
    NULL, empty, shorter than the longest one, or has an entry that ``whole_vector``
    refuses. Without two different vectors there is no component and no row.
    """
    whole = vectors.select("id", whole_vector(F.col("vector")).alias("vector")).where("vector IS NOT NULL")
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    whole = whole.where(F.size("vector") == longest)
    fitted = stored(whole.select("vector").distinct(), "vectors")
    model = learn_whitening(fitted, components) or Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))
    whitened = fitted.select(whiten(F.col("vector"), model)["whitened"].alias("whitened"))
    error = identity_error(whitened, len(model.explained))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        whole.select("id", whiten(F.col("vector"), model).alias("white"))
        .select("id", "white.deviation", F.posexplode("white.whitened").alias("at", "whitened"))
        .select(
            "id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
