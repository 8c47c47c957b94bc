"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Entries are rounded to whole steps first. The scatter matrix of whole numbers is
exact, however large their common offset is, and so is its characteristic
polynomial: it is worked out modulo many primes, each by reduction to Hessenberg
form in a task of its own, and put together by Chinese remaindering. All roots of
a symmetric matrix are real, so Descartes' rule of signs counts the roots above any
point exactly. Bisection with that count isolates each eigenvalue, repeated ones
included, and inverse iteration in long decimals gives the vectors belonging to it.

The driver holds one matrix of the vectors' dimension; all that grows with the
table is done by tasks.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.session import ship_package, work_dir

# Steps for each unit of an entry.
STEPS = 64

# Entries are split into digits of this many bits: products of two, summed over a
# batch of up to 2^13 rows, are exact in a double.
DIGIT_BITS = 20
BATCH_ROWS = 1 << 13

# Sums leave a task in parts of this many bits, so that adding them up cannot overflow.
PART_BITS = 60
PARTS = 4

# Eigenvalues are isolated to this many bits, and vectors solved with these decimal digits.
ROOT_BITS = 72
DIGITS = 60


def steps(vector: str):
    """A vector's entries as whole steps; those beyond 64 bits are the largest or smallest number."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def as_matrix(column) -> np.ndarray:
    """An Arrow list column of equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in exact whole numbers."""
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for start in range(0, len(rows), BATCH_ROWS):
        rest, digits = rows[start : start + BATCH_ROWS], []
        while ((rest != 0) & (rest != -1)).any():
            digits.append((rest & ((1 << DIGIT_BITS) - 1)).astype(float))
            rest = rest >> DIGIT_BITS
        digits.append(rest.astype(float))  # the sign
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                if a.any() and b.any():
                    total += (a.T @ b).astype(np.int64).astype(object) << (DIGIT_BITS * (i + j))
    return total


def sums_of(batches):
    """One task's sums of a one before each vector, times itself, in parts."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            rows = as_matrix(batch.column(0))
            total = total + products(np.column_stack([np.ones(len(rows), dtype=np.int64), rows]))
    if isinstance(total, int):
        return
    at, values = np.triu_indices(len(total)), []
    rest = total[at]
    for _ in range(PARTS - 1):
        values.append((rest & ((1 << PART_BITS) - 1)).astype(np.int64))
        rest = rest >> PART_BITS
    values.append(rest.astype(np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*at, *values)], names=["i", "j", *[f"part{k}" for k in range(PARTS)]])


def scatter(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count n, sums S and n times the centred scatter (n^2 times the covariance), all exact."""
    parts = [f"part{k}" for k in range(PARTS)]
    sums = fit.mapInArrow(sums_of, "i long, j long, " + ", ".join(f"{p} long" for p in parts))
    sums = sums.groupBy("i", "j").agg(*[F.sum(F.col(p).cast("decimal(38,0)")).alias(p) for p in parts]).collect()
    size = 1 + max((r.j for r in sums), default=0)
    total = np.zeros((size, size), dtype=object)
    for r in sums:
        total[r.i, r.j] = total[r.j, r.i] = sum(int(r[p]) << (PART_BITS * k) for k, p in enumerate(parts))
    n, s = total[0, 0], total[0, 1:]
    return n, s, n * total[1:, 1:] - np.outer(s, s)


def is_prime(n: int) -> bool:
    """Miller and Rabin's test; these bases decide every number below 3.2 billion."""
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The characteristic polynomial modulo a prime below 2^31, constant term first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        row = k + 1 + pivots[0]
        h[[k + 1, row]] = h[[row, k + 1]]
        h[:, [k + 1, row]] = h[:, [row, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(1)) % p
    # Row k holds the polynomial of the leading k by k block.
    polys = np.zeros((d + 1, d + 1), dtype=np.int64)
    polys[0, 0] = 1
    for k in range(d):
        weights, below = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        polys[k + 1, 1:] = polys[k, :-1]
        polys[k + 1] = (polys[k + 1] - (weights[:, None] * polys[: k + 1] % p).sum(0)) % p
    return polys[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant term first, of a symmetric matrix without negative eigenvalues.

    Tasks take the primes; with d rows and trace t, no coefficient exceeds (1 + t/d)^d.
    """
    d = len(matrix)
    primes = primes_beyond(2 * (2 + int(matrix.trace()) // d) ** d)

    def run(batches):
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tolist() for c in found], pa.list_(pa.int64()))], names=["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    dealt = spark.range(len(primes), numPartitions=tasks).select(F.get(F.lit(primes), F.col("id").cast("int")).cast("long").alias("p"))
    whole = reduce(int.__mul__, primes)
    total = [0] * (d + 1)
    for p, residues in dealt.mapInArrow(run, "p long, c array<long>").collect():
        unit = whole // p * pow(whole // p, -1, p)
        total = [t + unit * c for t, c in zip(total, residues)]
    return [(t + whole // 2) % whole - whole // 2 for t in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, when all are real: the sign changes around it."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The largest positive roots, repeated ones as often as they occur."""
    d = len(polynomial) - 1
    fine = [c << (ROOT_BITS * (d - k)) for k, c in enumerate(polynomial)]
    top = (-polynomial[d - 1] << ROOT_BITS) + 1
    above, roots = {0: roots_above(fine, 0), top: 0}, []
    for k in range(min(count, above[0])):
        low = max(t for t, n in above.items() if n > k)
        high = min(t for t, n in above.items() if n <= k)
        while high - low > 1 + (low >> ROOT_BITS):
            middle = (low + high) // 2
            above[middle] = roots_above(fine, middle)
            low, high = (middle, high) if above[middle] > k else (low, middle)
        roots.append(Decimal(low + high) / (2 << ROOT_BITS))
    return roots


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchanges; a vanished pivot counts as a very small one."""
    a = np.column_stack([matrix, right])
    d = len(matrix)
    tiny = max(abs(a[:, :d]).max(), Decimal(1)).scaleb(-DIGITS)
    for k in range(d):
        row = k + int(np.argmax(abs(a[k:, k])))
        a[[k, row]] = a[[row, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1 :, k:] -= (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k:]
    x = a[:, d]
    for k in range(d - 1, -1, -1):
        x[k] = (x[k] - a[k, k + 1 : d] @ x[k + 1 :]) / a[k, k] if k < d - 1 else x[k] / a[k, k]
    return x


def unit_vectors(matrix: np.ndarray, values: list[Decimal]) -> np.ndarray:
    """Orthogonal unit eigenvectors for the given eigenvalues, one a row; the largest entry is positive."""
    exact = np.vectorize(Decimal, otypes=[object])(matrix)
    found = []
    for k, value in enumerate(values):
        shifted = exact - value * np.eye(len(matrix), dtype=int)
        x = np.array([Decimal((7 * i * i + 3 * i * k + k) % 11 + 1) for i in range(len(matrix))], dtype=object)
        for _ in range(3):
            x = solve(shifted, x)
            for _ in range(2):
                x = x / abs(x).max()
                for other in found:
                    x = x - (x @ other) * other
            x = x / (x @ x).sqrt()
        found.append(x if x[np.argmax(abs(x))] > 0 else -x)
    return np.array(found, dtype=object)


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * rows - sums`` in exact whole numbers."""
    largest = max(-int(rows.min()), int(rows.max()), 1) * n + max(map(abs, sums))
    kind = np.int64 if largest * largest * rows.shape[1] < 1 << 63 else object
    return rows.astype(kind) * n - sums.astype(kind)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Each vector's whitened components, by falling share of the variance.

    The covariance is that of the distinct vectors of whole steps. Returns ``key``,
    ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (the squared
    distance of the vector from the mean, times n^2; null beyond 38 digits), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error``, the largest
    difference between the covariance of all whitened distinct vectors and the
    identity.

    Vectors that are null, empty or hold a null, infinite or undefined entry are left
    out, as are those of another length than most. Vectors that repeat count once in
    the covariance, and each row has its result. Components without variance have
    none, so equal vectors, a single one and an empty table give an empty result.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where((F.size(vector) > 0) & finite)
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(length)).select("key", steps("vector").alias("steps"))
    folder = work_dir(spark, "whitening")
    rows.select("steps").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)

    n, sums, matrix = scatter(fit)
    with localcontext(prec=DIGITS):
        values = largest_roots(characteristic_polynomial(spark, matrix), components) if n > 1 else []
        trace = Decimal(int(matrix.trace())) if n > 1 else Decimal(1)
        explained = [float(v / trace) for v in values]
        # Divided by n times the root of the variance: what is projected is n times the centred vector.
        project = np.array([[float(c / v.sqrt()) for c in x] for x, v in zip(unit_vectors(matrix, values), values)]).T
    if not values:
        return rows.where("false").selectExpr(
            f"key AS {key}", "0 AS component", "0L AS n", "CAST(0 AS decimal(38,0)) AS deviation", "0D AS whitened",
            "0D AS explained", "0D AS identity_error",
        )

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                from_mean = centred(as_matrix(batch.column(1)), n, sums)
                squares = [Decimal(int(s)) if s < 10**38 else None for s in (from_mean * from_mean).sum(1)]
                whitened = from_mean.astype(float) @ project
                lists = pa.ListArray.from_arrays(np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32), whitened.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(squares, pa.decimal128(38, 0)), lists], names=["key", "deviation", "whitened"]
                )

    def covariance(batches):
        total = np.zeros((len(values),) * 2)
        for batch in batches:
            if batch.num_rows:
                whitened = centred(as_matrix(batch.column(0)), n, sums).astype(float) @ project
                total += whitened.T @ whitened
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (i, j, total)], names=["i", "j", "total"])

    sums_of_products = fit.mapInArrow(covariance, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    identity = F.when(F.col("i") == F.col("j"), 1).otherwise(0)
    error = sums_of_products.agg(F.max(F.abs(F.col("total") / n - identity))).first()[0]
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(run, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    return found.select(F.col("key").alias(key), "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        key, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
