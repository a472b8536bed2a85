"""Whitening of embeddings from an exact, bit-sliced scatter matrix.

Components are rounded to whole steps.  Each task cuts its steps into bit planes
and packs every plane's rows into 64-bit words.  The cross-product of two
dimensions is then the sum of AND-popcounts of their planes, weighted by powers
of two.  The sums are exact integers at every size and for every partitioning;
they are centred as integers, and only the covariance is rounded, once, before
its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth.llm.tables import read_table

#: Steps of a component's unit.
STEPS = 64
#: Directions kept, from the one of most variance.
COMPONENTS = 32
#: Sums leave a task in parts of this many bits, so that they can be added as longs.
_PART = 40
#: Components from here on do not fit a step count.
_TOO_LARGE = 2.0 ** 55


def bit_planes(y: np.ndarray) -> np.ndarray:
    """Bits of non-negative integers (rows, dimensions) as words: (dimensions, bits, words)."""
    rows, dims = y.shape
    bits = max(int(y.max()).bit_length(), 1)
    packed = np.zeros((dims, bits, -(-rows // 64) * 8), np.uint8)
    for b in range(bits):
        packed[:, b, :-(-rows // 8)] = np.packbits((y >> b & 1).astype(bool).T, axis=1)
    return packed.view(np.uint64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of any two columns of integers."""
    low = x.min(0)
    planes = bit_planes(x - low)
    dims, bits, words = planes.shape
    flat = planes.reshape(dims * bits, words)
    counts = np.stack([np.bitwise_count(flat & plane).sum(1, dtype=np.int64) for plane in flat])
    # Whole Python numbers where a long might not hold the sums.
    kind = np.int64 if float(np.abs(x).max() + 1) ** 2 * len(x) < 2 ** 60 else object
    counts = counts.reshape(dims, bits, dims, bits)
    total = np.zeros((dims, dims), kind)
    for p in range(bits):
        for q in range(bits):
            total += counts[:, p, :, q].astype(kind) * kind(2 ** (p + q)) if kind is np.int64 else \
                counts[:, p, :, q].astype(object) * 2 ** (p + q)
    # Planes hold distances from each column's least value; put those values back.
    least, sums = low.astype(kind), (x - low).astype(kind).sum(0)
    return total + np.outer(least, sums) + np.outer(sums, least) + np.outer(least, least) * len(x)


def to_steps(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length in whole steps, rounded down."""
    return np.floor(np.stack(vectors.to_numpy()).astype(float) * STEPS).astype(np.int64)


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task's cross-products, with a column of ones for the sums and the number of rows."""
    parts = None
    for batch in batches:
        if len(batch):
            x = to_steps(batch["v"])
            found = cross_products(np.column_stack([x, np.ones(len(x), np.int64)]))
            split = [found & (1 << _PART) - 1, found >> _PART & (1 << _PART) - 1, found >> 2 * _PART]
            split = np.stack([s.astype(np.int64) for s in split])
            parts = split if parts is None else parts + split
    if parts is not None:
        a, b = np.triu_indices(parts.shape[1])
        yield pd.DataFrame({"a": a, "b": b, "low": parts[0, a, b], "mid": parts[1, a, b], "high": parts[2, a, b]})


def exact_scatter(usable: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors ``v``, sums of their steps, and ``n`` times the scatter around the mean times ``n``.

    All are whole Python numbers.  The driver holds a square of the dimension.
    """
    sums = (usable.mapInPandas(_products, "a int, b int, low long, mid long, high long")
            .groupBy("a", "b").agg(F.sum("low").alias("low"), F.sum("mid").alias("mid"), F.sum("high").alias("high"))
            .toPandas())
    if sums.empty:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    value = (sums["low"].astype(object) + sums["mid"].astype(object) * 2 ** _PART
             + sums["high"].astype(object) * 2 ** (2 * _PART)).to_numpy()
    size = int(sums["a"].max()) + 1
    full = np.zeros((size, size), object)
    full[sums["a"], sums["b"]] = full[sums["b"], sums["a"]] = value
    n, total = full[-1, -1], full[-1, :-1]
    return n, total, full[:-1, :-1] * n - np.outer(total, total)


def directions(n: int, centred: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Variances and unit directions (columns) of most variance, and the total variance.

    Directions in which the vectors do not vary, up to rounding, are left out.
    """
    covariance = (centred / n ** 2).astype(float)
    variance, vectors = np.linalg.eigh(covariance)
    variance, vectors = variance[::-1][:most], vectors[:, ::-1][:, :most]
    real = variance > np.finfo(float).eps * len(covariance) * max(variance[0], 0)
    return variance[real], vectors[:, real], float(np.trace(covariance))


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings: ``vec_id, n, deviation, whitened, explained, identity_error``.

    ``n`` counts the vectors fitted on, which are all that are returned.
    ``whitened`` holds the vector in up to ``most`` uncorrelated directions of
    unit variance, ``explained`` the share of the variance of each.
    ``deviation`` is the squared distance from the mean in steps, times ``n``
    squared, exact, and missing where it exceeds a long.  ``identity_error`` is
    the largest difference between the covariance of the whitened vectors and
    the identity.

    Vectors that are missing or empty, hold a missing or infinite component or
    one of 2^55 or more, or differ in length from most are left out.  Repeated
    rows count each.  Other columns are not read.  Vectors that are all equal
    have no directions.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter(
        F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < _TOO_LARGE)) & (F.size("v") > 0))
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.filter(F.size("v") == (length["length"] if length else 0))
    n, total, centred = exact_scatter(usable.select("v"))
    variance, basis, whole = directions(n, centred, most) if n else (np.zeros(0), np.zeros((0, 0)), 0.0)
    mean = np.array([t / n for t in total], float)
    scale = basis / np.sqrt(variance)
    wrapped = np.array([t % 2 ** 64 for t in total], np.uint64).view(np.int64)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ scale

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(variance), len(variance)))
        for batch in batches:
            if len(batch):
                w = project(to_steps(batch["v"]))
                found += w.T @ w
        a, b = np.indices(found.shape).reshape(2, -1)
        yield pd.DataFrame({"a": a, "b": b, "s": found.ravel()})

    error = 0.0
    if len(variance):
        measured = usable.select("v").mapInPandas(moments, "a int, b int, s double").groupBy("a", "b").agg(
            F.sum("s").alias("s"))
        error = measured.agg(F.max(F.abs(F.col("s") / n - (F.col("a") == F.col("b")).cast("double")))).first()[0]

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(batch: pd.Series) -> pd.DataFrame:
        x = to_steps(batch)
        apart = x * np.int64(n) - wrapped  # right up to multiples of 2^64, so the sum of squares is right if it fits
        exact = pd.Series((apart * apart).sum(1), dtype="Int64")
        fits = (((x - mean) * n) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
        return pd.DataFrame({"deviation": exact.where(fits), "whitened": list(project(x))})

    return (usable.withColumn("w", place.asNondeterministic()("v"))  # so that a filter on the result does not repeat it
            .select("vec_id", F.lit(n).cast("long").alias("n"), "w.deviation", "w.whitened",
                    F.lit([float(v) / whole for v in variance] if len(variance) else None).cast("array<double>")
                    .alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every usable row of ``embeddings``, whitened, with a row for each direction."""
    return (whiten(read_table(spark, location, "embeddings"))
            .select("*", F.posexplode("whitened").alias("i", "value"))
            .select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.element_at("explained", F.col("i") + 1).alias("explained"), "identity_error"))
