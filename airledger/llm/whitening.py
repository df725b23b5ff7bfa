"""Whitening embeddings along their strongest components.

The components are found without ever forming the covariance matrix: a block of directions is
multiplied by it in passes over the vectors, each a small sum per task.  A Chebyshev polynomial
of the covariance, built by its recurrence from such passes, damps everything below the block's
smallest value; QR and a Rayleigh-Ritz step then turn the block towards the components, until
their residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.storage import stored
from airledger.sources.tables import read_table

# A residual this small against the largest value is rounding.
CERTAIN = 1e-13
LARGEST = 2.0**63


def whole_steps(vector: Column, scale: int = 256) -> Column:
    """A vector in whole steps of ``1 / scale``, rounded down; null if it is null or holds null, NaN or infinity."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of column ``x`` of what ``part`` makes of each, an array of one fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = sum(part(_matrix(b["x"])).ravel() for b in batches if b.num_rows)
        if isinstance(here, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(here))), pa.array(here)], ["cell", "value"])

    kind = "long" if part(np.zeros((1, len(vectors.first()["x"])), np.int64)).dtype.kind == "i" else "double"
    sums = vectors.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("cell")["value"].to_numpy()


@dataclass
class Components:
    """Mean, unit directions as columns with their variances (falling), and the variance of all dimensions together."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    spread: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def _filtered(times: Callable, block: np.ndarray, values: np.ndarray, count: int, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``; small on the values from 0 to the block's least."""
    edge = max(values[-1], 1e-9 * values[0]) / 2
    # How much faster the first component grows than the last wanted one must stay within a double's digits.
    growth = [math.acosh(max(1.0, v / edge - 1)) for v in (values[0], values[count - 1])]
    degree = max(1, min(degree, int(18 / max(growth[0] - growth[1], 1e-9))))
    scale = max(values[0] / edge - 1, 1.0)
    # T(k+1) = 2 t T(k) - T(k-1) with t = V / edge - 1, each divided by its value at the largest component.
    before, now, ratio = block, (times(block) / edge - block) / scale, 1 / scale
    for _ in range(degree - 1):
        after = 1 / (2 * scale - ratio)
        before, now, ratio = now, 2 * after * (times(now) / edge - now) - ratio * after * before, after
    return now


def fit_components(vectors: DataFrame, count: int = 4, degree: int = 8, seed: int = 5) -> Components | None:
    """The ``count`` strongest components of column ``x``, all vectors of one length; None without vectors.

    Fewer come back where the vectors vary in fewer directions.  Nothing but arrays of the size
    of a block of directions leaves the tasks.  When a round no longer halves the residual, the
    block is doubled; one as wide as the vectors needs no filter.
    """
    n = vectors.count()
    if not n:
        return None
    sums = total(vectors, lambda x: x.sum(0))
    d, mean = len(sums), sums / n
    spread = float(total(vectors, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return total(vectors, part).reshape(block.shape) / n

    random = np.random.default_rng(seed)
    block = np.linalg.qr(random.standard_normal((d, min(d, 8 * count))))[0]
    count, last = min(count, d), math.inf
    while True:
        image = times(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
        block, image = block @ turn, image @ turn
        worst = np.linalg.norm(image[:, :count] - block[:, :count] * values[:count], axis=0).max()
        if worst <= CERTAIN * values[0] or block.shape[1] == d:
            break
        if worst > last / 2:
            if worst <= 100 * CERTAIN * values[0]:
                break
            wider = random.standard_normal((d, min(d, 2 * block.shape[1]) - block.shape[1]))
            block, last = np.linalg.qr(np.hstack([block, wider]))[0], math.inf
            continue
        last = worst
        block = np.linalg.qr(_filtered(times, block, values, count, degree))[0]
    kept = int((values[:count] > 1e-12 * spread).sum())
    return Components(n, sums, block[:, :kept], values[:kept], spread)


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """Each vector along the strongest components of all distinct ones, scaled to variance 1.

    ``vectors`` has ``id`` and ``vector``, which is taken in whole steps of ``1 / scale``.  Vectors that
    are null or not finite, and those of another length than most, give no rows; repeated vectors
    count once in the fit and each get their rows.  Returned are ``id``, ``component`` from 1, ``n``
    distinct vectors, ``deviation`` (exact squared distance from the mean times ``n`` squared, null if
    that exceeds a long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity at most).
    Where all vectors are equal, nothing varies and there are no components, so no rows.
    """
    spark = vectors.sparkSession
    steps = vectors.select("id", whole_steps(F.col("vector"), scale).alias("x")).where("x IS NOT NULL AND size(x) > 0")
    length = steps.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    steps = steps.where(F.size("x") == length["length"]) if length else steps
    distinct = stored(steps.select("x").distinct(), "whitening-vectors")
    fit = fit_components(distinct, count)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame(
            [], "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    covariance = total(distinct, lambda x: fit.whiten(x).T @ fit.whiten(x)).reshape(len(fit.variances), -1) / fit.n
    error = float(abs(covariance - np.eye(len(covariance))).max())

    @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
    def place(x: pa.Array) -> pa.Array:
        x = _matrix(x)
        about = ((x * float(fit.n) - fit.sums) ** 2).sum(1)
        deviation = pa.array(((x * fit.n - fit.sums) ** 2).sum(1), mask=about >= LARGEST * (1 - 1e-9))
        return pa.StructArray.from_arrays([deviation, pa.array(list(fit.whiten(x)), pa.list_(pa.float64()))], ["deviation", "whitened"])

    shares = F.array(*[F.lit(float(v / fit.spread)) for v in fit.variances])
    placed = steps.select("id", place("x").alias("p")).select("id", "p.deviation", F.posexplode("p.whitened").alias("i", "whitened"))
    return placed.select(
        "id",
        (F.col("i") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("i")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their four strongest components."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(vectors).withColumnRenamed("id", "vec_id")
