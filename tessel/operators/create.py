"""Array creation: ranges, constant arrays and seeded random arrays.

Every constructor starts from ``spark.range`` (split across tasks by Spark)
and derives coordinates from the row-major offset, so creating an array of
any size sends nothing through the driver or a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.numeric import uniform01
from tessel.operators.cells import extent_name, unflat


def _size(shape: Sequence[int]) -> int:
    if any(d < 0 for d in shape):
        raise ValueError(f"negative length in shape {tuple(shape)!r}")
    return math.prod(shape)


def _grid(spark: SparkSession, shape: Sequence[int], partitions: int | None = None) -> DataFrame:
    n = _size(shape)
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    coords = unflat(F.col("id"), list(shape))
    return base.select(
        F.col("id").alias("_flat"),
        *[c.alias(f"i{a}") for a, c in enumerate(coords)],
        *[F.lit(d).cast("bigint").alias(extent_name(a)) for a, d in enumerate(shape)],
    )


def full(spark: SparkSession, shape: Sequence[int], value, partitions: int | None = None) -> DataFrame:
    """Array of ``shape`` filled with ``value``."""
    return _grid(spark, shape, partitions).withColumn("v", F.lit(value)).drop("_flat")


def zeros(spark: SparkSession, shape: Sequence[int]) -> DataFrame:
    """Array of 0.0."""
    return full(spark, shape, 0.0)


def ones(spark: SparkSession, shape: Sequence[int]) -> DataFrame:
    """Array of 1.0."""
    return full(spark, shape, 1.0)


def arange(spark: SparkSession, start: float, stop: float, step: float = 1.0) -> DataFrame:
    """Half-open range ``start, start + step, ...`` below ``stop`` (steps may be
    fractional or negative), as a rank-1 array ``i0, v, n0``."""
    if step == 0:
        raise ValueError("step must not be zero")
    n = max(0, math.ceil((stop - start) / step))
    return spark.range(n).select(
        F.col("id").alias("i0"), (F.lit(float(start)) + F.col("id") * F.lit(float(step))).alias("v"),
        F.lit(n).cast("bigint").alias("n0"))


def ranges(df: DataFrame, keys: str | Sequence[str], start: Column, stop: Column, step: float, chunk: int = 1 << 16) -> DataFrame:
    """A half-open range for every row of ``df``, as ``keys, k, x`` with
    ``x = start + k * step`` below ``stop``; ``step`` is positive.

    A range is cut into pieces of ``chunk`` values, which are dealt out before
    they are filled, so one huge range runs in several tasks. Rows where start
    or stop is null, or that have nothing below stop, give no rows.
    """
    if step <= 0:
        raise ValueError("step must be positive")
    keys = [keys] if isinstance(keys, str) else list(keys)
    zero = F.lit(0).cast("bigint")
    sized = df.select(*keys, start.cast("double").alias("_start"), F.ceil((stop.cast("double") - start.cast("double")) / step).alias("_n")).where("_n > 0")
    # A given number of partitions, since adaptive execution would join those of few bytes.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = sized.withColumn("_piece", F.explode(F.sequence(zero, F.floor((F.col("_n") - 1) / chunk)))).repartition(tasks, *keys, "_piece")
    last = F.least(F.col("_n"), (F.col("_piece") + 1) * chunk) - 1
    return pieces.select(*keys, "_start", F.explode(F.sequence(F.col("_piece") * chunk, last)).alias("k")).select(*keys, "k", (F.col("_start") + F.col("k") * step).alias("x"))


def rand(spark: SparkSession, shape: Sequence[int], seed: int) -> DataFrame:
    """Uniform draws in [0, 1), one per cell, from the seed and the cell's
    offset only (the same whatever the partitioning)."""
    g = _grid(spark, shape)
    return g.withColumn("v", uniform01(seed, F.col("_flat"))).drop("_flat")


def uniform(spark: SparkSession, low: float, high: float, shape: Sequence[int], seed: int) -> DataFrame:
    """Uniform draws in [low, high)."""
    g = _grid(spark, shape)
    return g.withColumn("v", F.lit(float(low)) + F.lit(float(high - low)) * uniform01(seed, F.col("_flat"))).drop(
        "_flat")
