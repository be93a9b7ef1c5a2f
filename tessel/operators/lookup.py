"""Record lookups and matches: case-insensitive dictionary lookup, currency
conversion at fixed rates, matching records on chosen fields and typed plus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType


def lookup_ignore_case(df: DataFrame, col: str, mapping: DataFrame, key: str, label: str) -> DataFrame:
    """Left-join ``mapping`` on ``lower(df[col]) = lower(mapping[key])``.

    ``mapping`` keys must be unique ignoring case.  The join is a plain
    equi-join: AQE broadcasts the mapping when its measured size is small and
    shuffles both sides otherwise, so a large dictionary still works.
    """
    m = mapping.select(F.lower(F.col(key)).alias("_k"), F.col(label))
    return df.withColumn("_k", F.lower(F.col(col))).join(m, "_k", "left").drop("_k")


def convert_currency(df: DataFrame, amount: str, rates: Mapping[str, float]) -> DataFrame:
    """One row per input row and currency: ``amount / rate`` (rates are in
    source units per target unit).

    The rates are a literal array of (currency, rate) structs exploded on
    every row, so the conversion is a generator inside the scan's stage:
    no join and no shuffle.
    """
    table = F.array(*[F.struct(F.lit(k).alias("currency"), F.lit(float(v)).alias("rate"))
                      for k, v in rates.items()])
    return (df.withColumn("_r", F.explode(table))
            .withColumn("currency", F.col("_r.currency"))
            .withColumn("amount", F.col(amount) / F.col("_r.rate"))
            .drop("_r"))


def match_records(df: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Unordered pairs of distinct records equal on ``fields`` (NULL equals
    NULL), with ``student_a < student_b`` style ordering on ``id_col``.

    The self-join is on all of ``fields`` (null-safe), so its output is exactly
    the matching pairs: a group of k equal records yields k(k-1)/2 rows.
    """
    a = df.select(F.col(id_col).alias("_a"), *[F.col(f).alias(f"_a_{f}") for f in fields])
    b = df.select(F.col(id_col).alias("_b"), *[F.col(f).alias(f"_b_{f}") for f in fields])
    cond = F.col("_a") < F.col("_b")
    for f in fields:
        cond = cond & F.col(f"_a_{f}").eqNullSafe(F.col(f"_b_{f}"))
    out = a.join(b, cond, "inner")
    base = id_col.rsplit("_", 1)[0] if "_" in id_col else id_col
    return out.select(F.col("_a").alias(f"{base}_a"), F.col("_b").alias(f"{base}_b"),
                      *[F.col(f"_a_{f}").alias(f) for f in fields])


def typed_plus(df: DataFrame, left: str, right: str) -> Column:
    """``+`` chosen by type: numbers add, texts and lists concatenate.

    Mixing a number with a text or a list raises ``TypeError`` here, while
    the plan is built and before any job runs.
    """
    lt, rt = df.schema[left].dataType, df.schema[right].dataType
    if isinstance(lt, NumericType) and isinstance(rt, NumericType):
        return F.col(left) + F.col(right)
    if isinstance(lt, StringType) and isinstance(rt, StringType):
        return F.concat(F.col(left), F.col(right))
    if isinstance(lt, ArrayType) and isinstance(rt, ArrayType):
        return F.concat(F.col(left), F.col(right))
    raise TypeError(f"unsupported operand types for +: {lt.simpleString()} and {rt.simpleString()}")
