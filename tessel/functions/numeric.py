"""Numeric column expressions with array-library semantics.

Spark's defaults differ from the array semantics we follow in a few places:
``log`` of zero or a negative number is NULL (we want -inf and NaN),
``round`` rounds half away from zero (we round half to even after scaling),
and ``pow`` always returns a double (integer powers stay integers here).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def round_half_even(col: Column, decimals: int) -> Column:
    """Scale by 10**decimals, round to the nearest integer with ties to even,
    and scale back: the same steps as the usual array ``round``."""
    scale = float(10**decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def guarded_log(x: Column) -> Column:
    """Natural log that gives -inf at 0 and NaN below 0 instead of NULL."""
    return (
        F.when(x == 0, F.lit(float("-inf")))
        .when(x < 0, F.lit(float("nan")))
        .otherwise(F.ln(x))
    )


def guarded_sqrt(x: Column) -> Column:
    """Square root that gives NaN below 0."""
    return F.when(x < 0, F.lit(float("nan"))).otherwise(F.sqrt(x))


def int_power(x: Column, n: int) -> Column:
    """``x ** n`` for a non-negative integer ``n`` by repeated multiplication,
    so integer columns stay integers (and overflow raises under ANSI mode)."""
    if n < 0:
        raise ValueError("integer power needs a non-negative exponent")
    if n == 0:
        return F.lit(1).cast("bigint")
    out = x
    for _ in range(n - 1):
        out = out * x
    return out


def uniform01(seed: int, *identity: Column | str, stream: str = "u") -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed``, ``stream`` and
    the identity columns.

    The draw is the top 53 bits of a 64-bit xxhash of those values, so it is
    the same for a cell however the data is partitioned, ordered or
    recomputed after an executor loss -- unlike ``rand(seed)``, whose values
    depend on the partition layout.  Different ``stream`` names give
    independent draws for the same identity.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_between(
    low: float, high: float, seed: int, *identity: Column | str, stream: str = "u"
) -> Column:
    """A uniform draw in [low, high); see :func:`uniform01`."""
    return F.lit(float(low)) + F.lit(float(high - low)) * uniform01(
        seed, *identity, stream=stream
    )


def compare(x: Column, op: str, other) -> Column:
    """Elementwise comparison where NaN compares false, as in array
    libraries (Spark otherwise treats NaN as the largest value)."""
    o = other if isinstance(other, Column) else F.lit(other)
    ops = {"<": x < o, "<=": x <= o, ">": x > o, ">=": x >= o, "==": x == o, "!=": x != o}
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    res = ops[op]
    nan = F.isnan(x) | (F.isnan(o) if isinstance(other, Column) or isinstance(other, float) else F.lit(False))
    return F.when(nan, F.lit(op == "!=")).otherwise(res)


def nan_min(x: Column) -> Column:
    """Minimum that is NaN when any value is NaN (Spark's ``min`` skips it)."""
    return F.when(F.max(F.isnan(x).cast("int")) == 1, F.lit(float("nan"))).otherwise(F.min(x))


def nan_max(x: Column) -> Column:
    """Maximum that is NaN when any value is NaN."""
    return F.when(F.max(F.isnan(x).cast("int")) == 1, F.lit(float("nan"))).otherwise(F.max(x))
