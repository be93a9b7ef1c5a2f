"""Keyed cell tables: one row per array cell, many arrays per table.

A keyed matrix table has columns ``key, i0, i1, v``.  Stored tables may hold
exact repeats of a cell and may miss cells, so every array job starts from
:func:`dedupe_cells` and :func:`shape_report`, and keeps only complete arrays
through :func:`valid_cells`.

Plan shape: the repeat count is a hash aggregate on the full cell coordinate
(map-side partial aggregation, so repeated cells never cross the network
twice); the per-array report is a second aggregate whose partial step emits one
row per array and partition; the join back to the cells is on the array key.
AQE turns that join into a broadcast when the measured report is small, and
splits an oversized array's partition when one array is far larger than the
rest.  No window spans a whole array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"


def extent_name(axis: int) -> str:
    """Name of the length column of ``axis`` in shape tables."""
    return f"n{axis}"


def dedupe_cells(
    cells: DataFrame, key: str | Sequence[str], coords: Sequence[str] = ("i0", "i1"),
    value: str = "v",
) -> DataFrame:
    """One row per distinct cell with the number of stored copies.

    Rows equal in (key, coords) are exact copies, so any copy's value serves.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return cells.groupBy(*keys, *coords).agg(
        F.any_value(value).alias(value), F.count(F.lit(1)).alias(COPIES)
    )


def shape_report(
    distinct: DataFrame, key: str | Sequence[str], coords: Sequence[str] = ("i0", "i1"),
    more: Sequence[Column] = (),
) -> DataFrame:
    """Per array: length of every axis (max coordinate + 1), distinct cells,
    repeats and whether every coordinate of that shape is present. ``more``
    are further aggregates of an array's cells."""
    keys = [key] if isinstance(key, str) else list(key)
    extents = [(F.max(c) + 1).alias(extent_name(a)) for a, c in enumerate(coords)]
    rep = distinct.groupBy(*keys).agg(
        *extents,
        F.count(F.lit(1)).alias("n_cells"),
        (F.sum(COPIES) - F.count(F.lit(1))).alias("n_repeats"),
        F.min(F.least(*[F.col(c) for c in coords]) if len(coords) > 1 else F.col(coords[0])).alias("_min_coord"),
        *more,
    )
    size = F.lit(1).cast("bigint")
    for a in range(len(coords)):
        size = size * F.col(extent_name(a))
    # Negative coordinates would make the max+1 extent meaningless.
    return rep.withColumn(
        "valid", (F.col("n_cells") == size) & (F.col("_min_coord") >= 0)
    ).drop("_min_coord")


def valid_cells(
    cells: DataFrame, key: str | Sequence[str], coords: Sequence[str] = ("i0", "i1"),
    value: str = "v",
) -> DataFrame:
    """Distinct cells of complete arrays, with their axis lengths ``n0, n1, ...``."""
    keys = [key] if isinstance(key, str) else list(key)
    distinct = dedupe_cells(cells, keys, coords, value)
    shapes = (
        shape_report(distinct, keys, coords)
        .where("valid")
        .select(*keys, *[extent_name(a) for a in range(len(coords))])
    )
    return distinct.drop(COPIES).join(shapes, keys, "inner")


def row_major_flat(coords: Sequence[str] = ("i0", "i1")) -> F.Column:
    """Row-major offset ``sum(i_k * stride_k)`` from the ``n*`` length columns."""
    flat = F.col(coords[0])
    for a in range(1, len(coords)):
        flat = flat * F.col(extent_name(a)) + F.col(coords[a])
    return flat


def unflat(flat: F.Column, shape: Sequence[F.Column | int]) -> list[F.Column]:
    """Coordinates of a row-major offset in an array of the given shape."""
    dims = [F.lit(d) if isinstance(d, int) else d for d in shape]
    out = []
    stride = F.lit(1).cast("bigint")
    strides = []
    for d in reversed(dims):
        strides.append(stride)
        stride = stride * d
    strides.reverse()
    for a, d in enumerate(dims):
        out.append(F.pmod(F.floor(flat / strides[a]).cast("bigint"), d.cast("bigint")))
    return out


def from_nested(df: DataFrame, key: str | Sequence[str], col: str, rank: int) -> DataFrame:
    """Nested lists (``rank`` levels deep) to a cell table ``key, i0 .. i{rank-1}, v``.

    One ``posexplode`` per level; each runs inside the scan's generated code.
    Ragged input is not rejected here -- check it with :func:`rectangular_report`
    first, and keep only complete arrays with :func:`valid_cells`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = df.select(*keys, F.col(col).alias("_l0"))
    for level in range(rank):
        out = out.select(
            *keys, *[f"i{a}" for a in range(level)],
            F.posexplode(f"_l{level}").alias(f"i{level}", f"_l{level + 1}"),
        ).withColumn(f"i{level}", F.col(f"i{level}").cast("bigint"))
    return out.withColumnRenamed(f"_l{rank}", "v")


def rectangular_report(df: DataFrame, key: str | Sequence[str], col: str, rank: int) -> DataFrame:
    """Per key: least and greatest list length at every nesting depth, and
    whether the nesting is rectangular (equal lengths at each depth, no
    missing list).  Lengths at depth d are gathered with ``flatten`` inside the
    row, then reduced by one aggregate per key."""
    keys = [key] if isinstance(key, str) else list(key)
    levels = [F.array(F.col(col))]
    for _ in range(rank - 1):
        levels.append(F.flatten(levels[-1]))
    aggs = []
    for d, lv in enumerate(levels):
        sizes = F.transform(lv, lambda x: F.coalesce(F.size(x), F.lit(-1)))
        aggs += [F.min(F.array_min(sizes)).alias(f"min_len{d}"), F.max(F.array_max(sizes)).alias(f"max_len{d}")]
    rep = df.groupBy(*keys).agg(*aggs)
    ok = F.lit(True)
    for d in range(rank):
        ok = ok & (F.col(f"min_len{d}") == F.col(f"max_len{d}")) & (F.col(f"min_len{d}") >= 0)
    return rep.withColumn("rectangular", ok)
