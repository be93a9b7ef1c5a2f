"""Matrix products on square tiles.

Cells of a matrix are gathered into tiles of ``TILE`` x ``TILE``. A task
multiplies one row of left tiles with one column of right tiles, ``STRIP``
tiles of the inner axis at a time, so it holds a few megabytes whatever the
matrices measure, and its partial results are added up per cell. No row is
made for a single product.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 32
#: Tiles of the inner axis that one task multiplies at once.
STRIP = 128


def to_tiles(cells: DataFrame, key: str) -> DataFrame:
    """One row per tile: ``key``, its place ``ti``, ``tj``, and its ``cells``
    as (i, j, v), counted from the tile's own corner."""
    local = F.struct(*(F.pmod(c, F.lit(TILE)).cast("int").alias(n) for c, n in (("i0", "i"), ("i1", "j"))), "v")
    place = [F.floor(F.col(c) / TILE).alias(n) for c, n in (("i0", "ti"), ("i1", "tj"))]
    return cells.select(key, *place, local.alias("cell")).groupBy(key, "ti", "tj").agg(F.collect_list("cell").alias("cells"))


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix product whose integer results are exact. Floating-point units do
    it where no sum can leave their exact range; beyond 64 bits it fails."""
    if left.dtype.kind == "f" or right.dtype.kind == "f":
        return left.astype(float) @ right.astype(float)
    bound = max(map(abs, (int(left.min()), int(left.max())))) * max(map(abs, (int(right.min()), int(right.max())))) * left.shape[1]
    if bound < 1 << 53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left @ right if bound < 1 << 63 else left.astype(object) @ right.astype(object)


def _multiply_groups(rows: pa.Table, groups: np.ndarray, transposed: bool, tile: int, strips: int) -> pa.RecordBatch:
    """Products of the groups that begin at the given rows; the last entry is
    where the last one ends. The left operand's tiles come first in each."""
    names = ("pair_id", "r", "c", "strip", "t", "is_left")
    pair, r, c, strip, t, is_left = (rows[n].to_numpy() for n in names)
    cells = rows["cells"].combine_chunks()
    size = pc.list_value_length(cells).to_numpy()
    begins = np.append(0, np.cumsum(size))
    i, j, v = (cells.flatten().field(n).to_numpy() for n in ("i", "j", "v"))
    inner_is_j = np.repeat(is_left & (not transposed), size)
    inner = np.where(inner_is_j, j, i) + np.repeat((t - strip * strips) * tile, size)
    outer = np.where(inner_is_j, i, j)
    found = []
    for first, last in zip(groups, groups[1:]):
        middle = first + int(is_left[first:last].sum())
        sides = [slice(begins[x], begins[y]) for x, y in ((first, middle), (middle, last))]
        length = inner[sides[0]].max() + 1
        dense = []
        for side in sides:
            dense.append(np.zeros((outer[side].max() + 1, length), v.dtype))
            dense[-1][outer[side], inner[side]] = v[side]
        values = exact_product(dense[0], dense[1].T)
        row, column = np.indices(values.shape)
        found.append((np.full(values.size, pair[first]), row.ravel() + r[first] * tile, column.ravel() + c[first] * tile, values.ravel()))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3 + [v[:0]]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["pair_id", "i0", "i1", "v"])


def multiply(pairs: DataFrame, tiles: DataFrame, key: str, transposed: bool = False) -> DataFrame:
    """Products of complete matrices given as ``tiles``.

    ``pairs`` has ``pair_id``, ``left_id``, ``right_id`` and the lengths
    ``out_rows`` and ``out_cols`` of the result; inner lengths must agree.
    With ``transposed`` the left matrix is turned first. Returns ``pair_id,
    i0, i1, v``. An integer result beyond 64 bits raises an error.
    """
    across, along = ("tj", "ti") if transposed else ("ti", "tj")
    every = lambda length: F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(length) - 1) / TILE)))
    left = pairs.join(tiles.withColumnRenamed(key, "left_id"), "left_id").select(
        "pair_id", F.col(across).alias("r"), every("out_cols").alias("c"), F.col(along).alias("t"), F.lit(True).alias("is_left"), "cells")
    right = pairs.join(tiles.withColumnRenamed(key, "right_id"), "right_id").select(
        "pair_id", every("out_rows").alias("r"), F.col("tj").alias("c"), F.col("ti").alias("t"), F.lit(False).alias("is_left"), "cells")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            parts = [x for x in (held, batch and pa.Table.from_batches([batch])) if x]
            if not parts:
                continue
            rows = pa.concat_tables(parts)
            keys = np.column_stack([rows[n].to_numpy() for n in group])
            begins = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1)
            # The last group may go on in the next batch.
            yield _multiply_groups(rows, begins if batch else np.append(begins, len(rows)), transposed, tile, strips)
            held = rows.slice(begins[-1])

    tile, strips, group = TILE, STRIP, ["pair_id", "r", "c", "strip"]
    both = left.unionByName(right).withColumn("strip", F.floor(F.col("t") / STRIP))
    value = tiles.schema["cells"].dataType.elementType["v"].dataType.simpleString()
    dealt = both.repartition(*group).sortWithinPartitions(*group, F.desc("is_left"))
    parts = dealt.mapInArrow(products, f"pair_id bigint, i0 bigint, i1 bigint, v {value}")
    return parts.groupBy("pair_id", "i0", "i1").agg(F.sum("v").alias("v"))
