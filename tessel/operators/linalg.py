"""Operations on pairs of keyed matrices: shape checks, elementwise ops with
length-1 stretching, matrix products and Gram matrices.

Pairs come from a table ``pair_id, left_id, right_id, op``.  Cells of a
pair's larger matrix are joined by its id and meet those of the other one by
full coordinates.  Products are left to :mod:`tessel.operators.tiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.operators import tiles

ELEMENTWISE_OPS = ("add", "sub", "mul")


def pair_status(pairs: DataFrame, reports: DataFrame, key: str = "matrix_id") -> DataFrame:
    """Whether each pair's operation can run, and its result shape.

    ``reports`` is the per-matrix shape report (``n0, n1, valid``).  ``op`` is
    compared ignoring case.  status is 'missing_matrix', 'invalid_matrix',
    'shape_mismatch' or 'ok', checked in that order; ``out_rows`` and
    ``out_cols`` are set only when ok.
    """
    rep = reports.select(key, "n0", "n1", "valid")
    left = rep.select(
        F.col(key).alias("left_id"), F.col("n0").alias("a"), F.col("n1").alias("b"),
        F.col("valid").alias("lvalid"),
    )
    right = rep.select(
        F.col(key).alias("right_id"), F.col("n0").alias("c"), F.col("n1").alias("d"),
        F.col("valid").alias("rvalid"),
    )
    j = pairs.join(left, "left_id", "left").join(right, "right_id", "left")
    op = F.lower(F.col("op"))
    a, b, c, d = (F.col(x) for x in "abcd")
    stretch_ok = ((a == c) | (a == 1) | (c == 1)) & ((b == d) | (b == 1) | (d == 1))
    fits = F.when(op.isin(*ELEMENTWISE_OPS), stretch_ok).when(op == "matmul", b == c).otherwise(F.lit(False))
    status = (
        F.when(F.col("lvalid").isNull() | F.col("rvalid").isNull(), F.lit("missing_matrix"))
        .when(~F.col("lvalid") | ~F.col("rvalid"), F.lit("invalid_matrix"))
        .when(~fits, F.lit("shape_mismatch"))
        .otherwise(F.lit("ok"))
    )
    out_rows = F.when(op == "matmul", a).otherwise(F.greatest(a, c))
    out_cols = F.when(op == "matmul", d).otherwise(F.greatest(b, d))
    return j.select(
        "pair_id", "left_id", "right_id", "op", status.alias("status"),
        F.when(status == "ok", out_rows).alias("out_rows"),
        F.when(status == "ok", out_cols).alias("out_cols"),
        "a", "b", "c", "d",
    )


def paired_cells(status: DataFrame, cells: DataFrame, key: str = "matrix_id") -> DataFrame:
    """Both operands of every result cell of the ok add/sub/mul pairs, as
    ``pair_id, op, i0, i1, left, right``. Axes of length 1 are stretched.

    Result coordinates are generated from the operand with more cells (the
    *driver*, chosen per pair): a driver cell on a stretched axis emits every
    result position along it.  Each result cell then reads the other operand
    at its own coordinates, with 0 on axes of length 1, by an equi-join on
    ``(matrix, i0, i1)``.  Driving from the larger operand keeps generated
    rows spread over its many cells, so a 1 x 1 operand never fans out into a
    whole result in one task.  One join to the driver's cells, one generator
    and one join to the other operand's cells, whichever side drives.
    """
    ok = status.where(
        (F.col("status") == "ok") & F.lower(F.col("op")).isin(*ELEMENTWISE_OPS)
    ).select("pair_id", "left_id", "right_id", F.lower("op").alias("op"), "a", "b", "c", "d",
             "out_rows", "out_cols")
    ld = F.col("a") * F.col("b") >= F.col("c") * F.col("d")

    def pick(left: str, right: str) -> F.Column:
        return F.when(ld, F.col(left)).otherwise(F.col(right))

    roles = ok.select(
        "pair_id", "op", "out_rows", "out_cols", ld.alias("left_drives"),
        pick("left_id", "right_id").alias("drive_id"), pick("right_id", "left_id").alias("other_id"),
        pick("a", "c").alias("dr"), pick("b", "d").alias("dc"),
        pick("c", "a").alias("orr"), pick("d", "b").alias("oc"),
    )
    dcells = cells.select(F.col(key).alias("drive_id"), F.col("i0").alias("di"), F.col("i1").alias("dj"),
                          F.col("v").alias("dv"))
    zero = F.lit(0).cast("bigint")
    rows = F.when((F.col("dr") == 1) & (F.col("out_rows") > 1),
                  F.sequence(zero, F.col("out_rows") - 1)).otherwise(F.array(F.col("di")))
    cols = F.when((F.col("dc") == 1) & (F.col("out_cols") > 1),
                  F.sequence(zero, F.col("out_cols") - 1)).otherwise(F.array(F.col("dj")))
    spread = (
        roles.join(dcells, "drive_id", "inner")
        .withColumn("i0", F.explode(rows))
        .withColumn("i1", F.explode(cols))
        .withColumn("oi", F.when(F.col("orr") == 1, zero).otherwise(F.col("i0")))
        .withColumn("oj", F.when(F.col("oc") == 1, zero).otherwise(F.col("i1")))
    )
    ocells = cells.select(F.col(key).alias("other_id"), F.col("i0").alias("oi"), F.col("i1").alias("oj"),
                          F.col("v").alias("ov"))
    joined = spread.join(ocells, ["other_id", "oi", "oj"], "inner")
    lv = F.when(F.col("left_drives"), F.col("dv")).otherwise(F.col("ov"))
    rv = F.when(F.col("left_drives"), F.col("ov")).otherwise(F.col("dv"))
    return joined.select("pair_id", "op", "i0", "i1", lv.alias("left"), rv.alias("right"))


def elementwise_pairs(status: DataFrame, cells: DataFrame, key: str = "matrix_id") -> DataFrame:
    """``left op right`` cell by cell for every ok add/sub/mul pair, stretching
    length-1 axes."""
    left, right = F.col("left"), F.col("right")
    v = F.when(F.col("op") == "add", left + right).when(F.col("op") == "sub", left - right).otherwise(left * right)
    return paired_cells(status, cells, key).select("pair_id", "i0", "i1", v.alias("v"))


def matmul_pairs(status: DataFrame, cells: DataFrame, key: str = "matrix_id") -> DataFrame:
    """Matrix product of every ok matmul pair, tile by tile."""
    ok = status.where((F.col("status") == "ok") & (F.lower("op") == "matmul"))
    pairs = ok.select("pair_id", "left_id", "right_id", "out_rows", "out_cols")
    return tiles.multiply(pairs, tiles.to_tiles(cells, key), key)


def gram(cells: DataFrame, key: str = "matrix_id") -> DataFrame:
    """Gram matrix ``M^T M`` of every matrix, tile by tile. ``cells`` also has
    the number of columns, ``n1``."""
    pairs = cells.where("i0 = 0 and i1 = 0").select(
        *(F.col(key).alias(c) for c in ("pair_id", "left_id", "right_id")), F.col("n1").alias("out_rows"), F.col("n1").alias("out_cols"))
    return tiles.multiply(pairs, tiles.to_tiles(cells, key), key, transposed=True).withColumnRenamed("pair_id", key)


def concatenate_pairs(pairs: DataFrame, reports: DataFrame, cells: DataFrame,
                      key: str = "matrix_id") -> DataFrame:
    """Append each pair's right matrix to its left one along axis 0 (when the
    column counts match) and along axis 1 (when the row counts match).

    Each cell is placed by offsetting its coordinate; the result is the union
    of the moved cells, with an ``axis`` column telling the two results apart.
    """
    rep = reports.where("valid").select(key, "n0", "n1")
    p = (
        pairs.select("pair_id", "left_id", "right_id")
        .join(rep.select(F.col(key).alias("left_id"), F.col("n0").alias("a"), F.col("n1").alias("b")),
              "left_id", "inner")
        .join(rep.select(F.col(key).alias("right_id"), F.col("n0").alias("c"), F.col("n1").alias("d")),
              "right_id", "inner")
    )
    axes = F.filter(
        F.array(F.when(F.col("b") == F.col("d"), F.lit(0)), F.when(F.col("a") == F.col("c"), F.lit(1))),
        lambda x: x.isNotNull(),
    )
    p = p.withColumn("axis", F.explode(axes))
    sides = []
    for side, id_col, off0, off1 in (
        ("left", "left_id", F.lit(0), F.lit(0)),
        ("right", "right_id", F.when(F.col("axis") == 0, F.col("a")).otherwise(0),
         F.when(F.col("axis") == 1, F.col("b")).otherwise(0)),
    ):
        c = cells.select(F.col(key).alias(id_col), "i0", "i1", "v")
        sides.append(
            p.join(c, id_col, "inner").select(
                "pair_id", F.col("axis").cast("int").alias("axis"),
                (F.col("i0") + off0).alias("i0"), (F.col("i1") + off1).alias("i1"), "v",
            )
        )
    return sides[0].unionByName(sides[1])


def packed_gram(df: DataFrame, col: str, dim: int) -> DataFrame:
    """``X^T X`` for a table whose rows are vectors of length ``dim`` in the
    array column ``col``: one row per ``(a, b)``.

    Each task multiplies its own Arrow batches with NumPy (one BLAS call per
    batch) into a single ``dim x dim`` partial sum, so a task emits ``dim**2``
    rows however many vectors it read; a final aggregate adds the partials.
    Rows must already be complete vectors of length ``dim``.
    """
    import numpy as np
    import pandas as pd

    def partial(batches):
        g = np.zeros((dim, dim))
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf[col].to_numpy()).astype(np.float64, copy=False)
                g += x.T @ x
        a, b = np.meshgrid(np.arange(dim), np.arange(dim), indexing="ij")
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "v": g.ravel()})

    parts = df.select(col).mapInPandas(partial, "a bigint, b bigint, v double")
    return parts.groupBy("a", "b").agg(F.sum("v").alias("v"))
