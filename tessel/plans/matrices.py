"""Jobs over the stored integer matrices (``matrix_cells``, ``matrix_pairs``).

Every job starts from the complete matrices: distinct cells of matrices that
have every coordinate of their shape ``(max i0 + 1, max i1 + 1)``.  Each
``*_SQL`` constant states the same result in plain SQL over the input tables;
the test suite checks the Spark job against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.numeric import (
    guarded_log,
    guarded_sqrt,
    int_power,
    round_half_even,
    uniform_between,
    uniform01,
)
from tessel.operators import arrays, create, linalg
from tessel.operators.cells import COPIES, dedupe_cells, shape_report, valid_cells
from tessel.operators.validation import apply_mode
from tessel.session import job_dir
from tessel.sources import read_table

KEY = "matrix_id"


def load_valid(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cells of complete matrices with their lengths ``n0``, ``n1``."""
    return valid_cells(read_table(spark, base, "matrix_cells"), KEY)


def load_report(spark: SparkSession, base: str) -> DataFrame:
    cells = read_table(spark, base, "matrix_cells")
    return shape_report(dedupe_cells(cells, KEY), KEY)


# Complete matrices in SQL: distinct cells, per-matrix shape, completeness.
VALID_CELLS_CTE = """
WITH d AS (
  SELECT matrix_id, i0, i1, any_value(v) AS v, count(*) AS copies
  FROM matrix_cells GROUP BY matrix_id, i0, i1
), r AS (
  SELECT matrix_id, max(i0) + 1 AS n_rows, max(i1) + 1 AS n_cols,
         count(*) AS n_cells, sum(copies) - count(*) AS n_repeats,
         count(*) = (max(i0) + 1) * (max(i1) + 1) AND min(least(i0, i1)) >= 0 AS valid
  FROM d GROUP BY matrix_id
), vc AS (
  SELECT d.matrix_id, i0, i1, v, n_rows, n_cols
  FROM d JOIN r USING (matrix_id) WHERE r.valid
)
"""


# ---------------------------------------------------------------- reports

def matrix_report(spark: SparkSession, base: str) -> DataFrame:
    """Per stored matrix: shape, distinct cells, repeats and completeness."""
    return load_report(spark, base).select(
        KEY, F.col("n0").alias("n_rows"), F.col("n1").alias("n_cols"), "n_cells",
        F.col("n_repeats").cast("bigint").alias("n_repeats"), "valid",
    )


MATRIX_VALIDATE_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, n_rows, n_cols, n_cells, CAST(n_repeats AS BIGINT) AS n_repeats, valid FROM r
"""


def write_clean_matrices(spark: SparkSession, base: str, path: str, quarantine_path: str) -> None:
    """Write complete matrices, repeats removed, as a cell table at ``path``,
    and the shape reports of incomplete matrices to ``quarantine_path``."""
    load_valid(spark, base).select(KEY, "i0", "i1", "v").write.parquet(path)
    matrix_report(spark, base).where(~F.col("valid")).write.parquet(quarantine_path)


def matrix_validate(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write complete matrices as a clean cell table and the reports of
    incomplete ones to a quarantine, under ``out`` (default: a new folder
    under the shared folder); return the report of every matrix."""
    out = out or job_dir(spark, "matrix_validate")
    write_clean_matrices(spark, base, f"{out}/cells", f"{out}/quarantine")
    return matrix_report(spark, base)


def matrix_describe(spark: SparkSession, base: str) -> DataFrame:
    rep = load_report(spark, base).where("valid")
    return rep.select(
        KEY, F.lit(2).alias("ndim"), F.col("n0").alias("n_rows"), F.col("n1").alias("n_cols"),
        (F.col("n0") * F.col("n1")).alias("size"), F.lit("int64").alias("dtype"),
    )


MATRIX_DESCRIBE_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, 2 AS ndim, n_rows, n_cols, n_rows * n_cols AS size, 'int64' AS dtype
FROM r WHERE valid
"""


# ------------------------------------------------------------- pair jobs

def _pairs(spark: SparkSession, base: str, *ops: str, pairs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Status of all pairs, or of those with one of the operations ``ops``, and
    the distinct cells of the matrices they name. Others are left aside before
    anything is counted or shuffled."""
    pairs = read_table(spark, base, "matrix_pairs") if pairs is None else pairs
    if ops:
        pairs = pairs.where(F.lower("op").isin(*ops))
    named = pairs.select(F.explode(F.array("left_id", "right_id")).alias(KEY)).distinct()
    distinct = dedupe_cells(read_table(spark, base, "matrix_cells").join(named, KEY, "left_semi"), KEY)
    return linalg.pair_status(pairs, shape_report(distinct, KEY), KEY), distinct


def matrix_pair_check(spark: SparkSession, base: str) -> DataFrame:
    """Status of every pair: matrices that are missing, incomplete or do not
    fit are reported here, and give no rows in the jobs that combine them."""
    return _pairs(spark, base)[0].select("pair_id", "op", "status", "out_rows", "out_cols")


PAIR_STATUS_CTE = VALID_CELLS_CTE + """
, ps AS (
  SELECT p.pair_id, p.op, lower(p.op) AS lop, p.left_id, p.right_id,
         l.n_rows AS a, l.n_cols AS b, rr.n_rows AS c, rr.n_cols AS d,
         CASE
           WHEN l.matrix_id IS NULL OR rr.matrix_id IS NULL THEN 'missing_matrix'
           WHEN NOT l.valid OR NOT rr.valid THEN 'invalid_matrix'
           WHEN lower(p.op) IN ('add', 'sub', 'mul')
                AND (l.n_rows = rr.n_rows OR l.n_rows = 1 OR rr.n_rows = 1)
                AND (l.n_cols = rr.n_cols OR l.n_cols = 1 OR rr.n_cols = 1) THEN 'ok'
           WHEN lower(p.op) = 'matmul' AND l.n_cols = rr.n_rows THEN 'ok'
           ELSE 'shape_mismatch'
         END AS status
  FROM matrix_pairs p
  LEFT JOIN r l ON l.matrix_id = p.left_id
  LEFT JOIN r rr ON rr.matrix_id = p.right_id
)
"""

MATRIX_PAIR_CHECK_SQL = PAIR_STATUS_CTE + """
SELECT pair_id, op, status,
       CASE WHEN status = 'ok' THEN CASE WHEN lop = 'matmul' THEN a ELSE greatest(a, c) END END AS out_rows,
       CASE WHEN status = 'ok' THEN CASE WHEN lop = 'matmul' THEN d ELSE greatest(b, d) END END AS out_cols
FROM ps
"""


def matrix_elementwise(spark: SparkSession, base: str) -> DataFrame:
    """add / sub / mul of each pair with length-1 stretching; pairs that do not
    fit are listed by :func:`matrix_pair_check`."""
    return linalg.elementwise_pairs(*_pairs(spark, base, *linalg.ELEMENTWISE_OPS), KEY)


MATRIX_ELEMENTWISE_SQL = PAIR_STATUS_CTE + """
, ok AS (
  SELECT * , greatest(a, c) AS orows, greatest(b, d) AS ocols
  FROM ps WHERE status = 'ok' AND lop IN ('add', 'sub', 'mul')
), grid AS (
  SELECT ok.*, r.i AS i0, cc.j AS i1
  FROM ok, LATERAL (SELECT unnest(range(ok.orows)) AS i) r,
       LATERAL (SELECT unnest(range(ok.ocols)) AS j) cc
)
SELECT g.pair_id, g.i0, g.i1,
       CASE g.lop WHEN 'add' THEN lc.v + rc.v WHEN 'sub' THEN lc.v - rc.v ELSE lc.v * rc.v END AS v
FROM grid g
JOIN vc lc ON lc.matrix_id = g.left_id
  AND lc.i0 = CASE WHEN g.a = 1 THEN 0 ELSE g.i0 END
  AND lc.i1 = CASE WHEN g.b = 1 THEN 0 ELSE g.i1 END
JOIN vc rc ON rc.matrix_id = g.right_id
  AND rc.i0 = CASE WHEN g.c = 1 THEN 0 ELSE g.i0 END
  AND rc.i1 = CASE WHEN g.d = 1 THEN 0 ELSE g.i1 END
"""


def matrix_matmul(spark: SparkSession, base: str) -> DataFrame:
    """Matrix product of each matmul pair; pairs that do not fit are listed by
    :func:`matrix_pair_check`."""
    return linalg.matmul_pairs(*_pairs(spark, base, "matmul"), KEY)


MATRIX_MATMUL_SQL = PAIR_STATUS_CTE + """
SELECT ps.pair_id, l.i0 AS i0, rc.i1 AS i1, CAST(sum(l.v * rc.v) AS BIGINT) AS v
FROM ps
JOIN vc l ON l.matrix_id = ps.left_id
JOIN vc rc ON rc.matrix_id = ps.right_id AND rc.i0 = l.i1
WHERE ps.status = 'ok' AND ps.lop = 'matmul'
GROUP BY ps.pair_id, l.i0, rc.i1
"""


def matrix_pair_compare(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Compare the two matrices of every pair cell by cell, whatever its
    operation, with length-1 axes stretched: one mask per comparison.

    Pairs that cannot be compared are written with the reason to a quarantine
    under ``out`` (default: a new folder under the shared folder)."""
    pairs = read_table(spark, base, "matrix_pairs").withColumn("op", F.lit("sub"))
    status, cells = _pairs(spark, base, pairs=pairs)
    refused = status.where("status <> 'ok'").select("pair_id", "left_id", "right_id", F.col("status").alias("reason"))
    refused.write.parquet(f"{out or job_dir(spark, 'matrix_pair_compare')}/quarantine")
    left, right = F.col("left"), F.col("right")
    return linalg.paired_cells(status, cells, KEY).select(
        "pair_id", "i0", "i1", (left < right).alias("lt"), (left <= right).alias("le"), (left > right).alias("gt"), (left == right).alias("eq"))


MATRIX_PAIR_COMPARE_SQL = VALID_CELLS_CTE + """
, vr AS (SELECT * FROM r WHERE valid)
, g AS (
  SELECT p.*, l.n_rows AS a, l.n_cols AS b, q.n_rows AS c, q.n_cols AS d, unnest(range(greatest(l.n_rows, q.n_rows))) AS i0
  FROM matrix_pairs p JOIN vr l ON l.matrix_id = p.left_id JOIN vr q ON q.matrix_id = p.right_id
  WHERE (l.n_rows = q.n_rows OR 1 IN (l.n_rows, q.n_rows)) AND (l.n_cols = q.n_cols OR 1 IN (l.n_cols, q.n_cols))
), h AS (SELECT *, unnest(range(greatest(b, d))) AS i1 FROM g)
SELECT pair_id, h.i0, h.i1, x.v < y.v AS lt, x.v <= y.v AS le, x.v > y.v AS gt, x.v = y.v AS eq
FROM h
JOIN vc x ON x.matrix_id = left_id AND x.i0 = least(h.i0, a - 1) AND x.i1 = least(h.i1, b - 1)
JOIN vc y ON y.matrix_id = right_id AND y.i0 = least(h.i0, c - 1) AND y.i1 = least(h.i1, d - 1)
"""


def matrix_concatenate(spark: SparkSession, base: str) -> DataFrame:
    return linalg.concatenate_pairs(
        read_table(spark, base, "matrix_pairs"), load_report(spark, base),
        load_valid(spark, base), KEY,
    )


MATRIX_CONCATENATE_SQL = VALID_CELLS_CTE + """
, p AS (
  SELECT p.pair_id, p.left_id, p.right_id, l.n_rows AS a, l.n_cols AS b, rr.n_rows AS c, rr.n_cols AS d
  FROM matrix_pairs p JOIN r l ON l.matrix_id = p.left_id AND l.valid
  JOIN r rr ON rr.matrix_id = p.right_id AND rr.valid
)
SELECT pair_id, CAST(0 AS INT) AS axis, i0, i1, v FROM p JOIN vc ON vc.matrix_id = p.left_id WHERE b = d
UNION ALL
SELECT pair_id, CAST(0 AS INT), i0 + a, i1, v FROM p JOIN vc ON vc.matrix_id = p.right_id WHERE b = d
UNION ALL
SELECT pair_id, CAST(1 AS INT), i0, i1, v FROM p JOIN vc ON vc.matrix_id = p.left_id WHERE a = c
UNION ALL
SELECT pair_id, CAST(1 AS INT), i0, i1 + b, v FROM p JOIN vc ON vc.matrix_id = p.right_id WHERE a = c
"""


def matrix_gram(spark: SparkSession, base: str) -> DataFrame:
    return linalg.gram(load_valid(spark, base), KEY)


MATRIX_GRAM_SQL = VALID_CELLS_CTE + """
SELECT a.matrix_id, a.i1 AS i0, b.i1 AS i1, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM vc a JOIN vc b ON a.matrix_id = b.matrix_id AND a.i0 = b.i0
GROUP BY a.matrix_id, a.i1, b.i1
"""


# ------------------------------------------------------------ reductions

def _distinct_and_complete(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Distinct cells of all matrices, and the ids of the complete ones."""
    distinct = dedupe_cells(read_table(spark, base, "matrix_cells"), KEY)
    return distinct, shape_report(distinct, KEY).where("valid").select(KEY)


def matrix_reduce_all(spark: SparkSession, base: str) -> DataFrame:
    """Sum, minimum and maximum of every complete matrix. One aggregate gives
    these and the shape, so cells are joined with nothing."""
    distinct = dedupe_cells(read_table(spark, base, "matrix_cells"), KEY)
    report = shape_report(distinct, KEY, more=arrays.reductions(distinct))
    return report.where("valid").select(KEY, "sum_v", "min_v", "max_v")


MATRIX_REDUCE_ALL_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, CAST(sum(v) AS BIGINT) AS sum_v, min(v) AS min_v, max(v) AS max_v
FROM vc GROUP BY matrix_id
"""


def matrix_reduce_axis(spark: SparkSession, base: str) -> DataFrame:
    """Sum, minimum and maximum of every column (axis 0) and row (axis 1) of the
    complete matrices, which are picked after the reduction."""
    cells, complete = _distinct_and_complete(spark, base)
    cols = arrays.reduce_axis(cells, KEY, 2, 0).select(
        KEY, F.lit(0).alias("axis"), F.col("i1").alias("idx"), "sum_v", "min_v", "max_v")
    rows = arrays.reduce_axis(cells, KEY, 2, 1).select(
        KEY, F.lit(1).alias("axis"), F.col("i0").alias("idx"), "sum_v", "min_v", "max_v")
    return cols.unionByName(rows).join(complete, KEY, "left_semi")


MATRIX_REDUCE_AXIS_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, 0 AS axis, i1 AS idx, CAST(sum(v) AS BIGINT) AS sum_v, min(v) AS min_v, max(v) AS max_v
FROM vc GROUP BY matrix_id, i1
UNION ALL
SELECT matrix_id, 1, i0, CAST(sum(v) AS BIGINT), min(v), max(v) FROM vc GROUP BY matrix_id, i0
"""


def matrix_threshold_reduce(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """Per column of the complete matrices: count, maximum and sum of the cells
    above ``threshold``. Complete matrices are picked after the reduction."""
    cells, complete = _distinct_and_complete(spark, base)
    above = cells.where(F.col("v") > threshold).groupBy(KEY, "i1").agg(
        F.count(F.lit(1)).alias("n_above"), F.max("v").alias("max_above"), F.sum("v").alias("sum_above"))
    return above.join(complete, KEY, "left_semi")


MATRIX_THRESHOLD_REDUCE_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i1, count(*) AS n_above, max(v) AS max_above, CAST(sum(v) AS BIGINT) AS sum_above
FROM vc WHERE v > 3 GROUP BY matrix_id, i1
"""


# ------------------------------------------------------ elementwise math

def matrix_scalar_math(spark: SparkSession, base: str) -> DataFrame:
    c = load_valid(spark, base)
    v = F.col("v")
    return c.select(KEY, "i0", "i1", (v + F.lit(1)).alias("plus_one"),
                    (F.lit(10) * v).alias("times_ten"), int_power(v, 2).alias("squared"))


MATRIX_SCALAR_MATH_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i0, i1, v + 1 AS plus_one, 10 * v AS times_ten, v * v AS squared FROM vc
"""


def matrix_unary_math(spark: SparkSession, base: str) -> DataFrame:
    c = load_valid(spark, base)
    x = F.col("v").cast("double")
    return c.select(KEY, "i0", "i1", F.exp(x).alias("exp_v"), guarded_sqrt(x).alias("sqrt_v"),
                    F.sin(x).alias("sin_v"), F.cos(x).alias("cos_v"), guarded_log(x).alias("log_v"))


MATRIX_UNARY_MATH_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i0, i1, exp(CAST(v AS DOUBLE)) AS exp_v,
       CASE WHEN v < 0 THEN 'NaN'::DOUBLE ELSE sqrt(CAST(v AS DOUBLE)) END AS sqrt_v,
       sin(CAST(v AS DOUBLE)) AS sin_v, cos(CAST(v AS DOUBLE)) AS cos_v,
       CASE WHEN v = 0 THEN '-Infinity'::DOUBLE WHEN v < 0 THEN 'NaN'::DOUBLE
            ELSE ln(CAST(v AS DOUBLE)) END AS log_v
FROM vc
"""


def matrix_round_half_even(spark: SparkSession, base: str) -> DataFrame:
    c = load_valid(spark, base)
    x = F.col("v").cast("double") / F.lit(8.0)
    return c.select(KEY, "i0", "i1", round_half_even(x, 2).alias("round2"),
                    round_half_even(x, 0).alias("round0"))


MATRIX_ROUND_HALF_EVEN_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i0, i1, round_even(v / 8.0 * 100, 0) / 100 AS round2, round_even(v / 8.0, 0) AS round0
FROM vc
"""


def matrix_compare_masks(spark: SparkSession, base: str) -> DataFrame:
    c = load_valid(spark, base)
    v = F.col("v")
    gt3, le20, eq0 = v > 3, v <= 20, v == 0
    return c.select(KEY, "i0", "i1", gt3.alias("gt3"), le20.alias("le20"), eq0.alias("eq0"),
                    (gt3 & le20).alias("gt3_and_le20"), (gt3 | eq0).alias("gt3_or_eq0"),
                    (~gt3).alias("not_gt3"))


MATRIX_COMPARE_MASKS_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i0, i1, v > 3 AS gt3, v <= 20 AS le20, v = 0 AS eq0,
       v > 3 AND v <= 20 AS gt3_and_le20, v > 3 OR v = 0 AS gt3_or_eq0, NOT (v > 3) AS not_gt3
FROM vc
"""


def matrix_astype_uint8(spark: SparkSession, base: str, mode: str = "flag") -> DataFrame:
    """Cast to an unsigned 8-bit range (held as smallint).  Out-of-range cells
    are errors, never wrapped: flagged, or in ``raise`` mode they fail the job."""
    c = load_valid(spark, base)
    ok = (F.col("v") >= 0) & (F.col("v") <= 255)
    out = c.select(KEY, "i0", "i1", F.when(ok, F.col("v").cast("smallint")).alias("v_u8"),
                   ok.alias("in_range"), "v")
    out = apply_mode(out, "in_range", "raise" if mode == "strict" else mode,
                     F.concat(F.lit("value out of uint8 range: "), F.col("v").cast("string")))
    return out.drop("v")


MATRIX_ASTYPE_UINT8_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i0, i1, CASE WHEN v BETWEEN 0 AND 255 THEN CAST(v AS SMALLINT) END AS v_u8,
       v BETWEEN 0 AND 255 AS in_range
FROM vc
"""


def matrix_mask_select(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    c = load_valid(spark, base)
    return arrays.mask_select(c, KEY, 2, F.col("v") > threshold).select(KEY, "k", "v")


MATRIX_MASK_SELECT_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, row_number() OVER (PARTITION BY matrix_id ORDER BY i0, i1) - 1 AS k, v
FROM vc WHERE v > 3
"""


# --------------------------------------------------------------- creation

def matrix_zeros_ones(spark: SparkSession, base: str) -> DataFrame:
    """Arrays of 0.0 and 1.0 on every coordinate of each complete matrix."""
    c = load_valid(spark, base)
    return c.select(KEY, "i0", "i1", F.lit(0.0).alias("zero"), F.lit(1.0).alias("one"))


MATRIX_ZEROS_ONES_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i0, i1, 0.0::DOUBLE AS zero, 1.0::DOUBLE AS one FROM vc
"""


def matrix_random_uniform(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Seeded draws per coordinate: ``u`` on [0, 1) and ``w`` on [-1, 1).  Each
    draw is a hash of (seed, stream, matrix, coordinate), so values do not
    depend on partitioning or recomputation."""
    c = load_valid(spark, base)
    ident = (F.col(KEY), F.col("i0"), F.col("i1"))
    return c.select(KEY, "i0", "i1", uniform01(seed, *ident, stream="u").alias("u"),
                    uniform_between(-1.0, 1.0, seed, *ident, stream="w").alias("w"))


# ------------------------------------------------------------ shape jobs

def matrix_transpose(spark: SparkSession, base: str) -> DataFrame:
    return arrays.transpose(load_valid(spark, base)).select(KEY, "i0", "i1", "v")


MATRIX_TRANSPOSE_SQL = VALID_CELLS_CTE + "SELECT matrix_id, i1 AS i0, i0 AS i1, v FROM vc"


def matrix_reshape(spark: SparkSession, base: str) -> DataFrame:
    """Reshape each matrix (m, n) to (n, m) in row-major order."""
    return arrays.reshape(load_valid(spark, base), 2, ("n1", "n0")).select(KEY, "i0", "i1", "v")


MATRIX_RESHAPE_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, (i0 * n_cols + i1) // n_rows AS i0, (i0 * n_cols + i1) % n_rows AS i1, v FROM vc
"""


def matrix_ravel(spark: SparkSession, base: str) -> DataFrame:
    return arrays.ravel(load_valid(spark, base)).select(KEY, "i0", "v")


MATRIX_RAVEL_SQL = VALID_CELLS_CTE + "SELECT matrix_id, i0 * n_cols + i1 AS i0, v FROM vc"


def matrix_resize_cyclic(spark: SparkSession, base: str, shape: tuple[int, int] = (8, 8)) -> DataFrame:
    return arrays.resize_cyclic(load_valid(spark, base), 2, shape).select(KEY, "i0", "i1", "v")


MATRIX_RESIZE_CYCLIC_SQL = VALID_CELLS_CTE + """
, tgt AS (SELECT unnest(range(64)) AS p)
SELECT vc.matrix_id, p // 8 AS i0, p % 8 AS i1, v
FROM vc JOIN tgt ON vc.i0 * vc.n_cols + vc.i1 = p % (vc.n_rows * vc.n_cols)
"""


def matrix_resize_pad(spark: SparkSession, base: str, shape: tuple[int, int] = (8, 8)) -> DataFrame:
    return arrays.resize_pad(load_valid(spark, base), 2, shape).select(KEY, "i0", "i1", "v")


MATRIX_RESIZE_PAD_SQL = VALID_CELLS_CTE + """
, m AS (SELECT matrix_id FROM r WHERE valid), tgt AS (SELECT unnest(range(64)) AS p)
SELECT m.matrix_id, p // 8 AS i0, p % 8 AS i1, coalesce(vc.v, 0) AS v
FROM m CROSS JOIN tgt
LEFT JOIN vc ON vc.matrix_id = m.matrix_id AND vc.i0 * vc.n_cols + vc.i1 = p
"""


# ------------------------------------------------------------ indexing

def matrix_take_rows(spark: SparkSession, base: str, positions: tuple[int, ...] = (1, 0, 1)) -> DataFrame:
    return arrays.take(load_valid(spark, base), 2, 0, positions).select(KEY, "i0", "i1", "v")


def matrix_take_out_of_range(spark: SparkSession, base: str,
                             positions: tuple[int, ...] = (1, 0, 1)) -> DataFrame:
    """Complete matrices for which some requested row is out of range."""
    rep = load_report(spark, base).where("valid")
    return arrays.index_out_of_range(rep, 0, positions).select(
        KEY, F.col("n0").alias("n_rows"), F.col("n1").alias("n_cols"))


MATRIX_TAKE_ROWS_SQL = VALID_CELLS_CTE + """
, pos AS (SELECT * FROM (VALUES (0, 1), (1, 0), (2, 1)) t(r, k))
SELECT matrix_id, r AS i0, i1, v FROM vc JOIN pos ON vc.i0 = pos.k WHERE n_rows >= 2
"""


def matrix_index_axis(spark: SparkSession, base: str, k: int = -1) -> DataFrame:
    return arrays.index_axis(load_valid(spark, base), 2, 0, k).select(KEY, "i0", "v")


MATRIX_INDEX_AXIS_SQL = VALID_CELLS_CTE + "SELECT matrix_id, i1 AS i0, v FROM vc WHERE i0 = n_rows - 1"


def matrix_slice_axis(spark: SparkSession, base: str, start: int = 1, stop: int = 3) -> DataFrame:
    return arrays.slice_axis(load_valid(spark, base), 2, 1, start, stop).select(KEY, "i0", "i1", "v")


MATRIX_SLICE_AXIS_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i0, i1 - 1 AS i1, v FROM vc WHERE i1 >= 1 AND i1 < least(3, n_cols)
"""


def matrix_set_cell(spark: SparkSession, base: str, value: int = 999) -> DataFrame:
    return arrays.set_cell(load_valid(spark, base), (0, 0), value).select(KEY, "i0", "i1", "v")


MATRIX_SET_CELL_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, i0, i1, CASE WHEN i0 = 0 AND i1 = 0 THEN 999 ELSE v END AS v FROM vc
"""


def nested_matrices(spark: SparkSession, base: str) -> DataFrame:
    """Each complete matrix as a list of its rows."""
    return arrays.to_nested(load_valid(spark, base), KEY)


def write_nested(df: DataFrame, path: str) -> None:
    """Write nested rows as a new folder of Parquet files."""
    df.write.parquet(path)


def matrix_to_nested(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write each complete matrix as nested rows to ``out`` (default: a new
    folder under the shared folder) and return what was written."""
    out = out or job_dir(spark, "matrix_to_nested")
    write_nested(nested_matrices(spark, base), out)
    return spark.read.parquet(out)


MATRIX_TO_NESTED_SQL = VALID_CELLS_CTE + """
, rw AS (SELECT matrix_id, i0, list(v ORDER BY i1) AS row FROM vc GROUP BY matrix_id, i0)
SELECT matrix_id, list(row ORDER BY i0) AS rows FROM rw GROUP BY matrix_id
"""


def matrix_function_table(spark: SparkSession, base: str) -> DataFrame:
    """exp, sqrt, sin, cos and log of every cell of every complete matrix, as
    rows ``(matrix_id, i0, i1, x, name, y)`` -- one projection turned into
    rows with ``unpivot``."""
    c = load_valid(spark, base).withColumn("v", F.col("v").cast("double"))
    x = F.col("v")
    fns = {"exp": F.exp(x), "sqrt": guarded_sqrt(x), "sin": F.sin(x), "cos": F.cos(x), "log": guarded_log(x)}
    return arrays.function_table(c, 2, fns)


MATRIX_FUNCTION_TABLE_SQL = VALID_CELLS_CTE + """
, x AS (SELECT matrix_id, i0, i1, CAST(v AS DOUBLE) AS x FROM vc)
SELECT matrix_id, i0, i1, x, name, y FROM (
  SELECT matrix_id, i0, i1, x, 'exp' AS name, exp(x) AS y FROM x
  UNION ALL SELECT matrix_id, i0, i1, x, 'sqrt', CASE WHEN x < 0 THEN 'NaN'::DOUBLE ELSE sqrt(x) END FROM x
  UNION ALL SELECT matrix_id, i0, i1, x, 'sin', sin(x) FROM x
  UNION ALL SELECT matrix_id, i0, i1, x, 'cos', cos(x) FROM x
  UNION ALL SELECT matrix_id, i0, i1, x, 'log', CASE WHEN x = 0 THEN '-Infinity'::DOUBLE WHEN x < 0 THEN 'NaN'::DOUBLE ELSE ln(x) END FROM x
)
"""

MATRIX_TAKE_OUT_OF_RANGE_SQL = VALID_CELLS_CTE + """
SELECT matrix_id, n_rows, n_cols FROM r WHERE valid AND n_rows < 2
"""


def matrix_stack_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Stack the two complete matrices of every pair whose shapes are equal on
    a new leading axis: position 0 is the left matrix, 1 the right one.
    Pairs whose shapes differ are listed by :func:`matrix_pair_check`."""
    pairs = read_table(spark, base, "matrix_pairs").withColumn("op", F.lit("sub"))
    status, cells = _pairs(spark, base, pairs=pairs)
    equal = status.where("status = 'ok' and a = c and b = d").withColumnsRenamed({"a": "n0", "b": "n1"})
    sides = [
        equal.select("pair_id", F.col(side).alias(KEY), "n0", "n1").join(cells.drop(COPIES), KEY).drop(KEY)
        for side in ("left_id", "right_id")
    ]
    return arrays.stack(sides, 2, shapes_agree=True).select("pair_id", "i0", "i1", "i2", "v")


MATRIX_STACK_PAIRS_SQL = VALID_CELLS_CTE + """
, p AS (
  SELECT p.pair_id, p.left_id, p.right_id FROM matrix_pairs p
  JOIN r l ON l.matrix_id = p.left_id AND l.valid JOIN r rr ON rr.matrix_id = p.right_id AND rr.valid
  WHERE l.n_rows = rr.n_rows AND l.n_cols = rr.n_cols
)
SELECT pair_id, CAST(0 AS BIGINT) AS i0, i0 AS i1, i1 AS i2, v FROM p JOIN vc ON vc.matrix_id = p.left_id
UNION ALL
SELECT pair_id, CAST(1 AS BIGINT), i0, i1, v FROM p JOIN vc ON vc.matrix_id = p.right_id
"""


def matrix_range_functions(spark: SparkSession, base: str, step: float = 0.5) -> DataFrame:
    """Tabulate functions over the range from each complete matrix's least to
    its greatest value, the latter left out."""
    distinct = dedupe_cells(read_table(spark, base, "matrix_cells"), KEY)
    spans = shape_report(distinct, KEY, more=arrays.reductions(distinct)).where("valid")
    x = F.col("x")
    return create.ranges(spans, KEY, F.col("min_v"), F.col("max_v"), step).select(
        KEY, "k", "x", F.exp(x).alias("exp_x"), guarded_sqrt(x).alias("sqrt_x"), F.sin(x).alias("sin_x"), F.cos(x).alias("cos_x"), guarded_log(x).alias("log_x"))


MATRIX_RANGE_FUNCTIONS_SQL = VALID_CELLS_CTE + """
, s AS (SELECT matrix_id, min(v) AS lo, max(v) AS hi FROM vc GROUP BY matrix_id)
, t AS (SELECT matrix_id, lo, unnest(range(2 * (hi - lo))) AS k FROM s)
, u AS (SELECT matrix_id, k, lo + k * 0.5::DOUBLE AS x FROM t)
SELECT matrix_id, k, x, exp(x) AS exp_x, CASE WHEN x < 0 THEN 'NaN'::DOUBLE ELSE sqrt(x) END AS sqrt_x, sin(x) AS sin_x, cos(x) AS cos_x,
       CASE WHEN x = 0 THEN '-Infinity'::DOUBLE WHEN x < 0 THEN 'NaN'::DOUBLE ELSE ln(x) END AS log_x
FROM u
"""


def matrix_broadcast_column(spark: SparkSession, base: str) -> DataFrame:
    """Scale every complete matrix by one weight per column and shift it by one
    term per row, both stored as lists.

    A list of one value serves all columns or rows, and a single column or row
    is repeated for a longer list. A complete matrix without lists, or whose
    lists do not fit, gives one row that says so in ``error``."""
    valid = load_valid(spark, base)
    lists = read_table(spark, base, "matrix_adjustments")
    unset = lambda c: F.col(c).isNull() | F.exists(c, lambda x: x.isNull())
    lengths = lists.select(KEY, (unset("weights") | unset("shifts")).alias("unset"), F.size("shifts").cast("bigint").alias("s0"), F.size("weights").cast("bigint").alias("s1"))
    fits = lambda n, s: (F.col(s) > 0) & ((F.col(n) == F.col(s)) | (F.col(n) == 1) | (F.col(s) == 1))
    error = F.when(F.coalesce("unset", F.lit(True)), F.lit("missing")).when(~(fits("n0", "s0") & fits("n1", "s1")), F.lit("shape"))
    status = valid.where("i0 = 0 and i1 = 0").select(KEY, "n0", "n1").join(lengths, KEY, "left").withColumn("error", error)
    # Lists are spread to one row per position, so no cell carries a whole list.
    spread = lambda column, name, at: lists.select(KEY, F.posexplode(column).alias(at, name)).withColumn(at, F.col(at).cast("bigint"))
    positions = lambda n, s, i: F.explode(F.when(F.col(n) == 1, F.sequence(F.lit(0).cast("bigint"), F.col(s) - 1)).otherwise(F.array(i)))
    at = lambda s, i: F.when(F.col(s) == 1, F.lit(0).cast("bigint")).otherwise(F.col(i))
    cells = (
        valid.join(status.where("error is null").select(KEY, "s0", "s1"), KEY)
        .select(KEY, "s0", "s1", "n1", "i1", "v", positions("n0", "s0", "i0").alias("i0"))
        .select(KEY, "i0", "v", positions("n1", "s1", "i1").alias("i1"), "s0", "s1")
        .withColumn("at0", at("s0", "i0")).withColumn("at1", at("s1", "i1"))
        .join(spread("weights", "weight", "at1"), [KEY, "at1"]).join(spread("shifts", "shift", "at0"), [KEY, "at0"])
        .select(KEY, "i0", "i1", (F.col("v") * F.col("weight") + F.col("shift")).alias("v"), F.lit(None).cast("string").alias("error"))
    )
    none = F.lit(None).cast("bigint")
    return cells.unionByName(status.where("error is not null").select(KEY, none.alias("i0"), none.alias("i1"), none.alias("v"), "error"))


MATRIX_BROADCAST_COLUMN_SQL = VALID_CELLS_CTE + """
, s AS (
  SELECT r.matrix_id, n_rows, n_cols, weights, shifts,
         CASE WHEN weights IS NULL OR shifts IS NULL OR len(list_filter(weights, lambda x: x IS NULL)) + len(list_filter(shifts, lambda x: x IS NULL)) > 0 THEN 'missing'
              WHEN len(weights) > 0 AND len(shifts) > 0 AND (n_cols = len(weights) OR 1 IN (n_cols, len(weights)))
                   AND (n_rows = len(shifts) OR 1 IN (n_rows, len(shifts))) THEN NULL
              ELSE 'shape' END AS error
  FROM r LEFT JOIN matrix_adjustments USING (matrix_id) WHERE valid
), g AS (SELECT *, unnest(range(greatest(n_rows, len(shifts)))) AS i0 FROM s WHERE error IS NULL)
, h AS (SELECT *, unnest(range(greatest(n_cols, len(weights)))) AS i1 FROM g)
SELECT h.matrix_id, h.i0, h.i1, v * weights[least(h.i1, len(weights) - 1) + 1] + shifts[least(h.i0, len(shifts) - 1) + 1] AS v, NULL::VARCHAR AS error
FROM h JOIN vc ON vc.matrix_id = h.matrix_id AND vc.i0 = least(h.i0, h.n_rows - 1) AND vc.i1 = least(h.i1, h.n_cols - 1)
UNION ALL
SELECT matrix_id, NULL, NULL, NULL, error FROM s WHERE error IS NOT NULL
"""
