"""Jobs over the packed embedding matrix ``E`` (one row per vector, 64
components each).

``E`` keeps rows whose embedding is present, has length 64 and no missing
component; components are widened exactly from float to double.  Jobs that
need one row per cell ``posexplode`` the packed row inside the scan's code-
generated stage; reductions aggregate partially on every task before the
shuffle, so only a few thousand rows per task cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.numeric import compare
from tessel.operators.linalg import packed_gram
from tessel.operators.scan import block_segment, dense_number
from tessel.sources import read_table

DIM = 64


def load_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The valid rows of E, packed: ``vec_id, label, e array<double>``."""
    emb = read_table(spark, base, "embeddings")
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == DIM)
        & F.forall("embedding", lambda x: x.isNotNull())
    )
    return emb.where(ok).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("e"))


def load_cells(spark: SparkSession, base: str) -> DataFrame:
    """E in cell layout: ``vec_id, label, j, v``."""
    return load_matrix(spark, base).select("vec_id", "label", F.posexplode("e").alias("j", "v")).withColumn(
        "j", F.col("j").cast("bigint"))


# E in SQL: valid rows exploded to (vec_id, label, j, v).
E_CELLS_CTE = """
WITH e AS (
  SELECT vec_id, label, CAST(unnest(embedding) AS DOUBLE) AS v,
         unnest(range(len(embedding))) AS j
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
)
"""


def embedding_threshold_by_label(spark: SparkSession, base: str, threshold: float = 0.1) -> DataFrame:
    """Per label and dimension: count, maximum and sum of components above
    the threshold."""
    cells = load_cells(spark, base).where(compare(F.col("v"), ">", float(threshold)))
    return cells.groupBy("label", "j").agg(
        F.count(F.lit(1)).alias("n_above"), F.max("v").alias("max_above"), F.sum("v").alias("sum_above"))


EMBEDDING_THRESHOLD_BY_LABEL_SQL = E_CELLS_CTE + """
SELECT label, j, count(*) AS n_above, max(v) AS max_above, sum(v) AS sum_above
FROM e WHERE v > 0.1::DOUBLE GROUP BY label, j
"""


def embedding_mask_renumber(spark: SparkSession, base: str, threshold: float = 0.1,
                            block: int = 1 << 14) -> DataFrame:
    """Components above the threshold, numbered 0, 1, 2 ... in row-major order
    over the whole matrix.  The numbering is a two-level scan over blocks of
    ``block`` vectors, so no task sees the whole table."""
    cells = load_cells(spark, base).where(compare(F.col("v"), ">", float(threshold)))
    numbered = dense_number(cells, [], ["vec_id", "j"], "k", block_segment("vec_id", block))
    return numbered.select("k", "vec_id", "j", "v")


EMBEDDING_MASK_RENUMBER_SQL = E_CELLS_CTE + """
SELECT row_number() OVER (ORDER BY vec_id, j) - 1 AS k, vec_id, j, v FROM e WHERE v > 0.1::DOUBLE
"""


def embedding_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """``E * w + b`` with a weight row ``w(j) = j + 1`` stretched over rows and
    the label column ``b`` stretched over columns.

    Both operands are functions of the row and position already at hand, so
    the stretch is a projection: no join and no shuffle.
    """
    cells = load_cells(spark, base)
    w = (F.col("j") + 1).cast("double")
    return cells.select("vec_id", "j", (F.col("v") * w + F.col("label").cast("double")).alias("v"))


EMBEDDING_BROADCAST_SQL = E_CELLS_CTE + """
SELECT vec_id, j, v * (j + 1) + CAST(label AS DOUBLE) AS v FROM e
"""


def embedding_gram(spark: SparkSession, base: str, method: str = "blas") -> DataFrame:
    """``E^T E`` (64 x 64).

    ``method="blas"`` (default): every task multiplies its vectors with NumPy
    into one 64 x 64 partial sum (:func:`tessel.operators.linalg.packed_gram`),
    so each task ships 4,096 rows and the work is one matrix product per
    Arrow batch.  ``method="explode"`` stays in the JVM: it generates the
    4,096 products of every row and sums them with a partial aggregate per
    task -- the same shuffle, but 4,096 generated rows per vector.
    """
    m = load_matrix(spark, base)
    if method == "blas":
        return packed_gram(m, "e", DIM)
    if method != "explode":
        raise ValueError(f"method must be 'blas' or 'explode', got {method!r}")
    a = m.select("e", F.posexplode("e").alias("a", "va"))
    ab = a.select("a", "va", F.posexplode("e").alias("b", "vb"))
    return ab.groupBy(F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b")).agg(
        F.sum(F.col("va") * F.col("vb")).alias("v"))


EMBEDDING_GRAM_SQL = E_CELLS_CTE + """
SELECT x.j AS a, y.j AS b, sum(x.v * y.v) AS v
FROM e x JOIN e y ON x.vec_id = y.vec_id GROUP BY x.j, y.j
"""


def embedding_center(spark: SparkSession, base: str) -> DataFrame:
    """``E - mean(E, axis=0)``: every component minus its dimension's mean.

    The mean row is an axis reduction (partial aggregates, 64 rows out); it
    is stretched back over all rows by a join on ``j``.  Its size is fixed by
    the vector length, not by the data, so it is broadcast.
    """
    cells = load_cells(spark, base)
    means = cells.groupBy("j").agg(F.avg("v").alias("_mean"))
    return cells.join(F.broadcast(means), "j").select("vec_id", "j", (F.col("v") - F.col("_mean")).alias("v"))


EMBEDDING_CENTER_SQL = E_CELLS_CTE + """
SELECT vec_id, j, v - avg(v) OVER (PARTITION BY j) AS v FROM e
"""
