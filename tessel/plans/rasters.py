"""Jobs over 0/1 raster images stored as packed rows (``raster_rows``).

An image is the distinct rows of one image_id; it is valid when rows 0 to
height-1 are all present, all rows have one width and every pixel is 0 or 1.
Rows stay packed; the validity report is one aggregate per image whose
partial step runs on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.session import job_dir
from tessel.sources import read_table


def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "raster_rows")
    return raw.groupBy("image_id", "row_idx").agg(F.any_value("pixels").alias("pixels"))


def _report(rows: DataFrame) -> DataFrame:
    bad = F.size(F.filter("pixels", lambda p: p.isNull() | ~p.isin(0, 1)))
    rep = rows.groupBy("image_id").agg(
        (F.max("row_idx") + 1).alias("height"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.size("pixels")).cast("bigint").alias("min_width"),
        F.max(F.size("pixels")).cast("bigint").alias("max_width"),
        F.sum(bad).cast("bigint").alias("n_bad_pixels"),
        F.min("row_idx").alias("_min_row"),
    )
    valid = (
        (F.col("n_rows") == F.col("height")) & (F.col("_min_row") >= 0)
        & (F.col("min_width") == F.col("max_width")) & (F.col("n_bad_pixels") == 0)
    )
    return rep.withColumn("valid", valid).drop("_min_row")


def raster_validate(spark: SparkSession, base: str) -> DataFrame:
    return _report(distinct_rows(spark, base))


RASTER_ROWS_CTE = """
WITH d AS (SELECT image_id, row_idx, any_value(pixels) AS pixels FROM raster_rows GROUP BY image_id, row_idx),
rep AS (
  SELECT image_id, max(row_idx) + 1 AS height, count(*) AS n_rows,
         CAST(min(len(pixels)) AS BIGINT) AS min_width, CAST(max(len(pixels)) AS BIGINT) AS max_width,
         CAST(sum(len(list_filter(pixels, lambda p: p IS NULL OR p NOT IN (0, 1)))) AS BIGINT) AS n_bad_pixels,
         min(row_idx) AS min_row
  FROM d GROUP BY image_id
), vr AS (
  SELECT d.* FROM d JOIN rep USING (image_id)
  WHERE n_rows = height AND min_row >= 0 AND min_width = max_width AND n_bad_pixels = 0
)
"""

RASTER_VALIDATE_SQL = RASTER_ROWS_CTE + """
SELECT image_id, height, n_rows, min_width, max_width, n_bad_pixels,
       n_rows = height AND min_row >= 0 AND min_width = max_width AND n_bad_pixels = 0 AS valid
FROM rep
"""


def valid_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = distinct_rows(spark, base)
    ok = _report(rows).where("valid").select("image_id")
    return rows.join(ok, "image_id", "left_semi")


def raster_cells(spark: SparkSession, base: str) -> DataFrame:
    """Valid images as a two-axis cell table."""
    return valid_rows(spark, base).select(
        "image_id", F.col("row_idx").alias("i0"), F.posexplode("pixels").alias("i1", "v")
    ).select("image_id", "i0", F.col("i1").cast("bigint").alias("i1"), "v")


def write_raster_cells(spark: SparkSession, base: str, path: str, quarantine_path: str) -> None:
    """Write valid images as cells and the reports of invalid ones to a
    quarantine table (both paths must be new)."""
    raster_cells(spark, base).write.parquet(path)
    raster_validate(spark, base).where(~F.col("valid")).write.parquet(quarantine_path)


def raster_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the cell table and the quarantine of invalid images under
    ``out`` (default: a new folder under the shared folder); return the cells."""
    out = out or job_dir(spark, "raster_ingest")
    write_raster_cells(spark, base, f"{out}/cells", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/cells")


RASTER_INGEST_SQL = RASTER_ROWS_CTE + """
SELECT image_id, row_idx AS i0, unnest(range(len(pixels))) AS i1, unnest(pixels) AS v FROM vr
"""


def raster_to_image(spark: SparkSession, base: str) -> DataFrame:
    """0/1 rows to 8-bit intensities 0 and 255 (held as smallint)."""
    return valid_rows(spark, base).select(
        "image_id", "row_idx",
        F.transform("pixels", lambda p: (p * 255).try_cast("smallint")).alias("pixels"))


RASTER_TO_IMAGE_SQL = RASTER_ROWS_CTE + """
SELECT image_id, row_idx, list_transform(pixels, lambda p: CAST(p * 255 AS SMALLINT)) AS pixels FROM vr
"""


def raster_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Collapse the row axis: lit pixels and maximum per column."""
    cells = valid_rows(spark, base).select("image_id", F.posexplode("pixels").alias("col", "v"))
    return cells.groupBy("image_id", F.col("col").cast("bigint").alias("col")).agg(
        F.sum("v").cast("bigint").alias("n_lit"), F.max("v").alias("max_v"))


RASTER_COLUMN_PROFILE_SQL = RASTER_ROWS_CTE + """
, c AS (SELECT image_id, unnest(range(len(pixels))) AS col, unnest(pixels) AS v FROM vr)
SELECT image_id, col, CAST(sum(v) AS BIGINT) AS n_lit, max(v) AS max_v FROM c GROUP BY image_id, col
"""


def raster_row_profile(spark: SparkSession, base: str) -> DataFrame:
    """Collapse the column axis of every valid raster: lit pixels and maximum
    per row, computed inside each packed row with no shuffle of pixels."""
    rows = valid_rows(spark, base)
    return rows.select(
        "image_id", "row_idx",
        F.aggregate("pixels", F.lit(0).cast("bigint"), lambda acc, p: acc + p.cast("bigint")).alias("n_lit"),
        F.array_max("pixels").alias("max_v"))


RASTER_ROW_PROFILE_SQL = RASTER_ROWS_CTE + """
SELECT image_id, row_idx, CAST(list_sum(pixels) AS BIGINT) AS n_lit, list_max(pixels) AS max_v FROM vr
"""
