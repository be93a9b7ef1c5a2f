"""Jobs over recorded rings of 2-D vertices (``polygon_frames``).

A frame's current row is its latest recording.  A frame is valid when its
vertex list is present and non-empty and every vertex is a present list of
exactly two numbers.  A shape *stacks* when all its valid frames have the same
vertex count V; its tensor has shape (F, V, 2) over the valid frames in frame
order.  Frames stay packed (one row per frame) until a job needs cells, so
slicing and indexing read array elements directly instead of filtering
exploded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.numeric import round_half_even, uniform_between
from tessel.operators.scan import block_segment, dense_number, previous
from tessel.session import job_dir
from tessel.sources import read_table

KEYS = ["shape_id", "frame"]


def current_frames(spark: SparkSession, base: str) -> DataFrame:
    """The latest recording of every (shape_id, frame)."""
    raw = read_table(spark, base, "polygon_frames")
    return raw.groupBy(*KEYS).agg(F.max_by("vertices", "recorded_at").alias("vertices"))


def frame_status(vs: Column) -> Column:
    """'null', 'empty', 'null_vertex', 'ragged' or 'ok', checked in that order."""
    return (
        F.when(vs.isNull(), F.lit("null"))
        .when(F.size(vs) == 0, F.lit("empty"))
        .when(F.exists(vs, lambda p: p.isNull()), F.lit("null_vertex"))
        .when(
            F.exists(vs, lambda p: (F.size(p) != 2) | F.exists(p, lambda x: x.isNull())),
            F.lit("ragged"),
        )
        .otherwise(F.lit("ok"))
    )


def with_status(frames: DataFrame) -> DataFrame:
    return frames.withColumn("status", frame_status(F.col("vertices")))


def valid_frames(spark: SparkSession, base: str) -> DataFrame:
    return with_status(current_frames(spark, base)).where(F.col("status") == "ok").drop("status")


def polygon_validate(spark: SparkSession, base: str) -> DataFrame:
    fr = with_status(current_frames(spark, base))
    vs = F.col("vertices")
    lens = F.transform(F.filter(vs, lambda p: p.isNotNull()), lambda p: F.size(p))
    last = F.try_element_at(vs, F.lit(-1))
    return fr.select(
        *KEYS,
        F.size(vs).cast("bigint").alias("n_vertices"),
        F.array_min(lens).cast("bigint").alias("min_coords"),
        F.array_max(lens).cast("bigint").alias("max_coords"),
        "status",
        F.when(F.col("status") == "ok", last == F.try_element_at(vs, F.lit(1))).alias("closed"),
    )


# Current frames and their status, in SQL.
CURRENT_FRAMES_CTE = """
WITH cur AS (
  SELECT shape_id, frame, arg_max(vertices, recorded_at) AS vertices
  FROM polygon_frames GROUP BY shape_id, frame
), st AS (
  SELECT *, CASE
      WHEN vertices IS NULL THEN 'null'
      WHEN len(vertices) = 0 THEN 'empty'
      WHEN len(list_filter(vertices, lambda p: p IS NULL)) > 0 THEN 'null_vertex'
      WHEN len(list_filter(vertices, lambda p: len(p) <> 2
               OR len(list_filter(p, lambda x: x IS NULL)) > 0)) > 0 THEN 'ragged'
      ELSE 'ok' END AS status
  FROM cur
), ok AS (SELECT shape_id, frame, vertices FROM st WHERE status = 'ok')
"""

POLYGON_VALIDATE_SQL = CURRENT_FRAMES_CTE + """
SELECT shape_id, frame, CAST(len(vertices) AS BIGINT) AS n_vertices,
       CAST(list_min(list_transform(list_filter(vertices, lambda p: p IS NOT NULL), lambda p: len(p))) AS BIGINT) AS min_coords,
       CAST(list_max(list_transform(list_filter(vertices, lambda p: p IS NOT NULL), lambda p: len(p))) AS BIGINT) AS max_coords,
       status,
       CASE WHEN status = 'ok' THEN vertices[len(vertices)] = vertices[1] END AS closed
FROM st
"""


def polygon_cells(spark: SparkSession, base: str) -> DataFrame:
    """Valid frames as cells: one row per frame, vertex and axis."""
    fr = valid_frames(spark, base)
    pts = fr.select(*KEYS, F.posexplode("vertices").alias("vertex", "p"))
    return pts.select(*KEYS, F.col("vertex").cast("bigint").alias("vertex"),
                      F.posexplode("p").alias("axis", "v")).withColumn("axis", F.col("axis").cast("bigint"))


def write_polygon_cells(spark: SparkSession, base: str, path: str, quarantine_path: str) -> None:
    """Write valid frames as a cell table and invalid frames, with the reason,
    to a quarantine table (both paths must be new)."""
    polygon_cells(spark, base).write.parquet(path)
    (with_status(current_frames(spark, base)).where(F.col("status") != "ok")
     .withColumnRenamed("status", "reason").write.parquet(quarantine_path))


def polygon_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the cell table and the quarantine of invalid frames under
    ``out`` (default: a new folder under the shared folder); return the cells."""
    out = out or job_dir(spark, "polygon_ingest")
    write_polygon_cells(spark, base, f"{out}/cells", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/cells")


POLYGON_INGEST_SQL = CURRENT_FRAMES_CTE + """
, pts AS (SELECT shape_id, frame, unnest(vertices) AS p, unnest(range(len(vertices))) AS vertex FROM ok)
SELECT shape_id, frame, vertex, unnest(range(len(p))) AS axis, unnest(p) AS v FROM pts
"""


def _close(vs: Column) -> Column:
    """The list with its last entry replaced by a copy of the first.

    Safe on empty lists too, since Catalyst may evaluate it before the
    validity filter when a later predicate is pushed below it.
    """
    keep = F.greatest(F.size(vs) - 1, F.lit(0))
    return F.when(F.size(vs) > 0, F.concat(F.slice(vs, 1, keep), F.array(F.try_element_at(vs, F.lit(1))))).otherwise(vs)


def polygon_close_rings(spark: SparkSession, base: str) -> DataFrame:
    fr = valid_frames(spark, base)
    vs = F.col("vertices")
    return fr.select(*KEYS, _close(vs).alias("vertices"),
                     (F.try_element_at(vs, F.lit(-1)) == F.try_element_at(vs, F.lit(1))).alias("was_closed"))


POLYGON_CLOSE_RINGS_SQL = CURRENT_FRAMES_CTE + """
SELECT shape_id, frame, list_concat(vertices[1:len(vertices) - 1], [vertices[1]]) AS vertices,
       vertices[len(vertices)] = vertices[1] AS was_closed
FROM ok
"""


def polygon_jitter(spark: SparkSession, base: str, seed: int = 7, low: float = -1.0,
                   high: float = 1.0, decimals: int = 2) -> DataFrame:
    """Add seeded uniform noise in [low, high) to every coordinate, round half
    to even, then close the ring again.  A draw depends only on the seed and
    (shape, frame, vertex, axis)."""
    fr = valid_frames(spark, base)

    def move(p, i):
        return F.transform(
            p,
            lambda x, a: round_half_even(
                x + uniform_between(low, high, seed, F.col("shape_id"), F.col("frame"), i, a,
                                    stream="jitter"),
                decimals,
            ),
        )

    moved = F.transform(F.col("vertices"), move)
    return fr.select(*KEYS, _close(moved).alias("vertices"))


def _stacking(spark: SparkSession, base: str, block: int = 1 << 12) -> DataFrame:
    """Valid frames of stacking shapes with their position ``f`` and the
    shape's (F, V)."""
    fr = valid_frames(spark, base).withColumn("nv", F.size("vertices").cast("bigint"))
    per_shape = fr.groupBy("shape_id").agg(
        F.count(F.lit(1)).alias("n_frames"), F.min("nv").alias("_vmin"), F.max("nv").alias("_vmax"))
    ok = per_shape.where(F.col("_vmin") == F.col("_vmax")).select(
        "shape_id", "n_frames", F.col("_vmin").alias("n_vertices"))
    numbered = dense_number(fr, "shape_id", ["frame"], "f", block_segment("frame", block))
    return numbered.join(ok, "shape_id", "inner")


def polygon_stack_report(spark: SparkSession, base: str) -> DataFrame:
    """Shapes whose valid frames do not stack, with their vertex counts."""
    fr = valid_frames(spark, base).withColumn("nv", F.size("vertices").cast("bigint"))
    return fr.groupBy("shape_id").agg(F.array_sort(F.collect_set("nv")).alias("vertex_counts")).where(
        F.size("vertex_counts") > 1)


POLYGON_STACK_REPORT_SQL = CURRENT_FRAMES_CTE + """
SELECT shape_id, list_sort(list_distinct(list(CAST(len(vertices) AS BIGINT)))) AS vertex_counts
FROM ok GROUP BY shape_id HAVING min(len(vertices)) <> max(len(vertices))
"""


def polygon_stack(spark: SparkSession, base: str) -> DataFrame:
    st = _stacking(spark, base)
    pts = st.select("shape_id", "f", "frame", F.posexplode("vertices").alias("i1", "p"))
    return pts.select(
        "shape_id", F.col("f").alias("i0"), F.col("i1").cast("bigint").alias("i1"),
        F.posexplode("p").alias("i2", "v"), "frame",
    ).select("shape_id", "i0", "i1", F.col("i2").cast("bigint").alias("i2"), "v", "frame")


# Stacking shapes and frame positions, in SQL.
STACK_CTE = CURRENT_FRAMES_CTE + """
, sh AS (
  SELECT shape_id, count(*) AS n_frames, min(len(vertices)) AS n_vertices
  FROM ok GROUP BY shape_id HAVING min(len(vertices)) = max(len(vertices))
), sf AS (
  SELECT ok.*, sh.n_frames, sh.n_vertices,
         row_number() OVER (PARTITION BY ok.shape_id ORDER BY ok.frame) - 1 AS f
  FROM ok JOIN sh USING (shape_id)
)
"""

POLYGON_STACK_SQL = STACK_CTE + """
, pts AS (SELECT shape_id, f, frame, unnest(vertices) AS p, unnest(range(len(vertices))) AS i1 FROM sf)
SELECT shape_id, f AS i0, i1, unnest(range(len(p))) AS i2, unnest(p) AS v, frame FROM pts
"""


def polygon_describe(spark: SparkSession, base: str) -> DataFrame:
    fr = valid_frames(spark, base).withColumn("nv", F.size("vertices").cast("bigint"))
    per_shape = fr.groupBy("shape_id").agg(
        F.count(F.lit(1)).alias("n_frames"), F.min("nv").alias("_vmin"), F.max("nv").alias("_vmax"))
    ok = per_shape.where(F.col("_vmin") == F.col("_vmax"))
    return ok.select(
        "shape_id", F.lit(3).alias("ndim"), "n_frames", F.col("_vmin").alias("n_vertices"),
        F.lit(2).cast("bigint").alias("n_axes"),
        (F.col("n_frames") * F.col("_vmin") * 2).alias("size"), F.lit("float64").alias("dtype"),
    )


POLYGON_DESCRIBE_SQL = STACK_CTE + """
SELECT shape_id, 3 AS ndim, n_frames, CAST(n_vertices AS BIGINT) AS n_vertices, CAST(2 AS BIGINT) AS n_axes,
       n_frames * n_vertices * 2 AS size, 'float64' AS dtype
FROM sh
"""


def polygon_subscript(spark: SparkSession, base: str) -> DataFrame:
    """``T[:, 0:1, 1]``: all frames, vertex slice 0:1 kept as an axis of
    length 1, axis index 1 dropped -- read straight from the packed frames."""
    st = _stacking(spark, base)
    return st.select("shape_id", F.col("f").alias("i0"), F.lit(0).cast("bigint").alias("i1"),
                     F.try_element_at(F.try_element_at(F.col("vertices"), F.lit(1)), F.lit(2)).alias("v"))


POLYGON_SUBSCRIPT_SQL = STACK_CTE + """
SELECT shape_id, f AS i0, CAST(0 AS BIGINT) AS i1, vertices[1][2] AS v FROM sf
"""


def polygon_take_frames(spark: SparkSession, base: str, positions: tuple[int, ...] = (0, 2)) -> DataFrame:
    """Gather frame positions (in list order) of each stacking shape that has
    all of them; positions are routed by a literal lookup, not a join."""
    st = _stacking(spark, base)
    need = max(max(positions) + 1, max((-p for p in positions if p < 0), default=0))
    st = st.where(F.col("n_frames") >= need)
    n = F.col("n_frames")
    targets = F.array(*[
        F.when(F.col("f") == (F.lit(p) + n if p < 0 else F.lit(p)), F.lit(r)) for r, p in enumerate(positions)
    ])
    picked = st.withColumn("r", F.explode(F.filter(targets, lambda x: x.isNotNull())))
    pts = picked.select("shape_id", "r", F.posexplode("vertices").alias("i1", "p"))
    return pts.select(
        "shape_id", F.col("r").cast("bigint").alias("i0"), F.col("i1").cast("bigint").alias("i1"),
        F.posexplode("p").alias("i2", "v"),
    ).select("shape_id", "i0", "i1", F.col("i2").cast("bigint").alias("i2"), "v")


POLYGON_TAKE_FRAMES_SQL = STACK_CTE + """
, pos AS (SELECT * FROM (VALUES (0, 0), (1, 2)) t(r, k))
, pts AS (SELECT shape_id, r, unnest(vertices) AS p, unnest(range(len(vertices))) AS i1
          FROM sf JOIN pos ON sf.f = pos.k WHERE n_frames >= 3)
SELECT shape_id, CAST(r AS BIGINT) AS i0, i1, unnest(range(len(p))) AS i2, unnest(p) AS v FROM pts
"""


def polygon_displacement(spark: SparkSession, base: str) -> DataFrame:
    """Movement of every vertex from one frame of a stacking shape to its next
    one: the stacked array without its first frame minus that without its last.
    Missing and invalid frames are skipped."""
    moved = F.zip_with("vertices", "earlier", lambda new, old: F.zip_with(new, old, lambda a, b: a - b))
    fr = valid_frames(spark, base)
    stacks = fr.groupBy("shape_id").agg(F.min(F.size("vertices")).alias("least"), F.max(F.size("vertices")).alias("most")).where("least = most").select("shape_id")
    steps = previous(fr, "shape_id", ["frame"], {"earlier": F.col("vertices")}, block_segment("frame", 1 << 12)).where("position > 0").join(stacks, "shape_id", "left_semi")
    pts = steps.select("shape_id", (F.col("position") - 1).alias("i0"), F.posexplode(moved).alias("i1", "p"))
    return pts.select("shape_id", "i0", F.col("i1").cast("bigint").alias("i1"), F.posexplode("p").alias("i2", "v")).withColumn("i2", F.col("i2").cast("bigint"))


POLYGON_DISPLACEMENT_SQL = STACK_CTE + """
, pts AS (
  SELECT n.shape_id, o.f AS i0, unnest(range(len(n.vertices))) AS i1, unnest(n.vertices) AS new, unnest(o.vertices) AS old
  FROM sf n JOIN sf o ON n.shape_id = o.shape_id AND n.f = o.f + 1
)
SELECT shape_id, i0, i1, unnest(range(2)) AS i2, unnest([new[1] - old[1], new[2] - old[2]]) AS v FROM pts
"""


def polygon_set_slice(spark: SparkSession, base: str, position: int = 1) -> DataFrame:
    """Every valid ring with the vertex at ``position`` (from 0) overwritten by
    that of the same shape's ring before it, as stored. A ring without an
    earlier one, or where either is too short, stays as it is and says so in
    ``status``."""
    at, vs = F.lit(position + 1), F.col("vertices")
    taken = {"source": F.try_element_at(vs, at), "source_size": F.size(vs)}
    fr = previous(valid_frames(spark, base), "shape_id", ["frame"], taken, block_segment("frame", 1 << 12))
    status = (
        F.when(F.col("position") == 0, F.lit("no_source"))
        .when(F.least(F.size(vs), F.col("source_size")) <= position, F.lit("out_of_range")).otherwise(F.lit("ok"))
    )
    written = F.transform(vs, lambda p, i: F.when(i == position, F.col("source")).otherwise(p))
    return fr.select(*KEYS, F.when(status == "ok", written).otherwise(vs).alias("vertices"), status.alias("status"))


POLYGON_SET_SLICE_SQL = CURRENT_FRAMES_CTE + """
, s AS (SELECT *, lag(vertices) OVER (PARTITION BY shape_id ORDER BY frame) AS before FROM ok)
, t AS (SELECT *, CASE WHEN before IS NULL THEN 'no_source' WHEN least(len(vertices), len(before)) < 2 THEN 'out_of_range' ELSE 'ok' END AS status FROM s)
SELECT shape_id, frame, CASE WHEN status = 'ok' THEN list_concat([vertices[1], before[2]], vertices[3:]) ELSE vertices END AS vertices, status
FROM t
"""


def polygon_area_growth(spark: SparkSession, base: str) -> DataFrame:
    """Area of every valid ring, and how much larger it is than the ring of the
    same shape's valid frame before it."""
    vs, at = F.col("vertices"), lambda p, i: F.try_element_at(p, F.lit(i))
    turned = F.concat(F.slice(vs, 2, F.size(vs)), F.slice(vs, 1, 1))
    crosses = F.zip_with(vs, turned, lambda p, n: at(p, 1) * at(n, 2) - at(n, 1) * at(p, 2))
    twice = F.aggregate(crosses, F.lit(0.0), lambda total, x: total + x)
    areas = valid_frames(spark, base).select(*KEYS, F.round(F.abs(twice) / 2, 6).alias("area"))
    steps = previous(areas, "shape_id", ["frame"], {"earlier": F.col("area")}, block_segment("frame", 1 << 12))
    return steps.select(*KEYS, "area", (F.col("area") - F.col("earlier")).alias("growth"))


POLYGON_AREA_GROWTH_SQL = CURRENT_FRAMES_CTE + """
, a AS (
  SELECT shape_id, frame, round(abs(list_sum([vertices[i][1] * vertices[i % len(vertices) + 1][2] - vertices[i % len(vertices) + 1][1] * vertices[i][2]
                                              FOR i IN range(1, len(vertices) + 1)])) / 2, 6) AS area
  FROM ok
)
SELECT shape_id, frame, area, area - lag(area) OVER (PARTITION BY shape_id ORDER BY frame) AS growth FROM a
"""
