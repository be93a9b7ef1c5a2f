"""Jobs over student records (``students``, ``career_faculty``,
``course_adds``) and study reports (``study_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.numeric import uniform01
from tessel.functions.records import first_token, python_str
from tessel.operators import upsert
from tessel.plans.coffee import utc_date
from tessel.operators.lookup import lookup_ignore_case, match_records, typed_plus as typed_plus_op
from tessel.operators.scan import ASEG, running_sum, with_adaptive_segment
from tessel.operators.validation import apply_mode, check_non_negative, store_apart
from tessel.session import job_dir
from tessel.sources import read_table

# Message for a rejected negative value.
NEGATIVE_MESSAGE = "El valor no puede ser negativo"
# Data-plan levels a student can be assigned, in order.
PLAN_OPTIONS = ("15%", "30%", "60%", "90%", "100%")


def student_first_name(spark: SparkSession, base: str) -> DataFrame:
    s = read_table(spark, base, "students")
    return s.select("student_id", first_token(F.col("full_name")).alias("first_name"))


STUDENT_FIRST_NAME_SQL = """
SELECT student_id, CASE WHEN full_name IS NULL THEN NULL
                        WHEN strpos(full_name, ' ') = 0 THEN full_name
                        ELSE substr(full_name, 1, strpos(full_name, ' ') - 1) END AS first_name
FROM students
"""


def student_count_by_career(spark: SparkSession, base: str) -> DataFrame:
    """Students per career value exactly as stored (NULL is one group)."""
    return read_table(spark, base, "students").groupBy("career").agg(F.count(F.lit(1)).alias("n_students"))


STUDENT_COUNT_BY_CAREER_SQL = "SELECT career, count(*) AS n_students FROM students GROUP BY career"


def student_career_lookup(spark: SparkSession, base: str, mode: str = "flag") -> DataFrame:
    """Faculty of each student's career, matched ignoring case (full Unicode
    lower-casing, nothing trimmed).  ``mode='raise'`` fails on the first
    unknown career; 'flag' returns every student with ``found``."""
    s = read_table(spark, base, "students").select("student_id", "career")
    cf = read_table(spark, base, "career_faculty")
    out = lookup_ignore_case(s, "career", cf, "career", "faculty")
    out = out.select("student_id", "career", "faculty", F.col("faculty").isNotNull().alias("found"))
    return apply_mode(out, "found", mode, F.concat(F.lit("unknown career: "), python_str(F.col("career"))))


STUDENT_CAREER_LOOKUP_SQL = """
SELECT s.student_id, s.career, cf.faculty, cf.faculty IS NOT NULL AS found
FROM students s LEFT JOIN career_faculty cf ON lower(s.career) = lower(cf.career)
"""


def student_duplicate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of students equal in name and age (NULL equals NULL)."""
    s = read_table(spark, base, "students").select("student_id", "full_name", "age")
    return match_records(s, "student_id", ["full_name", "age"]).select(
        "student_a", "student_b", "full_name", "age")


STUDENT_DUPLICATE_PAIRS_SQL = """
SELECT a.student_id AS student_a, b.student_id AS student_b, a.full_name, a.age
FROM students a JOIN students b
  ON a.full_name IS NOT DISTINCT FROM b.full_name AND a.age IS NOT DISTINCT FROM b.age
 AND a.student_id < b.student_id
"""


def student_data_plan(spark: SparkSession, base: str, seed: int = 2024) -> DataFrame:
    """One plan level per student, drawn uniformly from the seed and the
    student id alone (stable under any partitioning or order)."""
    s = read_table(spark, base, "students")
    u = uniform01(seed, F.col("student_id"), stream="plan")
    idx = F.floor(u * len(PLAN_OPTIONS)).cast("int") + 1
    return s.select("student_id", F.element_at(F.array(*[F.lit(o) for o in PLAN_OPTIONS]), idx).alias("plan"))


def typed_plus(spark: SparkSession, base: str) -> DataFrame:
    """``age + age`` (numbers add) and ``full_name + career`` (texts
    concatenate); adding a number to a text raises ``TypeError`` before any
    job runs."""
    s = read_table(spark, base, "students")
    return s.select("student_id", typed_plus_op(s, "age", "age").alias("age_sum"),
                    typed_plus_op(s, "full_name", "career").alias("name_career"))


TYPED_PLUS_SQL = "SELECT student_id, age + age AS age_sum, full_name || career AS name_career FROM students"


def course_roster(spark: SparkSession, base: str) -> DataFrame:
    """Names added to each course in arrival order, repeats and NULL names
    kept in place.  Rows are sorted by ``seq`` inside the collected array,
    so no window over a course is needed."""
    adds = read_table(spark, base, "course_adds")
    g = adds.groupBy("course_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "student_name"))).alias("_r"),
        F.count(F.lit(1)).alias("n_added"),
        F.count_distinct("student_id").alias("n_distinct_students"),
    )
    return g.select("course_id", F.col("_r.student_name").alias("names"), "n_added", "n_distinct_students")


COURSE_ROSTER_SQL = """
SELECT course_id, list(student_name ORDER BY seq) AS names, count(*) AS n_added,
       count(DISTINCT student_id) AS n_distinct_students
FROM course_adds GROUP BY course_id
"""


# ------------------------------------------------------------ study hours

def distinct_reports(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per log_id with ``columns`` (default: all).  Rows sharing a
    log_id are whole-row copies, so projecting first keeps the scan narrow."""
    df = read_table(spark, base, "study_log")
    if columns:
        df = df.select("log_id", *[c for c in columns if c != "log_id"])
    return df.distinct()


def counted(df: DataFrame) -> DataFrame:
    """Reports that count: hours present and not negative."""
    return df.where(F.col("hours").isNotNull() & (F.col("hours") >= 0))


def study_hours_validation(spark: SparkSession, base: str, mode: str = "flag", out: str | None = None) -> DataFrame:
    """Check that reported hours are present and not negative.

    In ``flag`` mode every report is written under ``out`` (default: a new
    folder under the shared folder), the rejected ones in ``accepted=false``."""
    r = distinct_reports(spark, base, "student_id", "hours")
    checked = check_non_negative(r, "hours", mode, NEGATIVE_MESSAGE)
    return store_apart(checked, "accepted", out or job_dir(spark, "study_hours_validation")) if mode == "flag" else checked


STUDY_HOURS_VALIDATION_SQL = """
SELECT log_id, student_id, hours, coalesce(hours >= 0, false) AS accepted,
       CASE WHEN hours IS NULL THEN 'null' WHEN hours < 0 THEN 'negative' END AS reason,
       CASE WHEN hours < 0 THEN 'El valor no puede ser negativo' END AS message
FROM (SELECT DISTINCT ON (log_id) * FROM study_log)
"""


def study_hours_running(spark: SparkSession, base: str, segment_rows: int = 1_000_000) -> DataFrame:
    """Running total of each student's counted hours in report order, as a
    two-level scan over time segments sized per student (no per-student
    window)."""
    r = counted(distinct_reports(spark, base, "student_id", "logged_at", "hours"))
    r = with_adaptive_segment(r, "student_id", F.unix_micros("logged_at"), segment_rows)
    return running_sum(r, "student_id", ["logged_at", "log_id"], F.col("hours"), "total_hours",
                       F.col(ASEG)).select(
        "log_id", "student_id", "logged_at", "hours", "total_hours")


STUDY_HOURS_RUNNING_SQL = """
SELECT log_id, student_id, logged_at, hours,
       CAST(sum(hours) OVER (PARTITION BY student_id ORDER BY logged_at, log_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_hours
FROM (SELECT DISTINCT ON (log_id) * FROM study_log) WHERE hours >= 0
"""


def study_hours_report(spark: SparkSession, base: str) -> DataFrame:
    """One sentence per registered student with the total of counted hours."""
    s = read_table(spark, base, "students").select("student_id", "full_name")
    totals = counted(distinct_reports(spark, base, "student_id", "hours")).groupBy("student_id").agg(F.sum("hours").alias("_h"))
    j = s.join(totals, "student_id", "left")
    hours = F.coalesce(F.col("_h"), F.lit(0)).cast("bigint")
    return j.select("student_id", hours.alias("hours"),
                    F.concat(python_str(F.col("full_name")), F.lit(" ha estudiado "), hours.cast("string"),
                             F.lit(" horas.")).alias("sentence"))


STUDY_HOURS_REPORT_SQL = """
WITH t AS (SELECT student_id, sum(hours) AS h FROM (SELECT DISTINCT ON (log_id) * FROM study_log)
           WHERE hours >= 0 GROUP BY student_id)
SELECT s.student_id, CAST(coalesce(t.h, 0) AS BIGINT) AS hours,
       coalesce(s.full_name, 'None') || ' ha estudiado ' || CAST(CAST(coalesce(t.h, 0) AS BIGINT) AS VARCHAR) || ' horas.' AS sentence
FROM students s LEFT JOIN t USING (student_id)
"""


def _summarize_hours(reports: DataFrame) -> DataFrame:
    return counted(reports).groupBy("student_id").agg(
        F.sum("hours").alias("total_hours"), F.count(F.lit(1)).alias("n_reports"),
        F.max("logged_at").alias("last_logged_at"))


def _combine_hours(old: DataFrame | None, new: DataFrame) -> DataFrame:
    if old is None:
        return new
    o, n = old.alias("o"), new.alias("n")
    return o.join(n, "student_id", "full_outer").select(
        "student_id",
        (F.coalesce(F.col("o.total_hours"), F.lit(0)) + F.coalesce(F.col("n.total_hours"), F.lit(0))).alias("total_hours"),
        (F.coalesce(F.col("o.n_reports"), F.lit(0)) + F.coalesce(F.col("n.n_reports"), F.lit(0))).alias("n_reports"),
        F.greatest(F.col("o.last_logged_at"), F.col("n.last_logged_at")).alias("last_logged_at"),
    )


def merge_study_batch(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge a batch of study reports into the per-student totals at
    ``root``; reports already applied (by log_id) are skipped."""
    return upsert.merge_batch(spark, root, batch, "log_id", utc_date(F.col("logged_at")),
                              _summarize_hours, _combine_hours)


def read_study_totals(spark: SparkSession, root: str) -> DataFrame:
    st = upsert.read_state(spark, root)
    if st is None:
        return spark.createDataFrame([], "student_id BIGINT, total_hours BIGINT, n_reports BIGINT, "
                                         "last_logged_at TIMESTAMP")
    return st.select("student_id", "total_hours", "n_reports", "last_logged_at")
