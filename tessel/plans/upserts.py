"""Runs of the incremental merge jobs over the input tables.

The merge functions in the library take one batch at a time; here the input
table is cut into arrival batches (by calendar month of the arrival column)
and merged in order, ending with the state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.plans import coffee, students
from tessel.session import job_dir
from tessel.sources import read_table


def _month_batches(df: DataFrame, col: str) -> list[DataFrame]:
    month = F.date_trunc("month", F.col(col))
    months = [r[0] for r in df.select(month.alias("m")).distinct().orderBy("m").collect()]
    return [df.where(month == m) for m in months]


def coffee_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    root = job_dir(spark, "coffee_state_upsert")
    for batch in _month_batches(read_table(spark, base, "coffee_orders"), "ingested_at"):
        coffee.merge_coffee_batch(spark, root, batch)
    return coffee.read_coffee_state(spark, root)


def study_hours_upsert(spark: SparkSession, base: str) -> DataFrame:
    root = job_dir(spark, "study_hours_upsert")
    # Newest batch first: the totals do not depend on merge order.
    for batch in reversed(_month_batches(read_table(spark, base, "study_log"), "logged_at")):
        students.merge_study_batch(spark, root, batch)
    return students.read_study_totals(spark, root)


# Final state tables stated in SQL over the whole input.
COFFEE_STATE_UPSERT_SQL = coffee.EFFECTS_CTE + """
SELECT machine_id, arg_max(eff, (event_time, event_id)) FILTER (WHERE eff IS NOT NULL) AS state,
       count(*) AS n_events, max(event_time) AS last_event_time,
       arg_max(event_id, (event_time, event_id)) AS last_event_id
FROM fx GROUP BY machine_id
"""

STUDY_HOURS_UPSERT_SQL = """
SELECT student_id, CAST(sum(hours) AS BIGINT) AS total_hours, count(*) AS n_reports, max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT ON (log_id) * FROM study_log) WHERE hours >= 0 GROUP BY student_id
"""
