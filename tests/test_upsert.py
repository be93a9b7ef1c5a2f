"""Incremental merges end equal to a full recomputation, and re-merging a
batch changes nothing."""

import os

from pyspark.sql import functions as F

from tessel.plans import coffee, students
from tessel.sources import read_table


def _batches(df, col, n):
    q = df.select(F.unix_micros(F.col(col)).alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0)
    edges = [None] + q + [None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        c = F.lit(True)
        if lo is not None:
            c = c & (F.unix_micros(F.col(col)) >= lo)
        if hi is not None:
            c = c & (F.unix_micros(F.col(col)) < hi)
        out.append(df.where(c))
    return out


def test_coffee_upsert_matches_replay(spark, sf001, scratch):
    root = os.path.join(scratch, "state")
    bs = _batches(read_table(spark, sf001, "coffee_orders"), "ingested_at", 3)
    for b in bs:
        coffee.merge_coffee_batch(spark, root, b)
    coffee.merge_coffee_batch(spark, root, bs[1])  # applied twice: no change
    got = coffee.read_coffee_state(spark, root)
    st = coffee.machine_summary(coffee.distinct_events(spark, sf001))
    want = st.select("machine_id", "state", "n_events", "last_event_time", "last_event_id")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_study_upsert_any_order(spark, sf001, scratch):
    root = os.path.join(scratch, "totals")
    bs = _batches(read_table(spark, sf001, "study_log"), "logged_at", 3)
    for b in [bs[2], bs[0], bs[2], bs[1]]:
        students.merge_study_batch(spark, root, b)
    got = students.read_study_totals(spark, root)
    want = students.counted(students.distinct_reports(spark, sf001)).groupBy("student_id").agg(
        F.sum("hours").alias("total_hours"), F.count(F.lit(1)).alias("n_reports"),
        F.max("logged_at").alias("last_logged_at"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
