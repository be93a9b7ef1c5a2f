"""Record operators on small worked examples, and the validation modes."""

import pytest
from pyspark.sql import functions as F

from tessel.functions.numeric import uniform01
from tessel.operators.lookup import lookup_ignore_case, match_records, typed_plus
from tessel.operators.scan import (
    ASEG,
    block_segment,
    dense_number,
    last_effect,
    running_sum,
    time_segment,
    with_adaptive_segment,
)
from tessel.operators.validation import apply_mode
from tessel.plans import coffee


def test_domain_check_modes(spark):
    df = spark.createDataFrame([("capuchino",), ("moka",), (None,)], "requested string")
    out = df.select("requested", coffee.is_accepted(F.col("requested")).alias("ok"))
    assert [r["ok"] for r in out.collect()] == [True, False, False]
    assert apply_mode(out, "ok", "drop").count() == 1
    assert apply_mode(out, "ok", "flag").count() == 3
    with pytest.raises(Exception, match="rejected"):
        apply_mode(out, "ok", "raise", F.lit("rejected")).collect()
    with pytest.raises(ValueError):
        apply_mode(out, "ok", "shout")


def test_running_total_and_last_valid(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 2, 10)], "key bigint, seq bigint, hours bigint")
    out = running_sum(df, "key", ["seq"], F.col("hours"), "total", block_segment("seq", 1)).orderBy("seq")
    assert [r["total"] for r in out.collect()] == [1, 11]
    ev = spark.createDataFrame([(1, 1, "set", "capuchino"), (1, 2, "set", "moka"), (1, 3, "reset", None)],
                               "key bigint, seq bigint, action string, requested string")
    eff = coffee.effect(F.col("action"), F.col("requested"))
    st = last_effect(ev, "key", ["seq"], eff, "state", block_segment("seq", 2)).orderBy("seq")
    assert [r["state"] for r in st.collect()] == ["capuchino", "capuchino", "doble"]


def test_scan_segments_agree_with_one_segment(spark, sf001):
    """Splitting keys into segments changes nothing in the results."""
    ev = coffee.distinct_events(spark, sf001).select("event_id", "machine_id", "event_time", "action", "requested")
    eff = coffee.effect(F.col("action"), F.col("requested"))
    a = last_effect(ev, "machine_id", ["event_time", "event_id"], eff, "s", time_segment("event_time", 3600))
    b = last_effect(ev, "machine_id", ["event_time", "event_id"], eff, "s", F.lit(0))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    small = with_adaptive_segment(ev, "machine_id", F.unix_micros("event_time"), 7)
    c = last_effect(small, "machine_id", ["event_time", "event_id"], eff, "s", F.col(ASEG)).drop(ASEG)
    assert small.select("machine_id", ASEG).distinct().count() > 10 * ev.select("machine_id").distinct().count()
    assert sorted(map(tuple, c.collect())) == sorted(map(tuple, b.collect()))
    n1 = dense_number(ev, [], ["event_id"], "k", block_segment("event_id", 97))
    assert n1.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (0, ev.count() - 1, ev.count())


def test_roster_keeps_duplicates(spark, sf001):
    from tessel.plans import students
    r = students.course_roster(spark, sf001)
    bad = r.where(F.size("names") != F.col("n_added"))
    assert bad.count() == 0


def test_match_records(spark):
    # Made-up student records for the test.
    df = spark.createDataFrame([(1, "Ana", 20), (2, "Ana", 20), (3, "Ana", 21), (4, None, None), (5, None, None)],
                               "student_id bigint, full_name string, age bigint")
    got = sorted(tuple(r[:2]) for r in match_records(df, "student_id", ["full_name", "age"]).collect())
    assert got == [(1, 2), (4, 5)]


def test_typed_plus(spark):
    df = spark.createDataFrame([(9, "a", [1, 2], [3, 4, 5])], "n bigint, s string, l1 array<int>, l2 array<int>")
    r = df.select(typed_plus(df, "n", "n"), typed_plus(df, "s", "s"), typed_plus(df, "l1", "l2")).first()
    assert tuple(r) == (18, "aa", [1, 2, 3, 4, 5])
    with pytest.raises(TypeError):
        typed_plus(df, "n", "s")


def test_lookup_ignores_case(spark):
    # A made-up animal-sound dictionary for the test.
    m = spark.createDataFrame([("gato", "miau"), ("perro", "guau")], "key string, label string")
    df = spark.createDataFrame([("GATO",), ("perro",), ("pez",)], "name string")
    got = [r["label"] for r in lookup_ignore_case(df, "name", m, "key", "label").orderBy("name").collect()]
    assert got == ["miau", "guau", None]


def test_uniform_draws(spark):
    df = spark.range(1_000_000).withColumn("u", uniform01(11, F.col("id")))
    row = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert row[0] >= 0.0 and row[1] < 1.0 and abs(row[2] - 0.5) < 0.005
    a = df.where("id < 1000").select("id", "u")
    b = df.repartition(7).where("id < 1000").select("id", "u")
    assert a.exceptAll(b).count() == 0


def test_data_plan_shares(spark):
    from tessel.plans.students import PLAN_OPTIONS
    opts = F.array(*[F.lit(o) for o in PLAN_OPTIONS])
    df = spark.range(200_000).select(F.element_at(opts, F.floor(uniform01(5, F.col("id"), stream="plan") * 5)
                                                  .cast("int") + 1).alias("plan"))
    shares = {r["plan"]: r["count"] / 200_000 for r in df.groupBy("plan").count().collect()}
    assert set(shares) == set(PLAN_OPTIONS) and all(abs(s - 0.2) < 0.01 for s in shares.values())


def test_raise_modes_fail(spark, sf001):
    from tessel.plans import students
    with pytest.raises(Exception):
        coffee.coffee_order_validation(spark, sf001, mode="raise").collect()
    with pytest.raises(Exception):
        students.study_hours_validation(spark, sf001, mode="raise").collect()
    assert coffee.coffee_order_validation(spark, sf001, mode="drop").where(~F.col("accepted")).count() == 0


def test_cut_lineage_keeps_rows(spark):
    from tessel.session import cut_lineage, shared_dir
    df = spark.range(1000).withColumn("sq", F.col("id") * F.col("id"))
    for _ in range(5):
        df = df.withColumn("sq", F.col("sq") + 1)
    cut = cut_lineage(df)
    assert cut.agg(F.sum("sq")).first()[0] == df.agg(F.sum("sq")).first()[0]
    assert "LogicalRDD" in cut._jdf.queryExecution().logical().toString()
    assert shared_dir(spark)


def test_strict_and_raise_lookups(spark, sf001):
    from tessel.plans import matrices, students
    with pytest.raises(Exception, match="unknown career"):
        students.student_career_lookup(spark, sf001, mode="raise").collect()
    with pytest.raises(Exception, match="uint8"):
        matrices.matrix_astype_uint8(spark, sf001, mode="strict").collect()
    flagged = students.student_career_lookup(spark, sf001, mode="flag")
    assert flagged.count() == flagged.select("student_id").distinct().count()
