"""Hot keys are spread over tasks, and odd numbers keep their meaning."""

import math

import pytest
from pyspark.sql import functions as F

from tessel.operators import scan
from tessel.operators.arrays import reduce_all, reduce_axis
from tessel.operators.scan import ASEG, running_sum, with_adaptive_segment
from tessel.plans.embeddings import embedding_threshold_by_label
from tessel.session import read_if_written


def test_segments_of_a_hot_key_run_in_several_tasks(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(n, None) for n in names]
    try:
        for name, value in zip(names, ["-1", "-1", "false"], strict=True):
            spark.conf.set(name, value)
        rows = spark.range(2000).select(F.lit(777).alias("k"), F.col("id").alias("at"), F.lit(1).alias("v"))
        cut = with_adaptive_segment(rows, "k", F.col("at"), 100)
        out = running_sum(cut, "k", ["at"], F.col("v"), "total", F.col(ASEG)).withColumn("task", F.spark_partition_id())
        assert out.where("total <> at + 1").count() == 0
        assert out.select("task").distinct().count() > 3
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_segments_of_a_burst_are_bounded(spark):
    """Nearly all positions of a key lie close together; others are far apart."""
    burst = spark.range(19_800).select(F.lit(1).alias("k"), (F.col("id") / 1000).alias("at"))
    rest = spark.range(200).select(F.lit(1).alias("k"), (F.col("id") * 1e6).alias("at"))
    small = spark.range(900).select((F.col("id") % 3 + 2).cast("int").alias("k"), F.col("id").cast("double").alias("at"))
    rows = burst.union(rest).union(small)
    for keys in (["k"], []):
        sizes = with_adaptive_segment(rows, keys, F.col("at"), 1000).groupBy(*keys, ASEG).agg(F.count("*").alias("n"), F.min("at"), F.max("at")).collect()
        assert sum(r.n for r in sizes) == 20_900 and max(r.n for r in sizes) <= 2000
        hot = sorted((r for r in sizes if not keys or r.k == 1), key=lambda r: r[ASEG])
        assert len(hot) >= 15 and all(a["max(at)"] < b["min(at)"] for a, b in zip(hot, hot[1:]))
        assert not keys or len(sizes) == len(hot) + 3


def test_whole_tables_are_numbered_in_levels(spark, monkeypatch):
    monkeypatch.setattr(scan, "QUANTILES", 8)
    rows = spark.range(3000).select((F.col("id") * F.col("id") * 977).alias("at"), F.when(F.col("id") % 50 == 0, F.col("id")).alias("mark"))
    out = scan.segmented_scan(rows, [], ["at"], scan.block_segment("at", 1000), sums={"total": F.lit(2)}, lasts={"last": F.col("mark")}, numbers=["n"])
    got = out.orderBy("at").collect()
    assert [(r.n, r.total, r["last"]) for r in got] == [(i, 2 * i + 2, i - i % 50) for i in range(3000)]


def test_nan_wins_in_reductions(spark):
    cells = spark.createDataFrame([(1, 0, 0, 1.0), (1, 0, 1, math.nan), (1, 0, 2, 3.0), (2, 0, 0, 5.0)], "m int, i0 int, i1 int, v double")
    got = {r.m: r for r in reduce_all(cells, "m").collect()}
    assert math.isnan(got[1].min_v) and math.isnan(got[1].max_v) and got[2].min_v == 5.0
    assert math.isnan(reduce_axis(cells.where("m = 1"), "m", 2, 1).first().min_v)


def test_nan_is_not_above_a_threshold(spark, scratch):
    row = [math.nan] + [0.5] * 63
    spark.createDataFrame([(1, row, 3)], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    assert {r.j for r in embedding_threshold_by_label(spark, scratch).collect()} == set(range(1, 64))


def test_only_a_missing_table_reads_as_none(spark, scratch):
    assert read_if_written(spark, f"{scratch}/nothing") is None
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, f"{scratch}/broken.parquet")
