"""Write steps: idempotent ingest, quarantine tables, nothing overwritten."""

import os

import pytest
from pyspark.sql import functions as F
from tessel.plans import coffee, matrices, polygons, rasters


def test_ingest_rerun_leaves_table_unchanged(spark, sf001, scratch):
    path = os.path.join(scratch, "events")
    events = coffee.clean_events(spark, sf001)
    first_half = events.where(F.col("event_id") % 2 == 0)
    assert coffee.write_events(first_half, path) == first_half.count()
    assert coffee.write_events(events, path) == events.count() - first_half.count()
    before = sorted(os.listdir(path))
    assert coffee.write_events(events, path) == 0
    assert sorted(os.listdir(path)) == before
    table = spark.read.parquet(path)
    assert table.count() == events.count() == table.select("event_id").distinct().count()
    assert table.where(coffee.utc_date(F.col("event_time")) != F.col("event_date")).count() == 0


def test_quarantines(spark, odd, scratch):
    m = matrices.matrix_validate(spark, odd, os.path.join(scratch, "m"))
    n_bad = m.where(~F.col("valid")).count()
    assert spark.read.parquet(os.path.join(scratch, "m", "quarantine")).count() == n_bad
    clean = spark.read.parquet(os.path.join(scratch, "m", "cells"))
    assert clean.count() == clean.select("matrix_id", "i0", "i1").distinct().count()
    polygons.polygon_ingest(spark, odd, os.path.join(scratch, "p"))
    q = spark.read.parquet(os.path.join(scratch, "p", "quarantine"))
    assert q.where(F.col("reason") == "ok").count() == 0 and q.count() > 0
    rasters.raster_ingest(spark, odd, os.path.join(scratch, "r"))
    assert spark.read.parquet(os.path.join(scratch, "r", "quarantine")).where("valid").count() == 0


def test_writers_never_replace(spark, sf001, scratch):
    out = os.path.join(scratch, "nested")
    matrices.matrix_to_nested(spark, sf001, out)
    with pytest.raises(Exception):
        matrices.matrix_to_nested(spark, sf001, out)
