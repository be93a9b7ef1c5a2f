"""Incremental upserts into a versioned table with an applied-id ledger.

A keyed summary table (for example one row per machine or per student) is
kept current by merging batches of new records.  Merging must be idempotent:
a batch merged twice, or a record delivered twice, changes nothing.  Layout
under ``root``:

* ``state/version=N/attempt=A/``   the full summary after merge N
* ``ledger/version=N/attempt=A/``  ids of the records first applied by that
  merge, with a bucket column (a date) so that the anti-join against the
  ledger reads only the buckets a batch can collide with

A merge writes its ledger part first, then its state; a merge attempt counts
as committed once its state folder exists, and ledger rows count only for
committed attempts.  An interrupted merge therefore leaves nothing that
readers see, and a retry simply writes a new attempt.  Nothing is ever
overwritten or removed; old versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.session import read_if_written


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """Committed merges: one ``(version, attempt)`` row per version."""
    st = read_if_written(spark, f"{root}/state")
    if st is None:
        return None
    return st.select("version", "attempt").distinct().groupBy("version").agg(F.min("attempt").alias("attempt"))


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """``(version, attempt)`` of the latest committed merge, or None."""
    c = committed(spark, root)
    if c is None:
        return None
    row = c.orderBy(F.col("version").desc()).first()
    return None if row is None else (int(row["version"]), row["attempt"])


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The summary after the latest committed merge, or None when empty."""
    v = latest_version(spark, root)
    if v is None:
        return None
    st = spark.read.parquet(f"{root}/state")
    return st.where((F.col("version") == v[0]) & (F.col("attempt") == v[1])).drop("version", "attempt")


def merge_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    id_col: str,
    bucket: F.Column,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> int:
    """Merge ``batch`` into the table at ``root`` and return the new version.

    ``id_col`` identifies a record (copies share it and their bucket);
    ``bucket`` is a coarse column of the record (such as its date) stored in
    the ledger for pruning; ``summarize`` turns new records into one row per
    key; ``combine`` merges the previous summary (None at first) with it.
    """
    cur = latest_version(spark, root)
    new = batch.withColumn("_bucket", bucket).dropDuplicates([id_col])
    if cur is not None:
        ledger = read_if_written(spark, f"{root}/ledger")
        if ledger is not None:
            ok = committed(spark, root)
            seen = (
                ledger.join(ok, ["version", "attempt"], "left_semi")
                .join(new.select("_bucket").distinct(), "_bucket", "left_semi")
                .select(id_col)
            )
            new = new.join(seen, id_col, "left_anti")
    nxt = 0 if cur is None else cur[0] + 1
    attempt = "a" + uuid.uuid4().hex
    new.select(id_col, "_bucket").write.parquet(f"{root}/ledger/version={nxt}/attempt={attempt}")
    previous = read_state(spark, root) if cur is not None else None
    merged = combine(previous, summarize(new.drop("_bucket")))
    merged.write.parquet(f"{root}/state/version={nxt}/attempt={attempt}")
    return nxt
