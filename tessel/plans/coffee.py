"""Jobs over coffee-machine order events (``coffee_orders``).

Each machine holds a drink order.  Replaying its events in event order
(``event_time``, then ``event_id``): a ``set`` whose request is exactly one of
the allowed drinks replaces the order; any other ``set`` is rejected and
leaves it; ``reset`` sets it to 'doble'; ``work`` leaves it.  Rows with equal
``event_id`` are repeated deliveries of one event.

Because only accepted sets and resets change the state, the state after any
point is the value of the latest such event up to that point.  The final state
of a machine is therefore a plain aggregate (``max_by`` over the effective
events), which is also what makes the streaming and incremental versions
exact: late events take their event-time place automatically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.operators import upsert
from tessel.operators.scan import ASEG, last_effect, with_adaptive_segment
from tessel.operators.validation import check_domain, in_domain, store_apart
from tessel.session import job_dir, read_if_written
from tessel.sources import read_table

# Drinks a machine accepts, matched exactly (case, spaces and Unicode form count).
ALLOWED_DRINKS = ("expreso", "capuchino", "cortado", "doble")
# The order a reset restores.
RESET_DRINK = "doble"
# Text printed when asked to work: with an order, and without one.
BREWING_PREFIX = "☕☕ Preparando un café "
BREWING_SUFFIX = " ☕☕"
IDLE_TEXT = "No tengo pedidos pendientes... 😴😴😴"
# Error text for a rejected request, followed by the rejected value.
REJECTED_PREFIX = 'Esta máquina no prepara lo pedido: '

# Rows per segment of the per-machine scans (hot machines get many segments).
SEGMENT_ROWS = 1_000_000


def distinct_events(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per event_id, with ``columns`` (default: all of them).

    Rows sharing an event_id are whole-row copies, so any projection that
    keeps event_id is also copy-equal: projecting first and then removing
    repeated rows reads only the needed columns at the scan, and runs as a
    hash aggregate with map-side combining (keeping one row per id with
    ``dropDuplicates`` would need a sort-based aggregate for text columns).
    """
    df = read_table(spark, base, "coffee_orders")
    if columns:
        df = df.select("event_id", *[c for c in columns if c != "event_id"])
    return df.distinct()


def is_accepted(requested: Column) -> Column:
    """True exactly when the request is an allowed drink; NULL is rejected."""
    return in_domain(requested, ALLOWED_DRINKS)


def accepted_flag(action: Column, requested: Column) -> Column:
    """True for an accepted set, false for a rejected set, NULL otherwise."""
    return F.when(action == "set", is_accepted(requested))


def effect(action: Column, requested: Column) -> Column:
    """The state an event sets, or NULL when it leaves the state unchanged."""
    return F.when((action == "set") & is_accepted(requested), requested).when(
        action == "reset", F.lit(RESET_DRINK))


def status_text(state: Column) -> Column:
    return F.when(state.isNotNull(), F.concat(F.lit(BREWING_PREFIX), state, F.lit(BREWING_SUFFIX))).otherwise(
        F.lit(IDLE_TEXT))


# ------------------------------------------------------------------ ingest

def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events with their UTC calendar date."""
    return distinct_events(spark, base).withColumn("event_date", utc_date(F.col("event_time")))


def write_events(df: DataFrame, path: str) -> int:
    """Append clean events to the table at ``path``, partitioned by
    ``event_date``, skipping events the table already holds.

    The check is an anti-join on event_id against the existing table, read
    only for the dates present in ``df`` (a semi-join on the partition column,
    so the scan is pruned to those partitions).  Rerunning over the same input
    appends nothing, so the table is unchanged; nothing is ever overwritten.
    Returns the number of events appended.
    """
    spark = df.sparkSession
    existing = read_if_written(spark, path)
    if existing is not None:
        seen = existing.join(df.select("event_date").distinct(), "event_date", "left_semi").select("event_id")
        df = df.join(seen, "event_id", "left_anti")
    df = df.persist()
    try:
        n = df.count()
        if n:
            df.write.mode("append").partitionBy("event_date").parquet(path)
    finally:
        df.unpersist()
    return n


def coffee_orders_ingest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Ingest the order events into the date-partitioned table at ``path``
    (default: a new folder under the shared folder) and return the table."""
    path = path or job_dir(spark, "coffee_events")
    write_events(clean_events(spark, base), path)
    return spark.read.parquet(path).select(
        "event_id", "machine_id", "event_time", "action", "requested", "firmware", "ingested_at", "event_date")


COFFEE_ORDERS_INGEST_SQL = """
SELECT event_id, machine_id, event_time, action, requested, firmware, ingested_at,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM coffee_orders) WHERE rn = 1
"""


# -------------------------------------------------------------- validation

def coffee_order_validation(spark: SparkSession, base: str, mode: str = "flag", out: str | None = None) -> DataFrame:
    """Check every drink request (``set`` events) against the allow-list.

    ``mode`` is 'flag' (every set event), 'drop' (accepted only) or 'raise'
    (fail on the first rejected request). In ``flag`` mode the requests are
    written under ``out`` (default: a new folder under the shared folder), the
    rejected ones with their message in ``accepted=false``.
    """
    ev = distinct_events(spark, base, "machine_id", "action", "requested").where(F.col("action") == "set").select(
        "event_id", "machine_id", "requested")
    checked = check_domain(ev, "requested", ALLOWED_DRINKS, mode, "accepted", REJECTED_PREFIX)
    return store_apart(checked, "accepted", out or job_dir(spark, "coffee_order_validation")) if mode == "flag" else checked


COFFEE_ORDER_VALIDATION_SQL = """
SELECT event_id, machine_id, requested, accepted,
       CASE WHEN NOT accepted THEN 'Esta máquina no prepara lo pedido: '
            || coalesce(requested, 'None') END AS message
FROM (SELECT DISTINCT ON (event_id) event_id, machine_id, requested,
             coalesce(requested IN ('expreso', 'capuchino', 'cortado', 'doble'), false) AS accepted
      FROM coffee_orders WHERE action = 'set')
"""


# ------------------------------------------------------------------ replay

def coffee_state_history(spark: SparkSession, base: str, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """State of each machine right after each of its events.

    A two-level scan over event-time segments sized per machine (see
    :mod:`tessel.operators.scan`) replaces a per-machine window, so a machine
    sending a large share of all events is still spread over many tasks.
    """
    ev = distinct_events(spark, base, "machine_id", "event_time", "action", "requested")
    ev = with_adaptive_segment(ev, "machine_id", F.unix_micros("event_time"), segment_rows)
    out = last_effect(ev, "machine_id", ["event_time", "event_id"],
                      effect(F.col("action"), F.col("requested")), "state", F.col(ASEG))
    return out.select("event_id", "machine_id", "event_time", "action", "state",
                      accepted_flag(F.col("action"), F.col("requested")).alias("accepted"))


EFFECTS_CTE = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM coffee_orders),
fx AS (
  SELECT *, CASE WHEN action = 'set' AND requested IN ('expreso', 'capuchino', 'cortado', 'doble') THEN requested
                 WHEN action = 'reset' THEN 'doble' END AS eff,
            CASE WHEN action = 'set' THEN coalesce(requested IN ('expreso', 'capuchino', 'cortado', 'doble'), false) END AS accepted
  FROM ev
)
"""

COFFEE_STATE_HISTORY_SQL = EFFECTS_CTE + """
SELECT event_id, machine_id, event_time, action,
       last(eff IGNORE NULLS) OVER (PARTITION BY machine_id ORDER BY event_time, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state,
       accepted
FROM fx
"""


def machine_summary(events: DataFrame) -> DataFrame:
    """Per machine: final state, distinct events, rejected sets, latest event
    time and the id of its last event -- all as one aggregate over distinct
    events, so it needs no ordering of a machine's rows."""
    eff = effect(F.col("action"), F.col("requested"))
    order = F.struct("event_time", "event_id")
    return events.groupBy("machine_id").agg(
        F.max_by(eff, F.when(eff.isNotNull(), order)).alias("state"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(accepted_flag(F.col("action"), F.col("requested")) == F.lit(False), 1)).alias("n_rejected"),
        F.max("event_time").alias("last_event_time"),
        F.max_by("event_id", order).alias("last_event_id"),
    )


def coffee_machine_status(spark: SparkSession, base: str) -> DataFrame:
    s = machine_summary(distinct_events(spark, base, "machine_id", "event_time", "action", "requested"))
    return s.select("machine_id", "state", "n_events", "n_rejected", "last_event_time",
                    status_text(F.col("state")).alias("status"))


COFFEE_MACHINE_STATUS_SQL = EFFECTS_CTE + """
SELECT machine_id, arg_max(eff, (event_time, event_id)) FILTER (WHERE eff IS NOT NULL) AS state,
       count(*) AS n_events, count(*) FILTER (WHERE accepted = false) AS n_rejected,
       max(event_time) AS last_event_time,
       CASE WHEN arg_max(eff, (event_time, event_id)) FILTER (WHERE eff IS NOT NULL) IS NOT NULL
            THEN '☕☕ Preparando un café ' || arg_max(eff, (event_time, event_id)) FILTER (WHERE eff IS NOT NULL) || ' ☕☕'
            ELSE 'No tengo pedidos pendientes... 😴😴😴' END AS status
FROM fx GROUP BY machine_id
"""


# ------------------------------------------------------------------ upsert

def _summarize_for_merge(events: DataFrame) -> DataFrame:
    eff = effect(F.col("action"), F.col("requested"))
    return events.groupBy("machine_id").agg(
        F.max(F.when(eff.isNotNull(), F.struct("event_time", "event_id", eff.alias("value")))).alias("state_at"),
        F.count(F.lit(1)).alias("n_events"),
        F.max(F.struct("event_time", "event_id")).alias("last_at"),
    )


def _combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
    if old is None:
        return new
    o = old.alias("o")
    n = new.alias("n")
    return o.join(n, "machine_id", "full_outer").select(
        "machine_id",
        F.greatest(F.col("o.state_at"), F.col("n.state_at")).alias("state_at"),
        (F.coalesce(F.col("o.n_events"), F.lit(0)) + F.coalesce(F.col("n.n_events"), F.lit(0))).alias("n_events"),
        F.greatest(F.col("o.last_at"), F.col("n.last_at")).alias("last_at"),
    )


def merge_coffee_batch(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge a batch of raw order events into the machine-state table at
    ``root``; returns the new version.  Already applied events (by event_id)
    are skipped, so re-merging a batch is a no-op."""
    return upsert.merge_batch(spark, root, batch, "event_id", utc_date(F.col("ingested_at")),
                              _summarize_for_merge, _combine)


def read_coffee_state(spark: SparkSession, root: str) -> DataFrame:
    """The machine-state table: state, distinct events, latest event time and
    the id of the last event in event order."""
    st = upsert.read_state(spark, root)
    if st is None:
        return spark.createDataFrame([], "machine_id BIGINT, state STRING, n_events BIGINT, "
                                         "last_event_time TIMESTAMP, last_event_id BIGINT")
    return st.select("machine_id", F.col("state_at.value").alias("state"), "n_events",
                     F.col("last_at.event_time").alias("last_event_time"),
                     F.col("last_at.event_id").alias("last_event_id"))
