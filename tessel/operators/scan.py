"""Ordered scans per key that stay parallel when one key is huge.

A running total, a running count or a "last valid value" per entity is
usually written as a window ``partitionBy(key).orderBy(order)``.  That puts
every row of a key into one task, so a key holding a third of the data
becomes a third of the job on one core.  These helpers compute the same
results in two levels:

1. Rows are cut into *segments* ``(key, segment)`` where ``segment`` is a
   coarse function of the order column (a time bucket or a position block)
   that never splits a run of tied order values.  The in-segment scan is a
   window partitioned by ``(key, segment)``, so a hot key spreads over many
   tasks.
2. One summary row per segment (its total, or its last valid value) is scanned
   per key over the much smaller segment table, giving each segment's carry-in,
   which is joined back on ``(key, segment)`` -- a join that a hot key cannot
   skew, since the key is combined with the segment.

Segment width is the tuning knob: choose it so one segment of the hottest key
holds at most a few million rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessel.session import cut_lineage

SEG = "_seg"


def time_segment(ts: str | Column, seconds: int) -> Column:
    """Segment number of a timestamp: whole ``seconds``-wide buckets."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("bigint")


def block_segment(pos: str | Column, block: int) -> Column:
    """Segment number of an integer position: blocks of ``block`` positions."""
    c = F.col(pos) if isinstance(pos, str) else pos
    return F.floor(c / F.lit(block)).cast("bigint")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


ASEG = "_aseg"


#: Quantiles taken of a large key. Its segments are unions of neighbouring ones.
QUANTILES = 4096


def _quantiles(column: str) -> Column:
    """The values that cut a column into ``QUANTILES`` parts of equal size."""
    shares = ", ".join(f"{i / QUANTILES}D" for i in range(1, QUANTILES))
    return F.expr(f"percentile_approx({column}, array({shares}), {4 * QUANTILES})")


def _below(borders: str, position: Column) -> Column:
    """How many of the ascending ``borders`` lie at or below ``position``, by
    binary search; 0 where there are none."""
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(QUANTILES.bit_length()))))
    search = F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when((at + step <= F.size(borders)) & (F.try_element_at(borders, at + step) <= position), at + step).otherwise(at),
    )
    return F.when(F.col(borders).isNull(), F.lit(0)).otherwise(search).cast("bigint")


def with_adaptive_segment(
    df: DataFrame, keys: str | Sequence[str], position: Column, target_rows: int = 1_000_000
) -> DataFrame:
    """Add column ``_aseg``: a segment number sized to each key.

    ``position`` is a numeric column that orders rows within a key (epoch
    microseconds, a row-major offset, ...).  Keys of up to ``target_rows`` rows
    have one segment.  A larger key is cut at quantiles of its positions, so its
    segments hold about ``target_rows`` rows each, however unevenly the positions
    are spread.  Rows tied on ``position`` share a segment, and a key has at most
    ``QUANTILES`` of them.

    Only the borders of large keys are joined back.  They are at most as many as
    the input has times ``target_rows`` rows, which bounds what is broadcast.
    """
    ks = _keys(keys)
    d = df.withColumn("_pos", position.cast("double"))
    large = d.groupBy(*ks).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows)
    quantiles = _quantiles("_pos").alias("_q")
    if ks:
        counted = d.join(F.broadcast(large), ks).groupBy(*ks).agg(F.first("_n").alias("_n"), quantiles)
    else:
        counted = d.agg(F.count(F.lit(1)).alias("_n"), quantiles).where(F.col("_n") > target_rows)
    parts = F.least(F.ceil(F.col("_n") / target_rows), F.lit(QUANTILES)).cast("int")
    borders = F.transform(F.sequence(F.lit(1), parts - 1), lambda i: F.element_at("_q", F.round(i * QUANTILES / parts).cast("int")))
    counted = counted.select(*ks, borders.alias("_borders"))
    d = d.join(F.broadcast(counted), ks, "left") if ks else d.join(F.broadcast(counted), F.lit(True), "left")
    return d.withColumn(ASEG, _below("_borders", F.col("_pos"))).drop("_pos", "_borders")


def segmented_scan(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    segment: Column,
    sums: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
    numbers: Sequence[str] = (),
    peers: bool = False,
    placed: bool = False,
) -> DataFrame:
    """Several ordered scans per key in one pass.

    Adds, for every row:

    * ``sums[out]``  -- running sum of a column (NULL counts as 0)
    * ``lasts[out]`` -- latest non-NULL value of a column at or before the row
    * ``numbers``    -- 0, 1, 2 ... in order (``order`` must be unique)

    With ``peers=True`` rows tied on all ``order`` columns form one step and
    see the state after the whole step (a RANGE frame); give tied rows the
    same ``lasts`` value in that case.  All measures share one in-segment
    window, one segment summary and one carry-in join, so the rows are
    shuffled once whatever the number of measures.

    Rows are dealt out by key and segment, so the segments of a hot key run in
    different tasks; Spark would otherwise keep a partitioning by the key alone
    that an earlier join left. ``placed`` says that the caller has done this.
    """
    ks = _keys(keys)
    sums = sums or {}
    lasts = lasts or {}
    d = df.withColumn(SEG, segment)
    if ks and not placed:
        d = d.repartition(*ks, SEG)
    for out, col in sums.items():
        d = d.withColumn(f"_v_{out}", F.coalesce(col, F.lit(0)))
    for out, col in lasts.items():
        d = d.withColumn(f"_e_{out}", col)
    base = Window.partitionBy(*ks, SEG).orderBy(*order)
    frame = (
        base.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if peers
        else base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    order_key = F.struct(*[F.col(c) for c in order])
    seg_aggs = []
    local = d
    for out in sums:
        local = local.withColumn(f"_l_{out}", F.sum(f"_v_{out}").over(frame))
        seg_aggs.append(F.sum(f"_v_{out}").alias(f"_t_{out}"))
    for out in lasts:
        local = local.withColumn(f"_l_{out}", F.last(f"_e_{out}", ignorenulls=True).over(frame))
        seg_aggs.append(F.max_by(f"_e_{out}", F.when(F.col(f"_e_{out}").isNotNull(), order_key)).alias(f"_t_{out}"))
    for out in numbers:
        local = local.withColumn(f"_l_{out}", F.row_number().over(base) - 1)
        seg_aggs.append(F.count(F.lit(1)).alias(f"_t_{out}"))
    seg = d.groupBy(*ks, SEG).agg(*seg_aggs)
    totals = [*sums, *numbers]
    carry = _carry(seg, ks, totals, list(lasts)) if ks else _carry_in_levels(seg, totals, list(lasts))
    j = local.join(carry, [*ks, SEG], "inner")
    for out in list(sums) + list(numbers):
        j = j.withColumn(out, F.col(f"_l_{out}") + F.coalesce(F.col(f"_c_{out}"), F.lit(0)))
    for out in lasts:
        j = j.withColumn(out, F.coalesce(F.col(f"_l_{out}"), F.col(f"_c_{out}")))
    tmp = [c for c in j.columns if c.startswith(("_v_", "_e_", "_l_", "_c_"))]
    return j.drop(SEG, *tmp)


def _carry(seg: DataFrame, parts: Sequence[str], totals: Sequence[str], lasts: Sequence[str]) -> DataFrame:
    """What precedes each segment within its part: sums of ``totals`` and the
    latest of ``lasts``."""
    before = (Window.partitionBy(*parts) if parts else Window).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    return seg.select(
        *parts, SEG,
        *(F.sum(f"_t_{out}").over(before).alias(f"_c_{out}") for out in totals),
        *(F.last(f"_t_{out}", ignorenulls=True).over(before).alias(f"_c_{out}") for out in lasts),
    )


def _carry_in_levels(seg: DataFrame, totals: Sequence[str], lasts: Sequence[str]) -> DataFrame:
    """``_carry`` over a whole table. Segments are gathered into at most
    ``QUANTILES`` + 1 groups of about equal size, which are summed up by
    themselves first, so only that many rows are ever scanned in one task. The
    segments are computed once and kept in the shared folder."""
    seg = cut_lineage(seg)
    borders = seg.agg(_quantiles(SEG).alias("_borders"))
    grouped = seg.join(F.broadcast(borders), F.lit(True), "left").withColumn("_group", _below("_borders", F.col(SEG))).drop("_borders")
    upper = grouped.groupBy("_group").agg(
        *(F.sum(f"_t_{out}").alias(f"_t_{out}") for out in totals),
        *(F.max_by(f"_t_{out}", F.when(F.col(f"_t_{out}").isNotNull(), F.col(SEG))).alias(f"_t_{out}") for out in lasts),
    )
    above = _carry(upper.withColumnRenamed("_group", SEG), [], totals, lasts).select(
        F.col(SEG).alias("_group"), *(F.col(f"_c_{out}").alias(f"_u_{out}") for out in [*totals, *lasts]))
    within = _carry(grouped, ["_group"], totals, lasts).join(F.broadcast(above), "_group")
    added = [(F.coalesce(f"_c_{out}", F.lit(0)) + F.coalesce(f"_u_{out}", F.lit(0))).alias(f"_c_{out}") for out in totals]
    return within.select(SEG, *added, *(F.coalesce(f"_c_{out}", f"_u_{out}").alias(f"_c_{out}") for out in lasts))


def running_sum(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    segment: Column,
    peers: bool = False,
) -> DataFrame:
    """Add column ``out``: the sum of ``value`` over the key's rows up to and
    including this row in ``order`` (NULL values count as 0).  With
    ``peers=True`` rows tied on every order column form one step."""
    return segmented_scan(df, keys, order, segment, sums={out: value}, peers=peers)


def dense_number(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    out: str,
    segment: Column,
) -> DataFrame:
    """Add column ``out``: 0, 1, 2, ... in ``order`` within each key, with no
    gaps.  ``order`` must be unique within a key.  Pass ``keys=[]`` to number
    the whole table without sending it through one task."""
    return segmented_scan(df, keys, order, segment, numbers=[out]).withColumn(out, F.col(out).cast("bigint"))


def last_effect(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    effect: Column,
    out: str,
    segment: Column,
) -> DataFrame:
    """Add column ``out``: the latest non-NULL ``effect`` at or before each row.

    ``effect`` is NULL for rows that leave the state unchanged.  To let a row
    set the state *to* NULL, wrap values in a struct (a struct with a NULL
    field is itself not NULL).  ``order`` columns must be unique within a key.
    """
    return segmented_scan(df, keys, order, segment, lasts={out: effect})


def previous(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], values: dict[str, Column], segment: Column) -> DataFrame:
    """Add to every row the ``values`` of the row before it in its key, null for
    the first one, and ``position``, its number from 0.

    Rows are numbered by segments and then meet by key and number, so a key with
    millions of rows is spread over many tasks. ``order`` must be unique within
    a key.
    """
    ks = _keys(keys)
    numbered = dense_number(df, ks, order, "position", segment)
    before = numbered.select(*ks, (F.col("position") + 1).alias("position"), *(v.alias(n) for n, v in values.items()))
    return numbered.join(before, [*ks, "position"], "left")
