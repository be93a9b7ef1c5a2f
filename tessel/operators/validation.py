"""Validation modes shared by the record and array jobs.

A check produces a boolean column; the mode decides what happens to failing
rows:

* ``flag``  keep every row (the boolean column tells them apart)
* ``drop``  keep passing rows only
* ``raise`` fail the job at the first failing row

and :func:`write_with_quarantine` writes passing rows to one table and the
failing rows, with their reason, to a quarantine table.  All modes are lazy
transformations, so they also apply to streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("flag", "drop", "raise")


def apply_mode(df: DataFrame, ok: str | Column, mode: str, message: Column | None = None) -> DataFrame:
    """Apply a validation mode to ``df`` given the pass/fail column ``ok``.

    In ``raise`` mode the error is raised inside a filter, which Catalyst
    cannot prune away, with ``message`` (or a generic text) as the reason.
    A NULL ``ok`` counts as a failure.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    okc = F.coalesce(F.col(ok) if isinstance(ok, str) else ok, F.lit(False))
    if mode == "flag":
        return df
    if mode == "drop":
        return df.where(okc)
    msg = message if message is not None else F.lit("validation failed")
    return df.where(F.when(~okc, F.raise_error(F.coalesce(msg, F.lit("validation failed")))).otherwise(F.lit(True)))


def split(df: DataFrame, ok: str | Column) -> tuple[DataFrame, DataFrame]:
    """The passing and the failing rows of ``df``."""
    okc = F.coalesce(F.col(ok) if isinstance(ok, str) else ok, F.lit(False))
    return df.where(okc), df.where(~okc)


def write_with_quarantine(
    df: DataFrame, ok: str | Column, path: str, quarantine_path: str,
    partition_by: list[str] | None = None,
) -> None:
    """Write passing rows to ``path`` and failing rows to ``quarantine_path``.

    Both paths must be new: nothing existing is replaced.  ``df`` is read
    twice; cache or checkpoint it upstream when its lineage is expensive.
    """
    good, bad = split(df, ok)
    w = good.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    bad.write.parquet(quarantine_path)


def store_apart(df: DataFrame, outcome: str, path: str) -> DataFrame:
    """Write checked rows to the new folder ``path`` and read them back.

    Rows lie in one subfolder for each value of the column ``outcome``, so the
    rejected ones, with their reason, are a table of their own, and the check
    runs once for both."""
    df.write.partitionBy(outcome).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def in_domain(col: Column, allowed) -> Column:
    """True exactly when ``col`` equals one of ``allowed`` (case, spaces and
    Unicode form count); NULL is outside the domain."""
    return F.coalesce(col.isin(*allowed), F.lit(False))


def check_domain(df: DataFrame, col: str, allowed, mode: str = "flag", out: str = "accepted",
                 message_prefix: str = "value not allowed: ") -> DataFrame:
    """Add ``out`` (allow-list membership) and ``message`` (NULL when
    accepted, else the prefix and the value, 'None' for NULL), then apply
    ``mode``."""
    ok = in_domain(F.col(col), allowed)
    msg = F.when(~ok, F.concat(F.lit(message_prefix), F.coalesce(F.col(col).cast("string"), F.lit("None"))))
    return apply_mode(df.withColumn(out, ok).withColumn("message", msg), out, mode, F.col("message"))


def check_non_negative(df: DataFrame, col: str, mode: str = "flag", message: str = "negative value") -> DataFrame:
    """Add ``accepted`` (value at least 0; zero passes, NULL fails),
    ``reason`` ('negative', 'null' or NULL) and ``message`` (``message`` for
    negative values), then apply ``mode``."""
    c = F.col(col)
    out = df.withColumn("accepted", F.coalesce(c >= 0, F.lit(False))).withColumn(
        "reason", F.when(c.isNull(), F.lit("null")).when(c < 0, F.lit("negative"))).withColumn(
        "message", F.when(c < 0, F.lit(message)))
    return apply_mode(out, "accepted", mode, F.coalesce(F.col("message"), F.concat(F.lit(col), F.lit(" is missing"))))
