"""Linking similar records into groups, and joins that hot keys cannot stall."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.session import job_dir

#: Copies of a looked-up table, and so the tasks that share a hot key's rows.
SALTS = 8


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new shared folder and read it from there: later steps
    do not compute it again, also not when executors are lost."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a ``table`` whose keys are unique.

    The table is repeated under ``SALTS`` salts and every row looks in one of
    them, so a key that a large share of the rows has is spread over tasks.
    For narrow tables; join wide ones as they are, once written, and Spark
    splits the hot keys.
    """
    salted = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    others = [c for c in rows.columns if c not in keys] or keys
    salt = F.pmod(F.xxhash64(*others), F.lit(SALTS)).cast("int")
    return rows.withColumn("_salt", salt).join(salted, [*keys, "_salt"], how).drop("_salt")


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id, as (``id``, ``component``).

    ``links`` has integer columns ``a`` and ``b``; null ends and loops do not
    count. Stars are contracted in alternation: larger neighbours are handed to
    the smallest one, then smaller ones. The number of links never grows, and
    rounds grow with the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = lookup(both.where("v > u"), least, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = lookup(large, least, ["u"]).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        # Equal counts and checksums of two rounds mean that nothing moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()


def centred(cells: DataFrame, fits: str, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links between similar records and the centres of their cells.

    ``cells``, ``fits`` and ``verify`` are as in ``connect``. Every record is
    compared with one other: of the centres of its cells, that which shares
    most cells.
    """
    about = ["rank", "id", *(c for c in cells.columns if c not in ("cell", "rank", "id"))]
    hubs = cells.groupBy("cell").agg(F.min(F.struct(*about)).alias("hub"), F.count("*").alias("size")).where("size > 1").drop("size")
    near = (
        cells.join(stored(hubs, "hubs"), "cell")
        .select(*(F.col(c).alias(f"a_{c}") for c in about), *(F.col(f"hub.{c}").alias(f"b_{c}") for c in about))
        .where(f"a_id <> b_id and {fits}").groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b")).count()
        .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )
    return stored(verify(near), "links")


def unconnected(cells: DataFrame, links: DataFrame) -> DataFrame:
    """``cells`` whose records ``links`` leave in several groups, with the ``group``."""
    groups = components(links).withColumnRenamed("component", "group")
    placed = cells.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    split = placed.groupBy("cell").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("cell")
    return stored(lookup(placed, split, ["cell"]), "cells")


def connect(cells: DataFrame, fits: str, verify: Callable[[DataFrame], DataFrame], shared: str = "1") -> DataFrame:
    """Links that connect all similar records which share a cell.

    ``cells`` has one row per record ``id`` and ``cell`` it lies in. Of a cell
    the record with the smallest ``rank`` is its centre; the best choice is the
    one most others derive from. Further columns describe the record. ``fits`` is a cheap SQL condition on them, as
    ``a_x`` and ``b_x``, that similar pairs meet, and ``shared`` the number of
    cells they have in common at least. ``verify`` returns the similar ones of
    pairs (``a``, ``b``).

    First every record is compared with one centre. Then only pairs that this
    has not connected are compared, all of them. So no link that joins groups
    is lost, but a large group of near copies does not become all its pairs.
    """
    first = centred(cells, fits, verify)
    placed = unconnected(cells, first)
    # All cells that two groups share are among these. A pair is taken in one of them.
    placed = placed.join(placed.groupBy("id").agg(F.collect_set("cell").alias("cells")), "id")
    kept = [c for c in placed.columns if c != "cell"]
    common = "array_intersect(a_cells, b_cells)"
    once = f"size({common}) >= {shared} and array_min({common}) = a_cell"
    side = lambda x: placed.select("cell", F.col("cell").alias(f"{x}_cell"), *(F.col(c).alias(f"{x}_{c}") for c in kept))
    rest = side("a").join(side("b").drop("b_cell"), "cell").where(f"a_id < b_id and a_group <> b_group and {fits} and {once}")
    return first.unionByName(verify(rest.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))))
