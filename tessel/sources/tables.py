"""Readers with declared schemas.

Every table is read with an explicit schema instead of an inferred one, so a
changed or corrupt file fails at the scan rather than producing silently
different types downstream, and so that Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # machine order events: set / reset / work
    "coffee_orders": (
        "event_id BIGINT, machine_id BIGINT, event_time TIMESTAMP, action STRING, "
        "requested STRING, firmware STRING, ingested_at TIMESTAMP"
    ),
    "study_log": (
        "log_id BIGINT, student_id BIGINT, course_id BIGINT, hours BIGINT, "
        "logged_at TIMESTAMP, source STRING"
    ),
    "students": (
        "student_id BIGINT, full_name STRING, age BIGINT, career STRING, "
        "registered_at TIMESTAMP"
    ),
    "career_faculty": "career STRING, faculty STRING",
    "course_adds": (
        "course_id BIGINT, seq BIGINT, student_id BIGINT, student_name STRING, "
        "added_at TIMESTAMP"
    ),
    "payments": (
        "payment_id BIGINT, student_id BIGINT, amount_clp DOUBLE, paid_at TIMESTAMP, "
        "method STRING"
    ),
    "temp_readings": (
        "reading_id BIGINT, sensor_id BIGINT, val DOUBLE, unit STRING, read_at TIMESTAMP"
    ),
    "value_lists": "list_id BIGINT, pos BIGINT, num BIGINT, text STRING",
    "polygon_frames": (
        "shape_id BIGINT, frame BIGINT, vertices ARRAY<ARRAY<DOUBLE>>, "
        "recorded_at TIMESTAMP"
    ),
    "raster_rows": (
        "image_id BIGINT, row_idx BIGINT, pixels ARRAY<SMALLINT>, captured_at TIMESTAMP"
    ),
    "matrix_cells": "matrix_id BIGINT, i0 BIGINT, i1 BIGINT, v BIGINT",
    "matrix_pairs": "pair_id BIGINT, left_id BIGINT, right_id BIGINT, op STRING",
    "matrix_adjustments": "matrix_id bigint, weights array<bigint>, shifts array<bigint>",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
