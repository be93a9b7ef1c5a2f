"""Declared schemas read every table of every scale, and match the files."""

import os

import pyarrow.parquet as pq
import pytest

from tessel.sources import SCHEMAS, read_table, table_path

SCALES = ["sf0.001", "sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_declared_schema_matches_files(spark, name):
    for scale in SCALES:
        base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        df = read_table(spark, base, name)
        stored = pq.read_schema(table_path(base, name))
        assert df.columns == stored.names
        assert df.count() == pq.ParquetFile(table_path(base, name)).metadata.num_rows
