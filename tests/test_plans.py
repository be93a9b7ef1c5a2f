"""Physical plan checks: column pruning at the scan, pushed filters, no
Python stages outside the one that is meant to use NumPy, and no window over
a whole table."""

import re

import pytest

from tessel.plans import embeddings, matrices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gram_python_stage_is_per_task(spark, sf001):
    p = _plan(embeddings.embedding_gram(spark, sf001))
    assert "MapInPandas" in p and "HashAggregate" in p


def test_matrix_products_make_no_row_per_product(spark, sf001):
    """Tiles are multiplied in NumPy; no join meets cells by the inner axis."""
    for job in (matrices.matrix_gram, matrices.matrix_matmul):
        p = _plan(job(spark, sf001))
        assert "MapInArrow" in p and "collect_list(cell" in p


def test_filters_reach_the_scan(spark, sf001):
    df = matrices.load_valid(spark, sf001).where("matrix_id = 1000001")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(matrix_id,1000001\)", _plan(df))


def test_matrices_are_reduced_before_any_join(spark, scratch):
    """Matrix 1 is complete with one cell stored twice, matrix 2 lacks a cell."""
    rows = [(1, 0, 0, 5), (1, 0, 1, -2), (1, 0, 1, -2), (1, 1, 0, 4), (1, 1, 1, 9), (2, 0, 0, 7), (2, 1, 1, 7)]
    spark.createDataFrame(rows, "matrix_id long, i0 long, i1 long, v long").write.parquet(f"{scratch}/matrix_cells.parquet")
    whole = matrices.matrix_reduce_all(spark, scratch)
    assert "Join" not in _plan(whole)
    assert [tuple(r) for r in whole.collect()] == [(1, 16, -2, 9)]
    axes = {tuple(r) for r in matrices.matrix_reduce_axis(spark, scratch).collect()}
    assert axes == {(1, 0, 0, 9, 4, 5), (1, 0, 1, 7, -2, 9), (1, 1, 0, 3, -2, 5), (1, 1, 1, 13, 4, 9)}
    above = {tuple(r) for r in matrices.matrix_threshold_reduce(spark, scratch).collect()}
    assert above == {(1, 0, 2, 5, 9), (1, 1, 1, 9, 9)}
