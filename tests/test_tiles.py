"""Products of matrices that span several tiles, and their exactness."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.operators import create, tiles
from tessel.operators.scan import block_segment, previous


def cells(spark, *matrices):
    rows = [(k, i, j, v) for k, m in enumerate(matrices) for i, row in enumerate(m.tolist()) for j, v in enumerate(row)]
    value = "double" if matrices[0].dtype.kind == "f" else "bigint"
    return spark.createDataFrame(rows, f"m bigint, i0 bigint, i1 bigint, v {value}")


@pytest.mark.parametrize("strip", [1, 64])
@pytest.mark.parametrize("kind", [np.int64, float])
def test_products_span_tiles(spark, monkeypatch, strip, kind):
    monkeypatch.setattr(tiles, "TILE", 8)
    monkeypatch.setattr(tiles, "STRIP", strip)
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-99, 99, shape).astype(kind) for shape in ((19, 33), (33, 9)))
    both = tiles.to_tiles(cells(spark, a, b), "m")
    assert both.agg(F.max(F.size("cells"))).first()[0] == 64
    for left, transposed, want in ((0, False, a @ b), (1, True, b.T @ b)):
        pairs = spark.createDataFrame([(7, left, 1, *want.shape)], "pair_id bigint, left_id bigint, right_id bigint, out_rows bigint, out_cols bigint")
        got = np.zeros(want.shape, kind)
        rows = tiles.multiply(pairs, both, "m", transposed).collect()
        for r in rows:
            got[r.i0, r.i1] = r.v
        assert len(rows) == want.size and np.array_equal(got, want)


def test_integer_products_are_exact():
    big = np.array([[2**40 + 1, 3]])
    assert tiles.exact_product(big, np.array([[2**20 + 1], [1]])).tolist() == [[(2**40 + 1) * (2**20 + 1) + 3]]
    assert tiles.exact_product(big, np.array([[2**40], [1]])).tolist() == [[(2**40 + 1) * 2**40 + 3]]


def test_ranges_are_cut_into_pieces(spark):
    rows = spark.createDataFrame([(1, 0, 1000), (2, 5, 5), (3, -1, 0), (4, None, 3), (5, 9, 2)], "k1 int, lo int, hi int")
    made = create.ranges(rows, "k1", F.col("lo"), F.col("hi"), 0.3, chunk=100).withColumn("task", F.spark_partition_id())
    got = made.orderBy("k1", "k").collect()
    assert [(r.k1, r.k) for r in got] == [(1, k) for k in range(3334)] + [(3, k) for k in range(4)]
    assert all(abs(r.x - ((0 if r.k1 == 1 else -1) + r.k * 0.3)) < 1e-9 for r in got)
    assert len({r.task for r in got if r.k1 == 1}) > 1


def test_previous_value_crosses_segments(spark):
    rows = spark.createDataFrame([(k, 3 * i, i * i) for k in (1, 2) for i in range(50)], "k int, at bigint, v int")
    got = previous(rows, "k", ["at"], {"before": F.col("v")}, block_segment("at", 10)).collect()
    assert len(got) == 100
    assert all(r.position == r.at // 3 and r.before == (None if r.at == 0 else (r.position - 1) ** 2) for r in got)
