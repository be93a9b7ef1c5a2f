"""Array operators on small worked examples, with hand-derived results."""

import math

import pytest
from pyspark.sql import functions as F

from tessel.functions.numeric import guarded_log, guarded_sqrt, int_power, round_half_even
from tessel.operators import arrays, linalg
from tessel.operators.cells import (
    dedupe_cells,
    from_nested,
    rectangular_report,
    shape_report,
    valid_cells,
)


def tensor(spark, nested, rank, key=1, vtype="bigint"):
    """A keyed cell table holding one array built from nested lists."""
    t = vtype
    for _ in range(rank):
        t = f"array<{t}>"
    df = spark.createDataFrame([(key, nested)], f"k bigint, a {t}")
    return valid_cells(from_nested(df, "k", "a", rank), "k", [f"i{a}" for a in range(rank)])


def dense(df, rank, col="v"):
    """Collect a cell table back to nested Python lists."""
    rows = df.select(*[f"i{a}" for a in range(rank)], col).collect()
    if rank == 1:
        out = {}
        for r in rows:
            out[r[0]] = r[1]
        return [out[i] for i in range(len(out))]
    n0 = max(r[0] for r in rows) + 1
    n1 = max(r[1] for r in rows) + 1
    grid = [[None] * n1 for _ in range(n0)]
    for r in rows:
        grid[r[0]][r[1]] = r[2]
    return grid


GRID = [[1, 4, 5, 7], [1, 1, 0, 0], [7, 7, 2, 5]]
SIGNED = [[10, 2, -3], [1, 2, 6], [7, -9, 9]]


def test_add_scalar(spark):
    g = tensor(spark, GRID, 2)
    assert dense(g.withColumn("v", F.col("v") + 1), 2) == [[2, 5, 6, 8], [2, 2, 1, 1], [8, 8, 3, 6]]


def test_ragged_rejected(spark):
    df = spark.createDataFrame([(1, [[1, 2, 3], [4, 5, 6], [7]])], "k bigint, a array<array<bigint>>")
    rep = rectangular_report(df, "k", "a", 2).first()
    assert not rep["rectangular"] and (rep["min_len1"], rep["max_len1"]) == (1, 3)
    assert valid_cells(from_nested(df, "k", "a", 2), "k").count() == 0


def test_describe_ring(spark):
    ring = tensor(spark, [[0, 0], [1, 2], [2, 0], [0, 0]], 2)
    rep = shape_report(dedupe_cells(ring.drop("n0", "n1"), "k"), "k").first()
    assert (rep["n0"], rep["n1"], rep["n_cells"], rep["valid"]) == (4, 2, 8, True)


def test_elementwise_and_products(spark):
    a = tensor(spark, [20, 30, 40, 50], 1)
    b = tensor(spark, [0, 1, 2, 3], 1, key=2)
    j = a.alias("a").join(b.alias("b"), "i0")
    assert dense(j.select("i0", (F.col("a.v") - F.col("b.v")).alias("v")), 1) == [20, 29, 38, 47]
    assert dense(b.select("i0", int_power(F.col("v"), 2).alias("v")), 1) == [0, 1, 4, 9]
    assert dense(b.select("i0", (10 * F.col("v")).alias("v")), 1) == [0, 10, 20, 30]
    gt = a.select("i0", (F.col("v") > 20).alias("gt"), (F.col("v") == 20).alias("eq"))
    assert dense(gt.select("i0", (F.col("gt") & F.col("eq")).alias("v")), 1) == [False] * 4
    assert dense(gt.select("i0", (F.col("gt") | F.col("eq")).alias("v")), 1) == [True] * 4
    assert dense(gt.select("i0", (~F.col("gt")).alias("v")), 1) == [True, False, False, False]


def _pairs(spark, left, right, op):
    cells = tensor(spark, left, 2, key=1).unionByName(tensor(spark, right, 2, key=2))
    pairs = spark.createDataFrame([(7, 1, 2, op)], "pair_id bigint, left_id bigint, right_id bigint, op string")
    rep = shape_report(dedupe_cells(cells.drop("n0", "n1").withColumnRenamed("k", "matrix_id"), "matrix_id"),
                       "matrix_id")
    return linalg.pair_status(pairs, rep), cells.withColumnRenamed("k", "matrix_id")


def test_matmul_differs_from_mul(spark):
    A, B = [[1, 1], [0, 1]], [[2, 0], [3, 4]]
    st, cells = _pairs(spark, A, B, "MUL")
    assert dense(linalg.elementwise_pairs(st, cells), 2) == [[2, 0], [0, 4]]
    st, cells = _pairs(spark, A, B, "matmul")
    assert dense(linalg.matmul_pairs(st, cells), 2) == [[5, 4], [3, 4]]


def test_broadcast_stretching(spark):
    unit = [[1, 1, 1]] * 4
    st, cells = _pairs(spark, unit, [[10, 20, 30]], "mul")
    assert dense(linalg.elementwise_pairs(st, cells), 2) == [[10, 20, 30]] * 4
    st, cells = _pairs(spark, unit, [[1], [1], [1], [1]], "add")
    assert dense(linalg.elementwise_pairs(st, cells), 2) == [[2, 2, 2]] * 4
    st, _ = _pairs(spark, unit, [[1, 1, 1, 1]], "add")
    assert st.first()["status"] == "shape_mismatch"


def test_reductions(spark):
    s = tensor(spark, SIGNED, 2)
    r = arrays.reduce_all(s, "k").first()
    assert (r["sum_v"], r["min_v"], r["max_v"]) == (25, -9, 10)
    cols = {x["i1"]: x["max_v"] for x in arrays.reduce_axis(s, "k", 2, 0).collect()}
    rows = {x["i0"]: x["max_v"] for x in arrays.reduce_axis(s, "k", 2, 1).collect()}
    assert [cols[i] for i in range(3)] == [10, 2, 9] and [rows[i] for i in range(3)] == [10, 6, 9]


def test_mask_select_row_major(spark):
    s = tensor(spark, SIGNED, 2)
    out = arrays.mask_select(s, "k", 2, F.col("v") > 3, block=2).orderBy("k").collect()
    assert [r["v"] for r in out] == [10, 6, 7, 9] and [r["k"] for r in out] == [0, 1, 2, 3]


def test_unary_edges(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,)], "x double")
    r = df.select(F.exp("x").alias("e"), guarded_sqrt(F.col("x")).alias("s"), F.sin("x").alias("sin"),
                  F.cos("x").alias("cos"), guarded_log(F.col("x")).alias("l")).collect()
    assert (r[0]["e"], r[0]["s"], r[0]["sin"], r[0]["cos"], r[0]["l"]) == (1.0, 0.0, 0.0, 1.0, -math.inf)
    assert math.isnan(r[1]["s"]) and math.isnan(r[1]["l"])


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (0.5,), (1.5,), (-0.125,)], "x double")
    got = df.select(round_half_even(F.col("x"), 2).alias("r2"), round_half_even(F.col("x"), 0).alias("r0")).collect()
    assert [g["r2"] for g in got] == [0.12, 0.38, 0.5, 1.5, -0.12]
    assert [g["r0"] for g in got] == [0.0, 0.0, 0.0, 2.0, -0.0]


def test_set_cell_leaves_input(spark):
    t = tensor(spark, [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]], 2)
    out = arrays.set_cell(t, (0, 0), 999)
    assert dense(out, 2)[0] == [999, 1, 2, 3] and dense(t, 2)[0][0] == 0


def test_reshape_transpose_ravel(spark):
    six = tensor(spark, [[1, 2, 3], [4, 5, 6]], 2)
    assert dense(arrays.reshape(six, 2, (3, 2)), 2) == [[1, 2], [3, 4], [5, 6]]
    assert dense(arrays.transpose(six), 2) == [[1, 4], [2, 5], [3, 6]]
    assert dense(arrays.ravel(six), 1) == [1, 2, 3, 4, 5, 6]
    back = arrays.reshape(arrays.reshape(six, 2, ("n1", "n0")), 2, ("n1", "n0"))
    assert dense(back, 2) == [[1, 2, 3], [4, 5, 6]]
    with pytest.raises(ValueError):
        arrays.reshape(six, 2, ("n0", "n0"))
    with pytest.raises(Exception, match="size differs"):
        arrays.reshape(six, 2, (7, 1)).collect()


def test_resize(spark):
    three = tensor(spark, [[1, 2, 3]], 2)
    assert dense(arrays.resize_cyclic(three, 2, (1, 2)), 2) == [[1, 2]]
    assert dense(arrays.resize_cyclic(three, 2, (5, 4)), 2) == [
        [1, 2, 3, 1], [2, 3, 1, 2], [3, 1, 2, 3], [1, 2, 3, 1], [2, 3, 1, 2]]
    assert dense(arrays.resize_pad(three, 2, (4, 4)), 2) == [[1, 2, 3, 0]] + [[0] * 4] * 3


def test_concatenate(spark):
    cells = tensor(spark, [[1, 2], [3, 4]], 2, key=1).unionByName(tensor(spark, [[5, 6], [7, 8]], 2, key=2))
    cells = cells.withColumnRenamed("k", "matrix_id")
    rep = shape_report(dedupe_cells(cells.drop("n0", "n1"), "matrix_id"), "matrix_id")
    pairs = spark.createDataFrame([(1, 1, 2, "add")], "pair_id bigint, left_id bigint, right_id bigint, op string")
    out = linalg.concatenate_pairs(pairs, rep, cells)
    assert dense(out.where("axis = 0"), 2) == [[1, 2], [3, 4], [5, 6], [7, 8]]
    assert dense(out.where("axis = 1"), 2) == [[1, 2, 5, 6], [3, 4, 7, 8]]


def test_indexing(spark):
    frames = tensor(spark, [[[float(f), float(v)] for v in range(4)] for f in range(5)], 3, vtype="double")
    assert arrays.index_axis(frames, 3, 0, 0).count() == 8
    sl = arrays.slice_axis(frames, 3, 0, None, 2)
    assert sl.count() == 16 and sl.agg(F.max("i0")).first()[0] == 1
    tk = arrays.take(frames, 3, 0, [0, 2])
    assert tk.where("i0 = 1").agg(F.min("v")).first()[0] == 0.0
    assert tk.where("i0 = 1 and i2 = 0").agg(F.max("v")).first()[0] == 2.0
    # [:, 0:1, 1] keeps the vertex axis at length 1 and drops the last axis.
    sub = arrays.index_axis(arrays.slice_axis(frames, 3, 1, 0, 1), 3, 2, 1)
    assert sub.select("n0", "n1").distinct().collect()[0] == (5, 1)
    empty = arrays.slice_axis(frames, 3, 1, 9, 12)
    assert empty.count() == 0


def test_to_nested_round_trip(spark):
    t = tensor(spark, GRID, 2)
    assert arrays.to_nested(t, "k").first()["rows"] == GRID


def test_creation(spark):
    from tessel.operators import create
    x = create.arange(spark, 0.0, 10.0, 0.5)
    assert x.count() == 20 and dense(x, 1)[:3] == [0.0, 0.5, 1.0]
    z = create.zeros(spark, (3, 4))
    assert z.count() == 12 and z.agg(F.sum("v")).first()[0] == 0.0
    assert create.ones(spark, (2, 3, 4)).agg(F.sum("v")).first()[0] == 24.0
    u = create.uniform(spark, -1.0, 1.0, (100, 100), seed=3)
    r = u.agg(F.min("v"), F.max("v")).first()
    assert -1.0 <= r[0] and r[1] < 1.0
    assert create.rand(spark, (50,), 1).exceptAll(create.rand(spark, (50,), 1).repartition(3)).count() == 0


def test_subscript_equals_chained_indexing(spark):
    frames = tensor(spark, [[[float(f * 10 + v), float(-v)] for v in range(4)] for f in range(5)], 3, vtype="double")
    a = arrays.subscript(frames, 3, [0, slice(0, 2)])
    b = arrays.slice_axis(arrays.index_axis(frames, 3, 0, 0), 2, 0, 0, 2)
    assert dense(a, 2) == dense(b, 2) == [[0.0, 0.0], [1.0, -1.0]]
    c = arrays.subscript(frames, 3, [slice(None), slice(0, 1), 1])
    assert c.select("n0", "n1").distinct().collect() == [(5, 1)]


def test_set_slice_closes_ring(spark):
    ring = tensor(spark, [[0, 0], [1, 2], [2, 0], [3, 3]], 2)
    first = arrays.index_axis(ring, 2, 0, 0)
    closed = arrays.set_slice(ring, 2, 0, -1, first)
    assert dense(closed, 2) == [[0, 0], [1, 2], [2, 0], [0, 0]]


def test_stack_promotes_and_checks(spark):
    q = tensor(spark, [[1, 2], [3, 4]], 2)
    e = tensor(spark, [[0.5, 1.5], [2.5, 3.5]], 2, vtype="double")
    s = arrays.stack([q, e], 2)
    assert s.schema["v"].dataType.simpleString() == "double"
    assert s.count() == 8 and s.where("i0 = 1 and i1 = 1 and i2 = 0").first()["v"] == 2.5
    bad = arrays.stack([q, tensor(spark, [[1, 2, 3]], 2)], 2)
    with pytest.raises(Exception, match="different shapes"):
        bad.collect()


def test_function_table(spark):
    from tessel.operators import create
    x = create.arange(spark, 0.0, 10.0, 0.5)
    t = arrays.function_table(x, 1, {"exp": F.exp("v"), "sqrt": guarded_sqrt(F.col("v")), "sin": F.sin("v"),
                                     "cos": F.cos("v"), "log": guarded_log(F.col("v"))})
    at0 = {r["name"]: r["y"] for r in t.where("i0 = 0").collect()}
    assert at0 == {"exp": 1.0, "sqrt": 0.0, "sin": 0.0, "cos": 1.0, "log": -math.inf}
    assert t.count() == 100


def test_nan_semantics(spark):
    from tessel.functions.numeric import compare, nan_max, nan_min
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "x double")
    assert [r[0] for r in df.select(compare(F.col("x"), ">", 0.1)).collect()] == [True, False, True]
    r = df.agg(nan_min(F.col("x")), nan_max(F.col("x"))).first()
    assert math.isnan(r[0]) and math.isnan(r[1])


def test_gram_methods_agree(spark, sf001):
    from tessel.plans import embeddings
    a = {(r["a"], r["b"]): r["v"] for r in embeddings.embedding_gram(spark, sf001, "blas").collect()}
    b = {(r["a"], r["b"]): r["v"] for r in embeddings.embedding_gram(spark, sf001, "explode").collect()}
    assert set(a) == set(b) and len(a) == 4096
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-9) for k in a)


def test_stretch_driven_by_larger_operand(spark):
    st, cells = _pairs(spark, [[10]], [[1, 2], [3, 4]], "sub")
    assert dense(linalg.elementwise_pairs(st, cells), 2) == [[9, 8], [7, 6]]
    st, cells = _pairs(spark, [[1], [2]], [[10, 20, 30]], "sub")
    assert dense(linalg.elementwise_pairs(st, cells), 2) == [[-9, -19, -29], [-8, -18, -28]]
