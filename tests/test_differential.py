"""Differential tests against NumPy on generated matrices.

Many small integer matrices are packed into one keyed cell table (including
length-1 axes, repeated cells and a matrix missing a cell), every operator
runs once over the whole table, and each matrix's result is compared with
NumPy's.
"""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessel.operators import arrays, linalg
from tessel.operators.cells import dedupe_cells, shape_report, valid_cells

matrices = st.lists(
    st.tuples(st.integers(1, 5), st.integers(1, 5), st.integers(0, 2**31 - 1)), min_size=1, max_size=6)


def _build(spark, specs):
    mats, rows = {}, []
    for k, (m, n, seed) in enumerate(specs):
        a = np.random.default_rng(seed).integers(-9, 10, size=(m, n))
        mats[k] = a
        rows += [(k, i, j, int(a[i, j])) for i in range(m) for j in range(n)]
    rows += rows[:3]  # stored repeats count once
    broken = len(specs)  # an incomplete matrix gives no output
    rows += [(broken, 0, 0, 1), (broken, 1, 1, 1)]
    cells = spark.createDataFrame(rows, "matrix_id bigint, i0 bigint, i1 bigint, v bigint")
    return mats, cells


def _dense(df, key, shape_of):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], []).append(r)
    res = {}
    for k, rs in out.items():
        a = np.zeros(shape_of(k, rs), dtype=np.int64)
        for r in rs:
            a[r["i0"], r["i1"]] = r["v"]
        res[k] = a
    return res


def _fixed34(key, rows):
    return (3, 4)


def _extent(key, rows):
    return max(r["i0"] for r in rows) + 1, max(r["i1"] for r in rows) + 1


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(specs=matrices)
def test_shape_ops_match_numpy(spark, specs):
    mats, cells = _build(spark, specs)
    vc = valid_cells(cells, "matrix_id")
    shape = _extent
    got_t = _dense(arrays.transpose(vc), "matrix_id", shape)
    got_r = _dense(arrays.reshape(vc, 2, ("n1", "n0")), "matrix_id", shape)
    got_c = _dense(arrays.resize_cyclic(vc, 2, (3, 4)), "matrix_id", _fixed34)
    got_p = _dense(arrays.resize_pad(vc, 2, (3, 4)), "matrix_id", _fixed34)
    assert set(got_t) == set(mats)
    for k, a in mats.items():
        assert np.array_equal(got_t[k], a.T)
        assert np.array_equal(got_r[k], a.reshape(a.shape[1], a.shape[0]))
        assert np.array_equal(got_c[k], np.resize(a, (3, 4)))
        pad = a.copy()
        pad.resize((3, 4), refcheck=False)
        assert np.array_equal(got_p[k], pad)


@SETTINGS
@given(specs=matrices)
def test_reductions_and_masks_match_numpy(spark, specs):
    mats, cells = _build(spark, specs)
    vc = valid_cells(cells, "matrix_id")
    allr = {r["matrix_id"]: r for r in arrays.reduce_all(vc, "matrix_id").collect()}
    ax0 = {(r["matrix_id"], r["i1"]): r["max_v"] for r in arrays.reduce_axis(vc, "matrix_id", 2, 0).collect()}
    sel = {}
    for r in arrays.mask_select(vc, "matrix_id", 2, F.col("v") > 3, block=3).collect():
        sel.setdefault(r["matrix_id"], {})[r["k"]] = r["v"]
    for k, a in mats.items():
        assert (allr[k]["sum_v"], allr[k]["min_v"], allr[k]["max_v"]) == (a.sum(), a.min(), a.max())
        assert [ax0[(k, j)] for j in range(a.shape[1])] == list(a.max(axis=0))
        want = list(a[a > 3])
        got = sel.get(k, {})
        assert [got[i] for i in range(len(got))] == want


@SETTINGS
@given(specs=matrices)
def test_pair_ops_match_numpy(spark, specs):
    mats, cells = _build(spark, specs)
    keys = list(mats)
    pairs = []
    for p, (l, r) in enumerate(zip(keys, keys[1:] + keys[:1])):
        for op in ("add", "mul", "matmul"):
            pairs.append((p * 10 + len(pairs) % 3, l, r, op))
    pdf = spark.createDataFrame(pairs, "pair_id bigint, left_id bigint, right_id bigint, op string")
    vc = valid_cells(cells, "matrix_id")
    rep = shape_report(dedupe_cells(cells, "matrix_id"), "matrix_id")
    status = {r["pair_id"]: r["status"] for r in linalg.pair_status(pdf, rep).collect()}
    st_df = linalg.pair_status(pdf, rep)
    shape = _extent
    ew = _dense(linalg.elementwise_pairs(st_df, vc), "pair_id", shape)
    mm = _dense(linalg.matmul_pairs(st_df, vc), "pair_id", shape)
    for pid, l, r, op in pairs:
        a, b = mats[l], mats[r]
        if op == "matmul":
            ok = a.shape[1] == b.shape[0]
            assert (status[pid] == "ok") == ok
            if ok:
                assert np.array_equal(mm[pid], a @ b)
        else:
            try:
                want = a + b if op == "add" else a * b
            except ValueError:
                assert status[pid] == "shape_mismatch"
                continue
            assert status[pid] == "ok" and np.array_equal(ew[pid], want)
