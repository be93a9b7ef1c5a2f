"""The driver-shape handle on worked examples: results, and shape errors
raised before any job runs."""

import math

import pytest

from tessel.tensor import Tensor, broadcast_shape


@pytest.fixture(scope="module")
def t(spark):
    return lambda x: Tensor.from_nested(spark, x)


def test_arithmetic_and_compare(t):
    a, b = t([20, 30, 40, 50]), t([0, 1, 2, 3])
    assert (a - b).to_nested() == [20, 29, 38, 47] and (a + b).to_nested() == [20, 31, 42, 53]
    assert (b ** 2).to_nested() == [0, 1, 4, 9] and (10 * b).to_nested() == [0, 10, 20, 30]
    assert (a < 35).to_nested() == [True, True, False, False]
    gt, eq = a > 20, a == 20
    assert (gt & eq).to_nested() == [False] * 4 and (gt | eq).to_nested() == [True] * 4
    assert (~gt).to_nested() == [True, False, False, False]
    assert (a.sum(), a.min(), a.max()) == (140, 20, 50)


def test_products(t):
    A, B = t([[1, 1], [0, 1]]), t([[2, 0], [3, 4]])
    assert (A * B).to_nested() == [[2, 0], [0, 4]]
    assert (A @ B).to_nested() == [[5, 4], [3, 4]]
    with pytest.raises(ValueError):
        A @ t([[1, 2, 3]])


def test_broadcasting(t):
    unit = t([[1.0, 1.0, 1.0]] * 4)
    assert (unit * t([10.0])).to_nested() == [[10.0] * 3] * 4
    assert (unit * t([10.0, 20.0, 30.0])).to_nested() == [[10.0, 20.0, 30.0]] * 4
    assert (unit + t([[1.0]] * 4)).to_nested() == [[2.0] * 3] * 4
    with pytest.raises(ValueError):
        unit + t([[1.0, 1.0, 1.0, 1.0]])
    assert broadcast_shape((4, 3), (3,)) == (4, 3)


def test_indexing_and_masks(t):
    s = t([[10, 2, -3], [1, 2, 6], [7, -9, 9]])
    assert s[s > 3].to_nested() == [10, 6, 7, 9]
    assert s.max() == 10 and s.max(axis=0).to_nested() == [10, 2, 9] and s.max(axis=1).to_nested() == [10, 6, 9]
    assert s[0].to_nested() == [10, 2, -3] and s[-1, 1:].to_nested() == [-9, 9]
    assert s[[2, 0, 2]].to_nested()[1] == [10, 2, -3]
    with pytest.raises(IndexError):
        s[5]


def test_shape_ops(t):
    six = t([[1, 2, 3], [4, 5, 6]])
    assert six.reshape((3, 2)).to_nested() == [[1, 2], [3, 4], [5, 6]]
    with pytest.raises(ValueError):
        six.reshape((7,))
    assert six.T.to_nested() == [[1, 4], [2, 5], [3, 6]]
    assert six.ravel().to_nested() == [1, 2, 3, 4, 5, 6]
    assert six.set((0, 0), 999).to_nested()[0][0] == 999 and six.to_nested()[0][0] == 1
    assert (six.ndim, six.shape, six.size, six.dtype) == (2, (2, 3), 6, "bigint")


def test_ragged_and_empty(t):
    with pytest.raises(ValueError):
        t([[1, 2, 3], [4, 5, 6], [7]])
    x = t([0.0, 1.0])
    assert math.isclose((x * 0.5).sum(), 0.5)


def test_arrays_are_compared_with_arrays(t):
    a, b = t([[1, 5, 3], [4, 2, 3]]), t([[1, 2, 4], [4, 4, 4]])
    assert (a < b).to_nested() == [[False, False, True], [False, True, True]]
    assert (a == b).to_nested() == [[True, False, False], [True, False, False]]
    assert (a >= t([3, 3, 3])).to_nested() == [[False, True, True], [True, False, True]]
    nan = t([1.0, math.nan])
    assert (nan == nan).to_nested() == [True, False] and (nan != nan).to_nested() == [False, True]


def test_equal_shapes_of_rank_three(t):
    a, b = t([[[1, 2], [3, 4]], [[5, 6], [7, 8]]]), t([[[1, 1], [1, 1]], [[2, 2], [2, 2]]])
    assert (a - b).to_nested() == [[[0, 1], [2, 3]], [[3, 4], [5, 6]]]
    assert (a > b).to_nested() == [[[False, True], [True, True]], [[True, True], [True, True]]]
    with pytest.raises(ValueError):
        a + t([[[1, 2]]])
