"""A handle for one array whose shape is known on the driver.

``Tensor`` wraps a cell table (``i0 .. i{r-1}, v``) and its shape.  Because
the shape is known before any job runs, shape errors -- broadcasting
mismatches, a reshape to another size, an inner-length mismatch in ``@`` --
raise ``ValueError`` at once.  Every operation is one of the keyed table
operators applied with a single key, so a ``Tensor`` is as distributed as the
table behind it.

    t = Tensor.from_nested(spark, [[2, 5], [1, 3]])
    (t @ Tensor.from_nested(spark, [[1, 4], [2, 0]])).to_nested()   # [[12, 8], [7, 4]]
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.numeric import compare, int_power
from tessel.operators import arrays, linalg
from tessel.operators.cells import extent_name, from_nested

KEY = "_k"


def broadcast_shape(a: Sequence[int], b: Sequence[int]) -> tuple[int, ...]:
    """Result shape of stretching ``a`` and ``b`` aligned from the right;
    ``ValueError`` when an axis differs and neither length is 1."""
    r = max(len(a), len(b))
    pa = (1,) * (r - len(a)) + tuple(a)
    pb = (1,) * (r - len(b)) + tuple(b)
    out = []
    for x, y in zip(pa, pb):
        if x != y and 1 not in (x, y):
            raise ValueError(f"operands could not be broadcast together with shapes {tuple(a)} {tuple(b)}")
        out.append(max(x, y))
    return tuple(out)


class Tensor:
    """One dense array: a cell table ``i0 .. i{r-1}, v`` and its shape."""

    def __init__(self, cells: DataFrame, shape: Sequence[int]):
        self.cells = cells.select(*[f"i{a}" for a in range(len(shape))], "v")
        self.shape = tuple(int(d) for d in shape)

    # ------------------------------------------------------------ creation
    @classmethod
    def from_nested(cls, spark: SparkSession, nested, dtype: str | None = None) -> "Tensor":
        """From nested Python lists (rank = nesting depth).  Ragged input
        raises ``ValueError``."""
        shape = _nested_shape(nested)
        if dtype is None:
            flat = _flatten(nested, len(shape))
            dtype = "double" if any(isinstance(x, float) for x in flat) else (
                "boolean" if flat and all(isinstance(x, bool) for x in flat) else "bigint")
        t = dtype
        for _ in shape:
            t = f"array<{t}>"
        df = spark.createDataFrame([(0, nested)], f"{KEY} int, a {t}")
        return cls(from_nested(df, KEY, "a", len(shape)).drop(KEY), shape)

    # ------------------------------------------------------------ metadata
    @property
    def ndim(self) -> int:
        return len(self.shape)

    @property
    def size(self) -> int:
        return math.prod(self.shape)

    @property
    def dtype(self) -> str:
        return self.cells.schema["v"].dataType.simpleString()

    def _keyed(self, key: int = 0) -> DataFrame:
        return self.cells.withColumn(KEY, F.lit(key)).select(
            KEY, *[f"i{a}" for a in range(self.ndim)], "v",
            *[F.lit(d).cast("bigint").alias(extent_name(a)) for a, d in enumerate(self.shape)])

    def _wrap(self, keyed: DataFrame, shape: Sequence[int]) -> "Tensor":
        return Tensor(keyed, shape)

    # ------------------------------------------------------------ elementwise
    def _map(self, fn) -> "Tensor":
        return Tensor(self.cells.withColumn("v", fn(F.col("v"))), self.shape)

    def _binary(self, other, op: str) -> "Tensor":
        if not isinstance(other, Tensor):
            ops = {"add": lambda v: v + F.lit(other), "sub": lambda v: v - F.lit(other),
                   "mul": lambda v: v * F.lit(other), "rsub": lambda v: F.lit(other) - v}
            return self._map(ops[op])
        ops = {"add": lambda x, y: x + y, "sub": lambda x, y: x - y, "mul": lambda x, y: x * y}
        return self._with(other, ops[op])

    def _with(self, other: "Tensor", fn) -> "Tensor":
        """``fn`` of the values of both arrays at every position. Equal shapes
        meet by their coordinates, whatever their rank; others are stretched."""
        if other.shape == self.shape:
            coords = [f"i{a}" for a in range(self.ndim)]
            x, y = (t.cells.select(*coords, F.col("v").alias(name)) for t, name in ((self, "x"), (other, "y")))
            pairs = x.join(y, coords) if coords else x.crossJoin(y)
            return Tensor(pairs.select(*coords, fn(F.col("x"), F.col("y")).alias("v")), self.shape)
        out = broadcast_shape(self.shape, other.shape)
        if self.ndim != 2 or other.ndim != 2:
            result = self._as_matrix()._with(other._as_matrix(), fn)
            return result.reshape(out) if len(out) != 2 else result
        cells = self._keyed(0).unionByName(other._keyed(1))
        pairs = linalg.paired_cells(self._status(other, "add", out), cells, KEY)
        return Tensor(pairs.select("i0", "i1", fn(F.col("left"), F.col("right")).alias("v")), out)

    def _status(self, other: "Tensor", op: str, out: Sequence[int]) -> DataFrame:
        """The one pair of matrices 0 and 1, in the form that pair jobs read."""
        return self.cells.sparkSession.createDataFrame(
            [(0, 0, 1, op, "ok", *out, *self.shape, *other.shape)],
            "pair_id bigint, left_id int, right_id int, op string, status string, out_rows bigint, "
            "out_cols bigint, a bigint, b bigint, c bigint, d bigint")

    def _as_matrix(self) -> "Tensor":
        if self.ndim == 2:
            return self
        if self.ndim == 1:
            return self.reshape((1, self.shape[0]))
        if self.ndim == 0:
            return self.reshape((1, 1))
        raise ValueError("stretching between arrays is supported up to rank 2")

    def __add__(self, o): return self._binary(o, "add")
    def __radd__(self, o): return self._binary(o, "add")
    def __sub__(self, o): return self._binary(o, "sub")
    def __rsub__(self, o): return self._binary(o, "rsub")
    def __mul__(self, o): return self._binary(o, "mul")
    def __rmul__(self, o): return self._binary(o, "mul")

    def __pow__(self, n: int) -> "Tensor":
        if self.dtype in ("bigint", "int", "smallint", "tinyint"):
            return self._map(lambda v: int_power(v, int(n)))
        return self._map(lambda v: F.pow(v, F.lit(float(n))))

    def _cmp(self, op: str, other) -> "Tensor":
        if isinstance(other, Tensor):
            return self._with(other, lambda x, y: compare(x, op, y))
        return self._map(lambda v: compare(v, op, other))

    def __lt__(self, o): return self._cmp("<", o)
    def __le__(self, o): return self._cmp("<=", o)
    def __gt__(self, o): return self._cmp(">", o)
    def __ge__(self, o): return self._cmp(">=", o)
    def __eq__(self, o): return self._cmp("==", o)
    def __ne__(self, o): return self._cmp("!=", o)
    __hash__ = None

    def _logic(self, other: "Tensor", fn) -> "Tensor":
        if other.shape != self.shape:
            raise ValueError(f"shapes {self.shape} and {other.shape} differ")
        return self._with(other, fn)

    def __and__(self, o): return self._logic(o, lambda x, y: x & y)
    def __or__(self, o): return self._logic(o, lambda x, y: x | y)
    def __invert__(self): return self._map(lambda v: ~v)

    # ------------------------------------------------------------ products
    def __matmul__(self, other: "Tensor") -> "Tensor":
        if self.ndim != 2 or other.ndim != 2:
            raise ValueError("@ needs two rank-2 arrays")
        if self.shape[1] != other.shape[0]:
            raise ValueError(f"matmul: inner lengths differ: {self.shape} @ {other.shape}")
        out = (self.shape[0], other.shape[1])
        cells = self._keyed(0).unionByName(other._keyed(1))
        return Tensor(linalg.matmul_pairs(self._status(other, "matmul", out), cells, KEY).drop("pair_id"), out)

    # ------------------------------------------------------------ shape
    @property
    def T(self) -> "Tensor":
        return Tensor(arrays.transpose(self._keyed(), self.ndim).drop(KEY), self.shape[::-1])

    def reshape(self, shape: Sequence[int]) -> "Tensor":
        shape = tuple(int(d) for d in shape)
        if math.prod(shape) != self.size:
            raise ValueError(f"cannot reshape array of size {self.size} into shape {shape}")
        return Tensor(arrays.reshape(self._keyed(), self.ndim, shape).drop(KEY), shape)

    def ravel(self) -> "Tensor":
        return Tensor(arrays.ravel(self._keyed(), self.ndim).drop(KEY), (self.size,))

    # ------------------------------------------------------------ indexing
    def __getitem__(self, ix) -> "Tensor":
        if isinstance(ix, Tensor):
            if ix.shape != self.shape:
                raise ValueError("a boolean mask must have the array's shape")
            coords = [f"i{a}" for a in range(self.ndim)]
            j = self._keyed().join(ix.cells.withColumnRenamed("v", "_m"), coords)
            sel = arrays.mask_select(j, KEY, self.ndim, F.col("_m"))
            n = sel.count()
            return Tensor(sel.select(F.col("k").alias("i0"), "v"), (n,))
        ixs = ix if isinstance(ix, tuple) else (ix,)
        if len(ixs) == 1 and isinstance(ixs[0], list):
            pos = ixs[0]
            n0 = self.shape[0]
            if any(p >= n0 or p < -n0 for p in pos):
                raise IndexError(f"index out of range for axis 0 with length {n0}")
            out = arrays.take(self._keyed(), self.ndim, 0, pos).drop(KEY)
            return Tensor(out, (len(pos),) + self.shape[1:])
        for a, k in enumerate(ixs):
            if isinstance(k, int) and not -self.shape[a] <= k < self.shape[a]:
                raise IndexError(f"index {k} is out of bounds for axis {a} with size {self.shape[a]}")
        out = arrays.subscript(self._keyed(), self.ndim, list(ixs))
        shape = []
        for a, d in enumerate(self.shape):
            k = ixs[a] if a < len(ixs) else slice(None)
            if isinstance(k, slice):
                shape.append(len(range(*k.indices(d))))
        return Tensor(out.drop(KEY), shape)

    def set(self, coords: Sequence[int], value) -> "Tensor":
        """A copy with one cell replaced; the original is unchanged."""
        return Tensor(arrays.set_cell(self._keyed(), coords, value).drop(KEY), self.shape)

    # ------------------------------------------------------------ reductions and output
    def sum(self):
        return self.cells.agg(F.coalesce(F.sum("v"), F.lit(0))).first()[0]

    def min(self, axis: int | None = None):
        return self._reduce("min_v", axis)

    def max(self, axis: int | None = None):
        return self._reduce("max_v", axis)

    def _reduce(self, col: str, axis: int | None):
        if self.size == 0:
            raise ValueError("zero-size array has no minimum or maximum")
        if axis is None:
            return arrays.reduce_all(self._keyed(), KEY).first()[col]
        red = arrays.reduce_axis(self._keyed(), KEY, self.ndim, axis)
        rest = [f"i{a}" for a in range(self.ndim) if a != axis]
        out = red.select(*[F.col(c).alias(f"i{j}") for j, c in enumerate(rest)], F.col(col).alias("v"))
        return Tensor(out, [d for a, d in enumerate(self.shape) if a != axis])

    def to_nested(self):
        """The array as nested Python lists (an action: for small arrays)."""
        cells = {tuple(r[:-1]): r[-1] for r in self.cells.collect()}
        return _build(self.shape, (), cells)


def _nested_shape(x) -> tuple[int, ...]:
    if not isinstance(x, list):
        return ()
    if not x:
        return (0,)
    subs = [_nested_shape(e) for e in x]
    if any(s != subs[0] for s in subs):
        raise ValueError("ragged nested lists do not form an array")
    return (len(x),) + subs[0]


def _flatten(x, depth):
    if depth == 0:
        return [x]
    return [y for e in x for y in _flatten(e, depth - 1)]


def _build(shape, prefix, cells):
    if len(prefix) == len(shape):
        return cells[prefix]
    return [_build(shape, prefix + (i,), cells) for i in range(shape[len(prefix)])]
