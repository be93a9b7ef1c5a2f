"""Array operators on keyed cell tables.

Inputs are complete arrays as produced by :func:`tessel.operators.cells.valid_cells`:
key columns, coordinates ``i0 .. i{r-1}``, value ``v`` and the axis lengths
``n0 .. n{r-1}`` of each array.  Outputs keep that layout, so operators
compose.  Everything here is a projection, a filter, a generator or a
partial-then-final aggregate; none of it needs a whole array in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessel.functions.numeric import nan_max, nan_min
from tessel.operators.cells import extent_name, row_major_flat
from tessel.operators.scan import block_segment, dense_number


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def coord_names(rank: int) -> list[str]:
    return [f"i{a}" for a in range(rank)]


def _norm_index(k: int, n: Column) -> Column:
    """A possibly negative index made non-negative against length ``n``."""
    return F.lit(k) + n if k < 0 else F.lit(k)


def _slice_bound(b: int | None, n: Column, default_end: bool) -> Column:
    """Python slice bound clamped to [0, n]."""
    if b is None:
        return n if default_end else F.lit(0).cast("bigint")
    raw = F.lit(b) + n if b < 0 else F.lit(b).cast("bigint")
    return F.least(F.greatest(raw, F.lit(0)), n)


def index_axis(cells: DataFrame, rank: int, axis: int, k: int) -> DataFrame:
    """Pick position ``k`` of ``axis`` (negative counts from the end) and drop
    the axis.  Arrays where ``k`` is out of range give no rows; see
    :func:`index_out_of_range`."""
    coords = coord_names(rank)
    n = F.col(extent_name(axis))
    pos = _norm_index(k, n)
    kept = [a for a in range(rank) if a != axis]
    others = [c for c in cells.columns if c not in coords and c not in
              [extent_name(a) for a in range(rank)] and c != "v"]
    return cells.where(F.col(coords[axis]) == pos).select(
        *others,
        *[F.col(coords[a]).alias(f"i{j}") for j, a in enumerate(kept)],
        "v",
        *[F.col(extent_name(a)).alias(extent_name(j)) for j, a in enumerate(kept)],
    )


def index_out_of_range(shapes: DataFrame, axis: int, positions: Sequence[int]) -> DataFrame:
    """Arrays (rows of a shape table) for which some position is out of range."""
    n = F.col(extent_name(axis))
    bad = F.lit(False)
    for k in positions:
        bad = bad | (F.lit(k) >= n) | (F.lit(k) < -n)
    return shapes.where(bad)


def slice_axis(cells: DataFrame, rank: int, axis: int, start: int | None, stop: int | None) -> DataFrame:
    """Half-open slice ``start:stop`` of ``axis`` with Python clamping; the axis
    is kept (even at length 1, or empty) and renumbered from 0."""
    c = F.col(f"i{axis}")
    n = F.col(extent_name(axis))
    lo = _slice_bound(start, n, False)
    hi = _slice_bound(stop, n, True)
    return (
        cells.where((c >= lo) & (c < hi))
        .withColumn(f"i{axis}", c - lo)
        .withColumn(extent_name(axis), F.greatest(hi - lo, F.lit(0)))
    )


def take(cells: DataFrame, rank: int, axis: int, positions: Sequence[int]) -> DataFrame:
    """Gather ``positions`` of ``axis`` in list order (repeats allowed).

    Each source cell is routed to every result position that asks for it with
    a literal lookup (old position -> list of new positions), so there is no
    join.  Arrays where a position is out of range give no rows.
    """
    c = F.col(f"i{axis}")
    n = F.col(extent_name(axis))
    in_range = F.lit(True)
    for k in positions:
        in_range = in_range & (F.lit(k) < n) & (F.lit(k) >= -n)
    # For every new position r: the old position it reads, normalised per array.
    targets = F.array(
        *[
            F.when(c == _norm_index(k, n), F.lit(r))
            for r, k in enumerate(positions)
        ]
    )
    return (
        cells.where(in_range)
        .withColumn("_new", F.explode(F.filter(targets, lambda x: x.isNotNull())))
        .withColumn(f"i{axis}", F.col("_new").cast("bigint"))
        .withColumn(extent_name(axis), F.lit(len(positions)).cast("bigint"))
        .drop("_new")
    )


def set_cell(cells: DataFrame, coords: Sequence[int], value) -> DataFrame:
    """A new array equal to the input except at ``coords`` (negative indices
    count from the end); the input is not changed."""
    at = F.lit(True)
    for a, k in enumerate(coords):
        at = at & (F.col(f"i{a}") == _norm_index(k, F.col(extent_name(a))))
    return cells.withColumn("v", F.when(at, F.lit(value)).otherwise(F.col("v")))


def transpose(cells: DataFrame, rank: int = 2) -> DataFrame:
    """Reverse the axes: coordinate ``i_a`` becomes ``i_{r-1-a}``."""
    rest = [c for c in cells.columns if c not in coord_names(rank) + [extent_name(a) for a in range(rank)]]
    return cells.select(
        *rest,
        *[F.col(f"i{rank - 1 - a}").alias(f"i{a}") for a in range(rank)],
        *[F.col(extent_name(rank - 1 - a)).alias(extent_name(a)) for a in range(rank)],
    )


def ravel(cells: DataFrame, rank: int = 2) -> DataFrame:
    """Flatten to rank 1 in row-major order: ``i0`` becomes the flat offset."""
    coords = coord_names(rank)
    size = F.lit(1).cast("bigint")
    for a in range(rank):
        size = size * F.col(extent_name(a))
    rest = [c for c in cells.columns if c not in coords + [extent_name(a) for a in range(rank)]]
    return cells.select(*rest, row_major_flat(coords).alias("i0"), size.alias(extent_name(0)))


def reshape(cells: DataFrame, rank: int, target: Sequence[str | int]) -> DataFrame:
    """Same row-major cells in a new shape.

    ``target`` lists the new axis lengths, each either the name of a current
    length column (``"n0"``, ``"n1"``...) or an integer.  When the target is a
    rearrangement of the current lengths the sizes agree for every array and
    nothing is checked at run time; a target that cannot match (other
    length names) raises ``ValueError`` before any job.  Targets with integers
    are checked per array while the job runs.
    """
    names = [extent_name(a) for a in range(rank)]
    syms = [t for t in target if isinstance(t, str)]
    ints = [t for t in target if isinstance(t, int)]
    if any(s not in names for s in syms):
        raise ValueError(f"unknown axis length in target shape {target!r}")
    if not ints and sorted(syms) != sorted(names):
        raise ValueError(f"cannot reshape: target {target!r} does not have the array's size")
    if any(i < 0 for i in ints):
        raise ValueError(f"negative length in target shape {target!r}")
    dims = [F.col(t) if isinstance(t, str) else F.lit(t).cast("bigint") for t in target]
    flat = row_major_flat(coord_names(rank))
    rest = [c for c in cells.columns if c not in coord_names(rank) + names]
    out = cells.withColumn("_flat", flat)
    if ints:
        size_old = F.lit(1).cast("bigint")
        for nm in names:
            size_old = size_old * F.col(nm)
        size_new = F.lit(1).cast("bigint")
        for d in dims:
            size_new = size_new * d
        out = out.where(
            F.when(size_old != size_new, F.raise_error(F.lit("cannot reshape: size differs")))
            .otherwise(F.lit(True))
        )
    new_coords = []
    stride = F.lit(1).cast("bigint")
    strides = []
    for d in reversed(dims):
        strides.append(stride)
        stride = stride * d
    strides.reverse()
    for a, d in enumerate(dims):
        new_coords.append(
            F.pmod(F.floor(F.col("_flat") / strides[a]).cast("bigint"), d).alias(f"i{a}")
        )
    return out.select(
        *rest, *new_coords, *[d.alias(extent_name(a)) for a, d in enumerate(dims)]
    )


def resize_cyclic(cells: DataFrame, rank: int, shape: Sequence[int]) -> DataFrame:
    """Resize to a fixed shape, truncating or cyclically repeating the
    flattened cells: target position p reads source position ``p mod size``.

    Each source cell emits the target positions ``f, f + size, f + 2 size, ...``
    below the target size, so there is no join.
    """
    new_size = 1
    for d in shape:
        new_size *= d
    names = [extent_name(a) for a in range(rank)]
    size = F.lit(1).cast("bigint")
    for nm in names:
        size = size * F.col(nm)
    rest = [c for c in cells.columns if c not in coord_names(rank) + names]
    flat = row_major_flat(coord_names(rank))
    out = (
        cells.withColumn("_flat", flat)
        .where(F.col("_flat") < new_size)
        .withColumn("_p", F.explode(F.sequence(F.col("_flat"), F.lit(new_size - 1).cast("bigint"), size)))
    )
    return _place(out, rest, shape)


def resize_pad(cells: DataFrame, rank: int, shape: Sequence[int]) -> DataFrame:
    """Resize to a fixed shape, truncating the flattened cells or padding with
    zeros: target position p reads source position p when p < size, else 0."""
    new_size = 1
    for d in shape:
        new_size *= d
    names = [extent_name(a) for a in range(rank)]
    size = F.lit(1).cast("bigint")
    for nm in names:
        size = size * F.col(nm)
    flat = row_major_flat(coord_names(rank))
    keys = [c for c in cells.columns if c not in coord_names(rank) + names + ["v"]]
    kept = cells.where(flat < new_size).withColumn("_p", flat).select(*keys, "_p", "v")
    # Zero padding: one generator row per array (its first cell), emitting
    # the positions from size to the target size.
    first = (
        cells.where(flat == 0)
        .where(size < new_size)
        .withColumn("_p", F.explode(F.sequence(size, F.lit(new_size - 1).cast("bigint"))))
        .withColumn("v", F.lit(0).cast(cells.schema["v"].dataType))
        .select(*keys, "_p", "v")
    )
    return _place(kept.unionByName(first), keys + ["v"], shape)


def _place(df: DataFrame, rest: Sequence[str], shape: Sequence[int]) -> DataFrame:
    strides = []
    s = 1
    for d in reversed(shape):
        strides.append(s)
        s *= d
    strides.reverse()
    coords = [
        F.pmod(F.floor(F.col("_p") / F.lit(st)).cast("bigint"), F.lit(d)).alias(f"i{a}")
        for a, (st, d) in enumerate(zip(strides, shape))
    ]
    return df.select(
        *rest, *coords, *[F.lit(d).cast("bigint").alias(extent_name(a)) for a, d in enumerate(shape)]
    )


def mask_select(cells: DataFrame, keys: str | Sequence[str], rank: int, cond: Column,
                block: int = 1 << 16) -> DataFrame:
    """Cells where ``cond`` holds, as one rank-1 array per key in row-major
    order: ``k`` numbers them 0, 1, 2 ... without gaps.

    The numbering is a two-level scan over blocks of ``block`` row-major
    positions (:func:`tessel.operators.scan.dense_number`), never a window over
    a whole array.
    """
    ks = _keys(keys)
    flat = row_major_flat(coord_names(rank))
    sel = cells.where(cond).withColumn("_flat", flat)
    return dense_number(sel, ks, ["_flat"], "k", block_segment("_flat", block)).drop("_flat")


def reductions(cells: DataFrame) -> list[Column]:
    """Sum, minimum and maximum; NaN wins in all three, as in array libraries."""
    floating = dict(cells.dtypes)["v"] in ("double", "float")
    least, most = (nan_min, nan_max) if floating else (F.min, F.max)
    return [F.sum("v").alias("sum_v"), least(F.col("v")).alias("min_v"), most(F.col("v")).alias("max_v")]


def reduce_all(cells: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Sum, minimum and maximum of all cells of each array."""
    ks = _keys(keys)
    return cells.groupBy(*ks).agg(*reductions(cells))


def reduce_axis(cells: DataFrame, keys: str | Sequence[str], rank: int, axis: int) -> DataFrame:
    """Collapse ``axis``: one row per position of the remaining axes, with the
    sum, minimum and maximum over the collapsed axis."""
    ks = _keys(keys)
    rest = [f"i{a}" for a in range(rank) if a != axis]
    return cells.groupBy(*ks, *rest).agg(*reductions(cells))


def to_nested(cells: DataFrame, keys: str | Sequence[str], value_type: str = "bigint") -> DataFrame:
    """Rank-2 arrays back to nested lists: one row per array with ``rows``, a
    list of its rows in ``i0`` order, each a list of values in ``i1`` order.

    Rows are packed first (one group per array row), then the packed rows per
    array, so no group ever holds more than one array's rows.
    """
    ks = _keys(keys)
    packed = cells.groupBy(*ks, "i0").agg(
        F.array_sort(F.collect_list(F.struct("i1", "v"))).alias("_r")
    )
    return packed.groupBy(*ks).agg(
        F.array_sort(F.collect_list(F.struct("i0", F.col("_r.v").alias("row")))).alias("_rows")
    ).select(*ks, F.col("_rows.row").cast(f"array<array<{value_type}>>").alias("rows"))


def subscript(cells: DataFrame, rank: int, indexers: Sequence[int | slice]) -> DataFrame:
    """Mixed integer and slice indexing, like ``t[:, 0:1, 1]``.

    Integers drop their axis, slices keep it (renumbered from 0); missing
    trailing indexers mean full slices.  Applied from the last axis to the
    first, so earlier axis numbers stay valid; equal to chained indexing.
    """
    if len(indexers) > rank:
        raise IndexError(f"too many indices for an array of rank {rank}")
    out, r = cells, rank
    for axis in reversed(range(len(indexers))):
        ix = indexers[axis]
        if isinstance(ix, slice):
            if ix.step not in (None, 1):
                raise ValueError("only unit-step slices are supported")
            out = slice_axis(out, r, axis, ix.start, ix.stop)
        else:
            out = index_axis(out, r, axis, int(ix))
            r -= 1
    return out


def set_slice(cells: DataFrame, rank: int, axis: int, k: int, source: DataFrame) -> DataFrame:
    """A new array with position ``k`` of ``axis`` replaced by ``source``, an
    array of rank ``rank - 1`` (same keys) holding the replacement.

    The cells at ``k`` are dropped and the source cells are placed there; the
    result is a union, so no join.  Chaining many updates grows the plan:
    checkpoint in between (see :func:`tessel.session.cut_lineage`).
    """
    c = F.col(f"i{axis}")
    n = F.col(extent_name(axis))
    pos = _norm_index(k, n)
    kept = cells.where(c != pos)
    names = [extent_name(a) for a in range(rank)]
    keys = [x for x in cells.columns if x not in coord_names(rank) + names + ["v"]]
    shapes = cells.select(*keys, *names).distinct() if keys else None
    src = source
    # Renumber the source's axes around the inserted one.
    for a in reversed(range(axis, rank - 1)):
        src = src.withColumnRenamed(f"i{a}", f"i{a + 1}")
    src_keys = [x for x in src.columns if x in keys]
    if shapes is not None:
        src = src.select(*src_keys, *[f"i{a}" for a in range(rank) if a != axis], "v").join(shapes, keys, "inner")
    else:
        # An unkeyed array has one shape: the distinct shape row is one row.
        shape_row = cells.select(*names).distinct()
        src = src.select(*[f"i{a}" for a in range(rank) if a != axis], "v").crossJoin(F.broadcast(shape_row))
    src = src.withColumn(f"i{axis}", pos)
    return kept.unionByName(src.select(*kept.columns))


def stack(arrays_: Sequence[DataFrame], rank: int, shapes_agree: bool = False) -> DataFrame:
    """Put equal-shaped arrays on a new leading axis, in list order.

    Values are promoted to one type (integers with doubles give doubles).
    Shapes are compared per key while the job runs: arrays that differ from
    the first one in shape fail the job.  ``shapes_agree`` says that the caller
    has compared them, which saves a shuffle of all cells.
    """
    if not arrays_:
        raise ValueError("need at least one array to stack")
    from pyspark.sql.types import DoubleType, NumericType

    types = [a.schema["v"].dataType for a in arrays_]
    vtype = DoubleType() if any(t != types[0] for t in types) and all(isinstance(t, NumericType) for t in types) else types[0]
    names = [extent_name(a) for a in range(rank)]
    parts = []
    for k, a in enumerate(arrays_):
        rest = [c for c in a.columns if c not in coord_names(rank) + names + ["v"]]
        parts.append(a.select(
            *rest, F.lit(k).cast("bigint").alias("i0"),
            *[F.col(f"i{x}").alias(f"i{x + 1}") for x in range(rank)],
            F.col("v").cast(vtype).alias("v"),
            F.lit(len(arrays_)).cast("bigint").alias("n0"),
            *[F.col(extent_name(x)).alias(extent_name(x + 1)) for x in range(rank)],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if shapes_agree:
        return out
    keys = [c for c in out.columns if c not in coord_names(rank + 1) + [extent_name(a) for a in range(rank + 1)] + ["v"]]
    # Every stacked array must share the first one's shape: compare each
    # cell's shape with the first array's (one row per key) inside a filter.
    cur = F.struct(*[F.col(extent_name(x + 1)).alias(f"d{x}") for x in range(rank)])
    ref = out.where(F.col("i0") == 0).select(*keys, cur.alias("_ref")).distinct()
    joined = out.join(ref, keys, "left") if keys else out.crossJoin(F.broadcast(ref))
    ok = F.col("_ref").isNotNull() & (cur == F.col("_ref"))
    return joined.where(
        F.when(~ok, F.raise_error(F.lit("cannot stack arrays of different shapes"))).otherwise(F.lit(True))
    ).drop("_ref")


def function_table(cells: DataFrame, rank: int, fns: dict[str, Column]) -> DataFrame:
    """Tabulate functions of ``v``: one row per cell and function, with
    columns ``name`` and ``y``.  All functions are computed in one projection
    and turned into rows with ``unpivot``."""
    coords = coord_names(rank)
    keys = [c for c in cells.columns if c not in coords + [extent_name(a) for a in range(rank)] + ["v"]]
    wide = cells.select(*keys, *coords, F.col("v").alias("x"), *[f.alias(n) for n, f in fns.items()])
    return wide.unpivot([*keys, *coords, "x"], list(fns), "name", "y")
