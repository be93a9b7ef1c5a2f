"""Near-duplicate embeddings by a forest of random projection trees.

In every tree a vector goes left or right at each node by its projection on a
random direction of that node; vectors close to the border go both ways. Trees
are as deep as the number of vectors asks for, so leaves keep their size as the
table grows. Vectors are compared in their leaves, in double precision.

Directions and borders follow from the node's number and the mean vector. Tasks
thus agree on all trees without a stored index, and every vector finds its
leaves on its own. A leaf that is still too full is compared block by block,
each pair of blocks in a task of its own, so no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.groups import components, lookup, stored
from tessel.llm.text import mix

TREES = 10
#: Vectors in a leaf before those near its borders are added.
LEAF = 128
#: Distance from the border, in units of the projections' spread, within which a vector goes both ways.
SPILL = 0.15
#: Vectors compared at once.
BLOCK = 2000


def _units(vectors: pa.Array) -> np.ndarray:
    """Rows of a batch scaled to length one, in double precision."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leaves(vectors: np.ndarray, depth: np.ndarray, tree: int, border: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the leaves they reach in one tree, for centred vectors with a
    depth of their own each. A row within ``border`` of a split reaches both sides."""
    size = vectors.shape[1]
    row, node = np.arange(len(vectors)), np.full(len(vectors), tree + 1, np.uint64)
    for level in range(int(depth.max(initial=0))):
        going = depth[row] > level
        nodes, place = np.unique(node[going], return_inverse=True)
        signs = (mix(nodes[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(size, dtype=np.uint64)) >> np.uint64(20)) & np.uint64(1)
        directions = (signs.astype(np.float64) * 2 - 1) / np.sqrt(size)
        side = np.einsum("ij,ij->i", vectors[row[going]], directions[place])
        moved_row, moved = row[going], node[going]
        right, left = side > -border, side <= border
        child = lambda bit, at: mix(moved[at] * np.uint64(2) + np.uint64(bit))
        row = np.concatenate([row[~going], moved_row[right], moved_row[left]])
        node = np.concatenate([node[~going], child(1, right), child(0, left)])
    return row, node


def _close_pairs(ids: np.ndarray, units: np.ndarray, side: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with at least the given cosine: within a block, or between two."""
    first, second = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() and not side.all() else (np.arange(len(ids)),) * 2
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(first), 512):
        x, y = np.nonzero(units[first[at : at + 512]] @ units[second].T >= least)
        x, y = ids[first[at + x]], ids[second[y]]
        a.append(np.minimum(x, y)[x != y])
        b.append(np.maximum(x, y)[x != y])
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
    return pairs[0], pairs[1]


def link(vectors: DataFrame, cosine: float = 0.93, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """Link vectors with equal labels whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other
    columns are ignored. Vectors that are null, empty, zero or not finite
    throughout, or have no label, link with nothing, and neither do vectors of
    different lengths. Returns for each row ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (whether that is its own id). Equal vectors are compared once.
    Pairs are found with high probability, not with certainty: more ``trees``
    find more.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", "label").withColumn("usable", usable)
    content = lambda seed: F.xxhash64(F.lit(seed), "label", "embedding").alias(f"print{seed}")
    rows = rows.select("*", content(1), content(2))
    key = ["print1", "print2"]
    classes = rows.where("usable").groupBy("label", "embedding", *key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("size", F.size("embedding")), "vectors")
    pairs = stored(_pairs(classes, cosine, trees, leaf), "links")

    counts = classes.select("id", "copies")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(counts.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    groups = components(pairs)
    found = (
        classes.select("id", "copies", *key).join(others, F.col("id") == F.col("a"), "left").join(groups, "id", "left")
        .select(*key, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = lookup(rows.where("usable").select("vec_id", *key), found, key).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _pairs(classes: DataFrame, cosine: float, trees: int, leaf: int) -> DataFrame:
    # Labels and vector lengths part the rows first; each part has trees of its own depth.
    depth = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / leaf))).cast("int")
    parts = classes.groupBy("label", "size").agg(F.count("*").alias("n")).select("label", "size", depth.alias("depth"))
    placed = lookup(classes.select("id", "label", "size", "embedding"), parts, ["label", "size"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size in np.unique(batch["size"]):
                own = batch.filter(pa.array(np.asarray(batch["size"]) == size))
                total[size] = total.get(size, 0) + np.append(_units(own["embedding"]).sum(0), len(own))
        for size, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), size, np.int32)), pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], names=["size", "at", "total"])

    sums = classes.select("size", "embedding").mapInArrow(add, "size int, at int, total double").groupBy("size", "at").agg(F.sum("total").alias("total"))
    means: dict[int, np.ndarray] = {}
    for r in sums.orderBy("size", "at").collect():
        means.setdefault(r["size"], np.zeros(r["size"] + 1))[r["at"]] = r["total"]
    # Rounded, so that a recomputed sum in another order moves no border.
    means = {size: np.round(total[:-1] / total[-1], 6) for size, total in means.items()}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch["size"]):
                own = batch.filter(pa.array(np.asarray(batch["size"]) == size))
                centred = _units(own["embedding"]) - means[size]
                # Leaves of different labels and sizes never meet.
                part = mix(np.asarray(own["label"]).astype(np.int64).view(np.uint64) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(size))
                # The spread of unit vectors follows from their mean.
                border = SPILL * np.sqrt(max(0.0, 1 - (means[size] ** 2).sum()) / size)
                for tree in range(trees):
                    row, node = leaves(centred, np.asarray(own["depth"]), tree, border)
                    yield pa.RecordBatch.from_arrays([own["id"].take(pa.array(row)), own["embedding"].take(pa.array(row)), pa.array((node ^ part[row]).view(np.int64))], names=["id", "embedding", "leaf"])

    kind = classes.schema["embedding"].dataType.simpleString()
    routed = placed.mapInArrow(route, f"id long, embedding {kind}, leaf long")
    sizes = placed.select("id", "label", "size", "depth", "embedding").mapInArrow(route, f"id long, embedding {kind}, leaf long").groupBy("leaf").count()
    blocks = sizes.where(F.col("count") > BLOCK).select("leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    routed = lookup(routed, blocks, ["leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = routed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "embedding", "leaf", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), (F.col("own") > F.col("other")).cast("int").alias("side"))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        a, b = _close_pairs(rows["id"].to_numpy(), _units(rows["embedding"].combine_chunks()), rows["side"].to_numpy(), cosine)
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("leaf", "x", "y").applyInArrow(compare, "a long, b long").distinct()
