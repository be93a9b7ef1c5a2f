"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Documents and their n-grams form a sparse matrix. Its product with itself
counts the n-grams that two documents share. It is never formed as a whole:

* An n-gram that only one document has adds to no overlap. A document with too
  few others cannot reach the similarity with any partner, whatever its size,
  and leaves at once. In most corpora few documents remain.
* Documents with the same n-grams are one row of the matrix.
* The rows are cut to the rarest n-grams: if two documents are similar enough,
  they share one of the first ``n - ceil(t * n) + 1`` in a common order.
* Blocks of the product hold the documents with one n-gram and similar sizes.
  First every document is multiplied with one other in its blocks, the one
  that shares most. Pairs that this has already connected are left out of the
  remaining products, so a large group of near copies costs about one
  product for each member.

Overlaps of the pairs that remain are counted in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessel.llm.groups import components, connect, lookup, stored
from tessel.llm.repeats import by_bucket, dealt, joined, sliced, table
from tessel.llm.text import Members, find_words, pack_sorted, runs, unpack_sorted, whole_windows, window_hashes, word_hashes

SHINGLE = 5
#: Similarity from which documents are linked, in percent.
PERCENT = 80

_SENT = pa.schema([("bucket", pa.int32()), ("slice", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])
_SHARED = pa.schema([("slice", pa.int32()), ("bucket", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])
_PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print", pa.binary()), ("grams", pa.list_(pa.int32())), ("rare", pa.list_(pa.int64()))])


def shingles(texts: pa.Array, width: int):
    """For each run of texts: its rows, and row and hash of every distinct
    n-gram in order. A row with fewer words is one n-gram."""
    for run in runs(pc.ascii_lower(pc.fill_null(texts, ""))):
        words = find_words(run)
        hashes = word_hashes(run, words)
        length = np.diff(words.rows)
        rows, values = [], []
        for size in range(1, width + 1):
            starts = whole_windows(words, size)
            if size < width:
                starts = starts[length[words.row[starts]] == size]
            rows.append(words.row[starts])
            values.append(window_hashes(hashes, size)[starts])
        rows, values = np.concatenate(rows), np.concatenate(values)
        order = np.lexsort((values, rows))
        rows, values = rows[order], values[order]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
        yield run, rows[fresh], values[fresh]


def _planes(counts: np.ndarray) -> bytes:
    return counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _send(width: int, count: int):
    """How many documents of a slice have each n-gram."""

    def send(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        values = np.concatenate([np.zeros(0, np.uint64), *(v for _, _, v in shingles(docs["text"], width))])
        values, times = np.unique(values, return_counts=True)
        bucket, low = dealt(values, count)
        rows = []
        for k, at in by_bucket(bucket, count):
            at = at[np.argsort(low[at], kind="stable")]
            rows.append((k, key[0].as_py(), pack_sorted(low[at]), _planes(times[at])))
        return table(rows, _SENT)

    return send


def _share(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
    """N-grams that at least two documents have, for the slices that sent them."""
    grams = [unpack_sorted(g.as_py()) for g in messages["grams"]]
    counts = np.concatenate([_from_planes(c.as_py()) for c in messages["counts"]]).astype(np.int64)
    unique, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, counts).astype(np.int64)
    out, at = [], 0
    for slice_, own in zip(messages["slice"].to_pylist(), grams, strict=True):
        times = total[place[at : at + len(own)]]
        at += len(own)
        if (times > 1).any():
            out.append((slice_, key[0].as_py(), pack_sorted(own[times > 1]), _planes(np.minimum(times[times > 1], 0xFFFFFFFF))))
    return table(out, _SHARED)


def _profile(width: int, percent: int, count: int):
    """Size of each document's set, and for those that can have a partner a
    digest of the set, its n-grams, and the rare ones that pairs must share."""

    def profile(key: tuple[pa.Scalar, ...], docs: pa.Table, shared: pa.Table) -> pa.Table:
        messages = shared.to_pylist()
        grams = np.concatenate([np.zeros(0, np.uint64), *(joined(m["bucket"], unpack_sorted(m["grams"])) for m in messages)])
        times = np.concatenate([np.zeros(0, np.uint32), *(_from_planes(m["counts"]) for m in messages)])
        times = times[np.argsort(grams, kind="stable")]
        known = Members(grams)
        ids = docs["doc_id"].to_pylist()
        out = []
        for run, rows, values in shingles(docs["text"], width):
            often = np.ones(len(values), np.int64)
            at, place = known.find(joined(*dealt(values, count)))
            often[at] = times[place]
            ends = np.searchsorted(rows, np.arange(run.last - run.first + 1))
            partners = np.concatenate([[0], np.cumsum(often > 1)])
            for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
                doc_id, n = ids[run.first + i], int(b - a)
                if doc_id is None or not n or 100 * (partners[b] - partners[a]) < percent * n:
                    out.append((doc_id, n, None, None, None))
                    continue
                own, seen = values[a:b], often[a:b]
                need = -(-percent * n // 100)
                rare = np.lexsort((own, seen))[: n - need + 1]
                rare = own[rare][seen[rare] > 1]
                digest = np.array([np.bitwise_xor.reduce(own), own.sum(), n], np.uint64).tobytes()
                out.append((doc_id, n, digest, np.unique(own.astype(np.uint32)).view(np.int32), rare.view(np.int64)))
        return table(out, _PROFILE)

    return profile


def _similar(percent: int) -> Column:
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    return 100 * both >= percent * (F.size("a_grams") + F.size("b_grams") - both)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose sets are similar enough."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("grams").alias(f"{x}_grams"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_similar(percent)).select("a", "b")


def link(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of word n-grams.

    Letters A to Z are taken as lower case; words are runs of characters other
    than ASCII white space. A document with fewer than ``width`` words has them
    all as one n-gram; one without words links with nothing. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable
    by links, for each row. A row without an id has no component. Other columns
    are ignored. N-grams are compared by hash: 64 bits to find pairs, 32 to
    count their overlap.
    """
    docs, count = sliced(docs)
    ddl = {
        "sent": "bucket int, slice int, grams binary, counts binary",
        "shared": "slice int, bucket int, grams binary, counts binary",
        "profile": "doc_id long, n_shingles long, print binary, grams array<int>, rare array<long>",
    }
    sent = docs.groupBy("slice").applyInArrow(_send(width, count), ddl["sent"])
    shared = sent.groupBy("bucket").applyInArrow(_share, ddl["shared"])
    profiles = docs.groupBy("slice").cogroup(shared.groupBy("slice")).applyInArrow(_profile(width, percent, count), ddl["profile"])
    profiles = stored(profiles, "profiles")

    classes = profiles.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("first"))
    firsts = classes.select(F.col("first").alias("doc_id"), "print")
    sets = profiles.where("print is not null").dropDuplicates(["doc_id"]).join(firsts, ["doc_id", "print"])
    sets = stored(sets.select("doc_id", F.col("n_shingles").alias("n"), "grams", "rare"), "sets")
    groups = components(_links(sets, percent))
    found = classes.join(groups, classes["first"] == groups["id"], "left").select("print", F.coalesce("component", "first").alias("component"))
    linked = lookup(profiles.where("print is not null").select("doc_id", "n_shingles", "print"), found, ["print"])
    alone = profiles.where("print is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n_shingles", F.col("component").alias("component_id")).unionByName(alone)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets, though not every one of them."""
    # Similar sets differ in size by less than this factor, so they meet in the band of either.
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    # An edited copy has n-grams of its own among its rarest, so the text it was made from has more shared ones.
    rank = (-F.size("rare")).alias("rank")
    cells = sets.select(F.col("doc_id").alias("id"), rank, "n", F.explode("rare").alias("gram"), F.array(band, band + 1).alias("bands"))
    cells = cells.select("id", "rank", "n", F.col("bands")[0].alias("band"), "gram", F.explode("bands").alias("in")).select("id", "rank", "n", "band", F.xxhash64("gram", "in").alias("cell"))
    fits = f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)"
    # Similar sets share this many n-grams. Of a set's rare ones all but the shared are lost to the
    # overlap, so the rare ones must supply what the others cannot. Sets of one band share two cells for each.
    overlap = f"ceil({percent} * (a_n + b_n) / {100 + percent})"
    common = f"({overlap} - ceil({percent} * greatest(a_n, b_n) / 100) + 1) * (2 - abs(a_band - b_band))"
    return connect(cells, fits, lambda pairs: _verified(pairs, sets, percent), common)
