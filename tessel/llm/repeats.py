"""Removal of passages that earlier documents already contain.

A passage is a window of ``WINDOW`` consecutive words. Blocks of half that
length, cut at fixed places, serve as anchors: any window holds at least one
whole block wherever it starts. The anchors of all documents are indexed and
probed with every rolling window of the same length. Hits, extended word by
word to all windows around them, give the maximal exact repeats, of which only
the occurrence in the document with the smallest id stays.

Tasks exchange packed arrays of hashes, about four bytes for each word, and not
a row for each word. Hashes are dealt out by value after each task has removed
its own repeats, so a passage that a large share of all documents contains
reaches its task once from each slice of documents, not once from each document.
So do the smallest ids of the documents that hold a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.text import Members, find_words, pack_sorted, runs, unpack_sorted, whole_windows, window_hashes, word_hashes

WINDOW = 50
#: Bytes of text in a slice on average. A task holds one slice at a time.
SLICE_BYTES = 128 << 20
_LOW, _SHIFT = np.uint64(0xFFFFFFFF), np.uint64(32)
_LAST = np.iinfo(np.int64).max


def sliced(docs: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """Documents dealt evenly into slices of ``SLICE_BYTES`` at most, and no
    fewer than there are shuffle partitions. ``row`` names a row by its content."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SLICE_BYTES))
    row = F.xxhash64("doc_id", "text")
    return docs.select(F.pmod(row, F.lit(count)).cast("int").alias("slice"), row.alias("row"), "doc_id", "text", *columns), count


def dealt(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash, and what tells it from others in the bucket."""
    return ((hashes >> _SHIFT) % np.uint64(count)).astype(np.int32), (hashes & _LOW).astype(np.uint32)


def joined(bucket: np.ndarray | int, low: np.ndarray) -> np.ndarray:
    return np.uint64(bucket) << _SHIFT | low if np.isscalar(bucket) else bucket.astype(np.uint64) << _SHIFT | low


def by_bucket(bucket: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the entries of every bucket that has any, in their order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(count + 1))
    for k in range(count):
        if cuts[k] < cuts[k + 1]:
            yield k, order[cuts[k] : cuts[k + 1]]


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types, strict=True)], schema=schema)


def _windows(texts: pa.Array, window: int, width: int) -> Iterator[tuple]:
    """For each run of texts: the run, its words, their hashes, and the first
    words and hashes of all windows of ``width`` words in rows that have at
    least ``window`` words."""
    for run in runs(texts):
        words = find_words(run)
        hashes = word_hashes(run, words)
        starts = whole_windows(words, width)
        starts = starts[np.diff(words.rows)[words.row[starts]] >= window]
        yield run, words, hashes, starts, window_hashes(hashes, width)[starts]


_PROBES = pa.schema([("bucket", pa.int32()), ("slice", pa.int32()), ("probes", pa.binary()), ("anchors", pa.binary())])
_HITS = pa.schema([("slice", pa.int32()), ("bucket", pa.int32()), ("hits", pa.binary())])
_FOUND = pa.schema([("bucket", pa.int32()), ("slice", pa.int32()), ("hashes", pa.binary()), ("least", pa.binary()), ("last", pa.binary())])
_CUTS = pa.schema([("slice", pa.int32()), ("hashes", pa.binary()), ("least", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _probe(window: int, count: int):
    """Anchors and rolling windows of a slice. A hash is sent twice if it
    occurs more than once, since that already makes it a repeat."""
    width = (window + 1) // 2

    def send(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, words, _, starts, hashes in _windows(batch["text"], window, width):
                anchors.append(np.unique(hashes[words.position[starts] % width == 0]))
                once, times = np.unique(hashes, return_counts=True)
                values.append(np.repeat(once, np.minimum(times, 2)))
        once, times = np.unique(np.concatenate(values), return_counts=True)
        bucket, low = dealt(np.repeat(once, np.minimum(times, 2)), count)
        anchor_bucket, anchor_low = dealt(np.unique(np.concatenate(anchors)), count)
        indexed = {k: np.sort(anchor_low[at]) for k, at in by_bucket(anchor_bucket, count)}
        rows = [(k, key[0].as_py(), pack_sorted(np.sort(low[at])), pack_sorted(indexed.get(k, low[:0]))) for k, at in by_bucket(bucket, count)]
        yield from table(rows, _PROBES).to_batches()

    return send


def _match(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
    """Anchors that occur more than once, for every slice that has them."""
    probes = [unpack_sorted(p.as_py()) for p in messages["probes"]]
    anchors = np.unique(np.concatenate([unpack_sorted(a.as_py()) for a in messages["anchors"]]))
    every = np.sort(np.concatenate(probes))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    repeated = repeated[np.isin(repeated, anchors, assume_unique=True)]
    hits = [np.intersect1d(p, repeated) for p in probes]
    return table([(s, key[0].as_py(), pack_sorted(h)) for s, h in zip(messages["slice"].to_pylist(), hits, strict=True) if len(h)], _HITS)


def _ranges(hashes: np.ndarray, least: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every hash once, in order, with its smallest ``least`` and largest ``last``."""
    if not len(hashes):
        return hashes, least, last
    order = np.argsort(hashes, kind="stable")
    unique, begins = np.unique(hashes[order], return_index=True)
    return unique, np.minimum.reduceat(least[order], begins), np.maximum.reduceat(last[order], begins)


def _extend(window: int, count: int):
    """All windows around the hits of a slice, each once, with the smallest and
    the largest id of the slice's documents that hold it."""
    width = (window + 1) // 2

    def extend(key: tuple[pa.Scalar, ...], docs: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(hits) or not len(docs):
            return table([], _FOUND)
        known = Members(np.concatenate([joined(b, unpack_sorted(h)) for b, h in zip(hits["bucket"].to_pylist(), (h.as_py() for h in hits["hits"]), strict=True)]))
        ids = docs["doc_id"].combine_chunks().fill_null(_LAST).to_numpy()
        found = []
        for run, words, hashes, starts, values in _windows(docs["text"], window, width):
            hit = np.zeros(len(words.row) + 1, np.int64)
            hit[starts[known.find(joined(*dealt(values, count)))[0]] + 1] = 1
            so_far = np.cumsum(hit)
            long = whole_windows(words, window)
            long = long[so_far[long + window - width + 1] > so_far[long]]
            found.append((ids[words.row[long] + run.first], window_hashes(hashes, window)[long]))
        holders, hashes = map(np.concatenate, zip(*found, strict=True))
        hashes, least, last = _ranges(hashes, holders, holders)
        out = []
        for bucket, at in by_bucket(dealt(hashes, count)[0], count):
            out.append((bucket, docs["slice"][0].as_py(), hashes[at].tobytes(), least[at].tobytes(), last[at].tobytes()))
        return table(out, _FOUND)

    return extend


def _first(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
    """Smallest id of each window, for the slices where a document with a
    larger one has it too."""
    parts = [(m["slice"], np.frombuffer(m["hashes"], np.uint64), np.frombuffer(m["least"], np.int64), np.frombuffer(m["last"], np.int64)) for m in messages.to_pylist()]
    unique, least, _ = _ranges(*(np.concatenate([p[k] for p in parts]) for k in (1, 2, 3)))
    out = []
    for slice_, hashes, _, last in parts:
        first = least[np.searchsorted(unique, hashes)]
        later = last > first
        if later.any():
            out.append((slice_, hashes[later].tobytes(), first[later].tobytes()))
    return table(out, _CUTS)


def _later(docs: pa.Table, cuts: pa.Table, window: int) -> dict[int, np.ndarray]:
    """Places of the windows that a document with a smaller id has too, by row."""
    if not len(cuts) or not len(docs):
        return {}
    hashes = np.concatenate([np.frombuffer(h.as_py(), np.uint64) for h in cuts["hashes"]])
    least = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in cuts["least"]])[np.argsort(hashes, kind="stable")]
    known = Members(hashes)
    ids = docs["doc_id"].combine_chunks().fill_null(_LAST).to_numpy()
    places = {}
    for run, words, _, starts, values in _windows(docs["text"], window, window):
        at, found = known.find(values)
        row = words.row[starts[at]] + run.first
        later = ids[row] > least[found]
        row, place = row[later], words.position[starts[at[later]]]
        rows, begins = np.unique(row, return_index=True)
        places |= zip(rows.tolist(), np.split(place, begins[1:]), strict=False)
    return places


def _cut(window: int):
    def cut(key: tuple[pa.Scalar, ...], docs: pa.Table, cuts: pa.Table) -> pa.Table:
        places = _later(docs, cuts, window)
        out = []
        for row, (doc_id, text) in enumerate(zip(docs["doc_id"].to_pylist(), docs["text"], strict=True)):
            words = (text.as_py() or "").encode().split()
            total, kept = len(words), words
            if row in places:
                change = np.zeros(total + 1, np.int64)
                change[places[row]] += 1
                change[places[row] + window] -= 1
                kept = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
            out.append((doc_id, b" ".join(kept).decode(), total, total - len(kept)))
        return table(out, _KEPT)

    return cut


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with
    a smaller ``doc_id``.

    Words are runs of characters other than ASCII white space, taken as they
    are. Windows are judged on the input, not on what is left. Returns
    ``doc_id``, ``text`` (the kept words joined by single spaces), ``n_words``
    and ``n_removed`` for each row. Null texts have no words. Rows without an
    id come after all others; rows with equal ids leave each other alone.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs, count = sliced(docs)
    probes = docs.groupBy("slice").applyInArrow(_probe(window, count), _ddl(_PROBES))
    hits = probes.groupBy("bucket").applyInArrow(_match, _ddl(_HITS))
    found = docs.groupBy("slice").cogroup(hits.groupBy("slice")).applyInArrow(_extend(window, count), _ddl(_FOUND))
    cuts = found.groupBy("bucket").applyInArrow(_first, _ddl(_CUTS))
    return docs.groupBy("slice").cogroup(cuts.groupBy("slice")).applyInArrow(_cut(window), _ddl(_KEPT))
