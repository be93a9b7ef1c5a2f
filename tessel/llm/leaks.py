"""Benchmark passages in documents, found by greedy string tiling.

Every run of ``MIN_TILE`` words that a document shares with a benchmark item is
a seed. Rolling Karp-Rabin hashes find them all in one pass over the text.
Where the seeds could cover enough of an item, the longest match of words not
used yet is marked as a tile, again and again, until none is left. An item that
tiles cover far enough has leaked, in whatever order its parts stand.

The benchmark is broadcast in blocks of bounded size. Documents are never
shuffled: each block adds its findings to the rows as they pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.text import Members, find_words, runs, whole_windows, window_hashes, word_hashes

#: Words of the shortest match that counts.
MIN_TILE = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.6
#: Items with fewer words hold too little to tell a leak from chance.
MIN_ITEM = 8
#: Characters of benchmark text broadcast at once.
BLOCK_CHARS = 8 << 20
_OUTSIDE = np.ones(256, bool)
_OUTSIDE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def greedy_tiles(item_at: np.ndarray, text_at: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Tiles (item position, text position, words) from seeds of ``width``
    words at the given pairs of positions. Longest first; ties go to the
    earliest in the item, then in the text."""
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at = item_at[order], text_at[order]
    fresh = np.flatnonzero((np.diff(item_at, prepend=-2) != 1) | (np.diff(text_at, prepend=-2) != 1))
    sizes = np.diff(np.append(fresh, len(item_at))) + width - 1
    queue = [(-int(n), int(i), int(t)) for n, i, t in zip(sizes, item_at[fresh], text_at[fresh], strict=True)]
    heapq.heapify(queue)
    item_used, text_used, tiles = set(), set(), []
    while queue:
        size, i, t = heapq.heappop(queue)
        free = [k for k in range(-size) if i + k not in item_used and t + k not in text_used]
        if len(free) == -size:
            tiles.append((i, t, -size))
            item_used.update(range(i, i - size))
            text_used.update(range(t, t - size))
            continue
        # Parts still free go back in line, as far as they are long enough.
        start = 0
        for end in range(1, len(free) + 1):
            if end == len(free) or free[end] != free[end - 1] + 1:
                if end - start >= width:
                    heapq.heappush(queue, (start - end, i + free[start], t + free[start]))
                start = end
    return tiles


class Benchmark:
    """Benchmark items with an index of their seeds."""

    def __init__(self, ids: list[int], texts: pa.Array, width: int = MIN_TILE, min_words: int = MIN_ITEM):
        self.ids, self.width = ids, width
        self.words = np.zeros(len(ids), int)
        seeds, items, places = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
        for run in runs(pc.utf8_lower(texts)):
            words = find_words(run, _OUTSIDE)
            self.words[run.first : run.last] = np.diff(words.rows)
            at = whole_windows(words, width)
            at = at[np.diff(words.rows)[words.row[at]] >= min_words]
            seeds.append(window_hashes(word_hashes(run, words), width)[at])
            items.append(words.row[at] + run.first)
            places.append(words.position[at])
        seeds, items, places = map(np.concatenate, (seeds, items, places))
        order = np.argsort(seeds, kind="stable")
        self.item, self.place = items[order], places[order]
        unique, self.begin, self.count = np.unique(seeds[order], return_index=True, return_counts=True)
        self.seeds = Members(unique)

    def leaks(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float]]:
        """(row, item id, share covered) of every leaked item."""
        for run in runs(pc.utf8_lower(texts)):
            words = find_words(run, _OUTSIDE)
            starts = whole_windows(words, self.width)
            hit, seed = self.seeds.find(window_hashes(word_hashes(run, words), self.width)[starts])
            if not len(hit):
                continue
            times = self.count[seed]
            entry = np.repeat(self.begin[seed], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            text_at = np.repeat(starts[hit], times)
            pair = words.row[text_at] * len(self.ids) + self.item[entry]
            order = np.argsort(pair, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
                item_at = self.place[entry[group]]
                row, item = divmod(int(pair[group[0]]), len(self.ids))
                need = coverage * self.words[item]
                # Seeds cover at most the words that lie in one of them.
                if len(np.unique(item_at[:, None] + np.arange(self.width))) < need:
                    continue
                covered = sum(tile[2] for tile in greedy_tiles(item_at, words.position[text_at[group]], self.width))
                if covered >= need:
                    yield run.first + row, self.ids[item], covered / self.words[item]


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Add ``leaks`` to every row of ``docs``: an array of (item_id, coverage)
    by item for the benchmark items that its ``text`` holds.

    Letters are compared without case, punctuation and white space do not
    count. Null and empty texts hold nothing. Items need an ``item_id`` and
    ``MIN_ITEM`` words; repeated items are reported once each. A column named
    ``leaks`` is replaced, all others are kept.
    """
    items = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    kind = "array<struct<item_id:long,coverage:double>>"
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(kind))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").toArrow()
        shared = docs.sparkSession.sparkContext.broadcast((part["item_id"].to_pylist(), part["text"].combine_chunks()))
        docs = docs.mapInArrow(_marker(shared, coverage), docs.schema)
    return docs


def _marker(shared, coverage: float):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(*shared.value)
        for batch in batches:
            leaks = batch["leaks"].to_pylist()
            for row, item, share in benchmark.leaks(batch["text"], coverage):
                leaks[row].append({"item_id": item, "coverage": share})
            leaks = [sorted(x, key=lambda leak: leak["item_id"]) for x in leaks]
            at = batch.schema.get_field_index("leaks")
            yield batch.set_column(at, "leaks", pa.array(leaks, pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))))

    return mark
