"""Passages that repeat one phrase over and over, found and collapsed.

A run is a stretch of consecutive words in which words ``period`` apart are
equal and that no neighbouring word extends. Every stretch of 1, 2, 4, 8 ...
words of a document gets a name that equal stretches share, made from the names
of its halves: a dictionary of basic factors. Occurrences of a stretch that
follow each other at one distance, no longer than the stretch itself, form an
arithmetic progression whose step is the period of a run. Neighbouring places
that propose the same step belong to one run, so joining them extends it to its
full length and yields it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessel.llm.text import CACHED_BYTES, find_words, mix, runs, word_hashes

#: A run has at least this many words, and this many times its period.
MIN_WORDS = 6
MIN_REPEATS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_KEPT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("runs", _RUN)])


def find_runs(values: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Runs in a sequence as rows of (start, length, period), in order of start
    and period.

    Several documents may follow each other in ``values`` if they share no
    value; ``longest`` is the length of the longest one. ``min_repeats`` must be
    3 or more: only then does every run hold a progression of its own period.
    """
    found = [np.zeros((0, 3), np.int64)]
    at, key, size = np.arange(len(values)), values, 1
    while len(at) and (size // 2 + 1) * min_repeats <= longest:
        order = np.argsort(key, kind="stable")
        place, key = at[order], key[order]
        same = key[1:] == key[:-1]
        # Distance to the next occurrence, where it is a period of this size.
        gap = np.diff(place) * same
        near = np.flatnonzero((gap > size // 2) & (gap <= size))
        first, step = place[near], gap[near]
        order = np.argsort(first)
        first, step = first[order], step[order]
        begins = np.flatnonzero((np.diff(first, prepend=-2) != 1) | (np.diff(step, prepend=0) != 0))
        ends = np.append(begins[1:], len(first)) - 1
        if len(first):
            period = step[begins]
            length = first[ends] - first[begins] + size + period
            whole = length >= np.maximum(min_words, min_repeats * period)
            found.append(np.column_stack([first[begins], length, period])[whole])
        # Only stretches that occur again can be halves of longer ones that do.
        again = np.append(same, False) | np.append(False, same)
        name = np.full(len(values) + size, -1)
        name[place[again]] = np.cumsum(np.append(True, ~same))[again]
        at = np.flatnonzero((name[: len(values)] >= 0) & (name[size:] >= 0))
        key = name[at] * (len(values) + 1) + name[at + size]
        size *= 2
    out = np.concatenate(found)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _keep(n_words: int, found: np.ndarray) -> np.ndarray:
    """Marks the words that lie in no run after its first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def collapse(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Reduce every run of repeated words to its first period.

    Words are runs of characters other than ASCII white space, taken as they
    are. Returns for each row ``doc_id``, ``text`` (the kept words joined by
    single spaces), ``n_words`` before, and ``runs`` (see ``RUNS``), numbered
    in words from 0. Null and empty texts have no words and no runs. Runs may
    overlap; a word that is in any of them after its first period goes. Rows
    without an id and repeated rows are handled like all others, columns other
    than ``doc_id`` and ``text`` are ignored.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch["text"], CACHED_BYTES):
                words = find_words(run)
                # Equal words of different documents get different values.
                values = mix(word_hashes(run, words) + words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                sizes = np.diff(words.rows)
                found = find_runs(values, int(sizes.max()), min_words, min_repeats)
                cuts = np.searchsorted(found[:, 0], words.rows)
                texts, listed = [], []
                for row, text in enumerate(batch["text"].slice(run.first, run.last - run.first)):
                    kept = (text.as_py() or "").encode().split()
                    own = found[cuts[row] : cuts[row + 1]] - [words.rows[row], 0, 0]
                    if len(own):
                        kept = compress(kept, _keep(len(kept), own).tolist())
                    texts.append(b" ".join(kept).decode())
                    listed.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()])
                ids = batch["doc_id"].slice(run.first, run.last - run.first)
                yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(listed, _RUN)], schema=_KEPT)

    return docs.select("doc_id", "text").mapInArrow(reduce, f"doc_id long, text string, n_words long, runs {RUNS}")
