"""Spelling variants: words one letter apart, and the common form of each.

Within a block of the vocabulary, one bit per word tells for every position and
letter whether the word has that letter there. A word is looked up by moving
along its letters: one set holds the words equal so far, three more those that
differ by one replaced, deleted or inserted letter. A step combines the sets
with those of the next letter at the same and at shifted positions, 64 words
at a time, so no pair of words is ever compared by itself.

Words one letter apart agree in their first or in their last letters, half as
many as the shortest word has. So blocks are made by either end, and the size of
a block stays bounded as the vocabulary grows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessel.llm.groups import lookup, stored

#: Latin letters; the range also holds the signs for times and divided by.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: How much more frequent than a word its common form is at least.
FORM_RATIO = 5
#: Words in a block on average, and about as many in one part of a large block.
BLOCK_WORDS = 2048
INDEX_WORDS = 1 << 15
#: Different words that a counting task holds.
COUNTED_WORDS = 500_000


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every word of ``min_length`` letters or more in the column ``text``, with
    the number of its occurrences ``n``. A to Z count as lower case."""
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                # Lower-casing bytes leaves all letters but A to Z.
                found.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bits(marks: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    return np.packbits(np.pad(marks, ((0, 0), (0, -marks.shape[1] % 64))), axis=1, bitorder="little").view(np.uint64)


class PositionIndex:
    """For words of nearly equal length: which have a letter at a position."""

    def __init__(self, codes: np.ndarray):
        """``codes`` has a row of letter codes per word, padded with 0."""
        self.letters, self.sets = [], []
        for column in codes.T:
            letters = np.unique(column)
            self.letters.append(letters)
            # The last row is for letters that no word has here.
            self.sets.append(_bits(np.vstack([column == letters[:, None], np.zeros((1, len(column)), bool)])))
        lengths = (codes > 0).sum(1)
        self.of_length = lambda n: _bits((lengths == n)[None])

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter the set of words that have it at ``position``."""
        known = self.letters[position]
        at = np.searchsorted(known, letters)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != letters)] = len(known)
        return self.sets[position][at]

    def near(self, words: np.ndarray) -> np.ndarray:
        """For each row of letter codes, all of one length, the set of words
        that differ by one replaced, deleted or inserted letter."""
        length = words.shape[1]
        equal = np.full((len(words), self.sets[0].shape[1]), ~np.uint64(0))
        replaced, deleted, inserted = (np.zeros_like(equal) for _ in range(3))
        for i, letters in enumerate(words.T):
            here = self.having(i, letters)
            replaced = replaced & here | equal & ~here
            deleted = equal | (deleted & self.having(i - 1, letters) if i else 0)
            inserted = (inserted | equal) & self.having(i + 1, letters)
            equal = equal & here
        return replaced & self.of_length(length) | deleted & self.of_length(length - 1) | (inserted | equal) & self.of_length(length + 1)


def _codes(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)


def _search(half: int):
    """Looks up all words of a block. A pair that both ends bring together
    counts in the block of the first letters."""

    def search(block: pa.Table) -> pa.Table:
        words, counts = np.array(block["word"].to_pylist(), object), block["n"].to_numpy()
        lengths = np.array([len(w) for w in words])
        starts = np.unique([w[:half] for w in words], return_inverse=True)[1]
        by_start = block["end"][0].as_py() == 0
        asks, indexed = block["asked"].to_numpy(), block["indexed"].to_numpy()
        out = []
        for length in np.unique(lengths):
            asked = np.flatnonzero(asks & (lengths == length))
            others = np.flatnonzero(indexed & (abs(lengths - length) <= 1))
            if not len(asked) or not len(others):
                continue
            index = PositionIndex(_codes(words[others].tolist(), length + 1))
            step = max(1, (1 << 24) // len(others))
            for at in range(0, len(asked), step):
                some = asked[at : at + step]
                found = index.near(_codes(words[some].tolist(), length))
                row, word = np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little", count=len(others)))
                row, word = some[row], others[word]
                right = (starts[row] == starts[word]) == by_start
                row, word = row[right], word[right]
                order = np.lexsort((words[word].astype(str), -counts[word], row))
                rows, first, times = np.unique(row[order], return_index=True, return_counts=True)
                best = word[order[first]]
                out += zip(words[rows], times.tolist(), words[best], counts[best].tolist(), strict=True)
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.table({name: pa.array(c, t) for name, c, t in zip(("word", "n_near", "form", "form_n"), columns, (pa.string(), pa.int64()) * 2, strict=True)})

    return search


def nearest_forms(vocabulary: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """For each ``word`` of a vocabulary (unique, with count ``n``) that has
    words one letter apart: their number ``n_near``, and ``form`` and ``form_n``,
    the most frequent of them (of equal ones the first in code-point order)."""
    half = min_length // 2
    blocks = max(1, vocabulary.count() * 2 // BLOCK_WORDS)
    ends = F.explode(F.array(*(F.struct(F.lit(i).alias("end"), part.alias("part")) for i, part in enumerate((F.left("word", F.lit(half)), F.right("word", F.lit(half)))))))
    placed = vocabulary.select("word", "n", ends.alias("at")).select("word", "n", "at.end", F.pmod(F.xxhash64("at.part"), F.lit(blocks)).alias("block"))
    # A large block becomes a grid: its words are dealt into parts, and each part is looked up in each.
    parts = placed.groupBy("end", "block").agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word", F.lit(1)), F.col("parts")).cast("int")
    every = lambda cell: F.transform(F.sequence(F.lit(0), F.col("parts") - 1), cell)
    cells = F.array_union(
        every(lambda i: F.struct(F.col("own").alias("row"), i.alias("column"))), every(lambda i: F.struct(i.alias("row"), F.col("own").alias("column")))
    )
    dealt = placed.join(parts, ["end", "block"]).withColumn("own", own).withColumn("cell", F.explode(cells))
    roles = [(F.col(f"cell.{side}") == F.col("own")).alias(name) for side, name in (("row", "asked"), ("column", "indexed"))]
    found = dealt.select("word", "n", "end", "block", "cell", *roles).groupBy("end", "block", "cell").applyInArrow(_search(half), "word string, n_near long, form string, form_n long")
    first = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select("word", "n_near", "first.form", (-F.col("first.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last. Every round doubles the
    number of forms passed."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = lookup(reached, further, ["root"], "left")
        if moved.where("next is not null").isEmpty():
            return reached
        reached = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_spellings(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The vocabulary of a column ``text`` with the common form of each word.

    Words are runs of ``LETTERS`` with A to Z in lower case, of at least
    ``min_length`` letters and ``min_count`` occurrences in all texts together.
    Returns ``word``, its occurrences ``n``, ``n_near`` (words that differ by
    one inserted, deleted or replaced letter), ``form`` and ``form_n``: the most
    frequent of those, if it is at least ``ratio`` times as frequent as the word,
    else null; and ``root``, the last word reached by following forms, which is
    the word itself if it has none. Ties go to the first in code-point order.
    Null and empty texts have no words, and without words there are no rows.
    Repeated rows count each time; other columns are ignored.
    """
    vocabulary = stored(count_words(docs, min_length).where(F.col("n") >= min_count), "vocabulary")
    near = nearest_forms(vocabulary, min_length)
    common: Column = F.col("form_n") >= ratio * F.col("n")
    found = stored(
        vocabulary.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")),
        "spellings",
    )
    return found.join(_roots(found.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
