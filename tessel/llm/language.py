"""Language identification by naive Bayes over hashed character n-grams.

Training counts n-grams of every labelled text in one pass: tasks add up their
own counts per language, and Spark sums those. The matrix of log-probabilities
has a fixed number of rows and one column per language, so it can be broadcast
for any corpus. Scoring is the product of a batch's sparse n-gram counts with
that matrix, done in NumPy by gathering and adding its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.text import CACHED_BYTES, extended, runs

BUCKETS = 1 << 15
ORDERS = (2, 3)
#: More distinct labels than this are not a set of languages.
MAX_LANGUAGES = 1000
UNDETERMINED = "und"


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of texts, each ended by two zeros, with
    everything but letters as spaces; and where texts begin."""
    codes = np.frombuffer(data.tobytes().decode("utf-8").lower().encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(codes == 0)[1::2]
    plain = (codes > 127) | (codes >= 97) & (codes <= 122) | (codes == 0)
    return np.where(plain, codes, np.uint32(32)), np.concatenate([[0], ends + 1])


def gram_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For each run of texts: its first row, where rows begin, and the bucket
    of the n-gram at every position, one array per order."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\0", " ")
    ended = pc.binary_join_element_wise(texts, pa.scalar("\0\0", pa.large_string()), pa.scalar("", pa.large_string()))
    for run in runs(ended, CACHED_BYTES):
        codes, begins = _grams(run.data)
        out = []
        for order in ORDERS:
            mixed = np.full(len(codes), order, np.uint32)
            for k in range(order):
                mixed[: len(codes) - k] = (mixed[: len(codes) - k] ^ codes[k:]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            # A gram of white space or past the end says nothing: bucket 0 is kept for it.
            bucket = (mixed >> np.uint32(3)) % np.uint32(BUCKETS - 1) + np.uint32(1)
            bucket[(codes == 0) | (codes == 32) & (np.roll(codes, -1) <= 32)] = 0
            out.append(bucket)
        yield run.first, begins, out


@dataclass
class LanguageModel:
    """``weights[language, bucket]`` are log-probabilities; bucket 0 weighs
    nothing. ``prior`` holds the languages' log-shares of the training texts."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray, texts: np.ndarray, smoothing: float = 0.5):
        counts = counts.astype(float).copy()
        counts[:, 0] = 0
        share = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * BUCKETS)
        weights = np.log(share)
        weights[:, 0] = 0
        return cls(languages, weights, np.log(texts / texts.sum()) if len(texts) else texts)

    def log_scores(self, texts: pa.Array) -> np.ndarray:
        """Log-joint of every text (rows) with every language (columns)."""
        out = np.tile(self.prior, (len(texts), 1))
        for first, begins, orders in gram_runs(texts):
            rows = len(begins) - 1
            for bucket in orders:
                for k in range(len(self.languages)):
                    out[first : first + rows, k] += np.add.reduceat(self.weights[k][bucket], begins[:-1])
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language of every text (as an index; ties go to the
        first) and its posterior probability."""
        scores = self.log_scores(texts)
        best = scores.argmax(1)
        return best, 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)


def count_grams(texts: pa.Array, labels: np.ndarray, counts: np.ndarray) -> None:
    """Add the n-grams of texts to the row of ``counts`` that each label names."""
    for first, begins, orders in gram_runs(texts):
        row = np.repeat(labels[first : first + len(begins) - 1], np.diff(begins))
        for bucket in orders:
            counts += np.bincount(row * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)


def train(docs: DataFrame) -> LanguageModel:
    """Fit on all rows of ``docs`` that have ``text`` and ``lang``.

    Repeated rows count as often as they occur. Without any such row the model
    has no languages and predicts ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        counts, texts = np.zeros((0, BUCKETS), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            coded = batch["lang"].dictionary_encode()
            names += [x for x in coded.dictionary.to_pylist() if x not in names]
            if len(names) > MAX_LANGUAGES:
                raise ValueError(f"more than {MAX_LANGUAGES} languages in column lang")
            place = np.array([names.index(x) for x in coded.dictionary.to_pylist()])
            counts = np.vstack([counts, np.zeros((len(names) - len(counts), BUCKETS), np.int64)])
            texts = np.append(texts, np.zeros(len(names) - len(texts), np.int64))
            labels = place[coded.indices.to_numpy()]
            count_grams(batch["text"], labels, counts)
            np.add.at(texts, labels, 1)
        for i, name in enumerate(names):
            # Bucket 0 is free: it carries the number of texts.
            counts[i, 0] = texts[i]
            used = np.flatnonzero(counts[i])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used)), pa.array(used.astype(np.int32)), pa.array(counts[i, used])],
                names=["lang", "bucket", "n"],
            )

    labelled = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sums = (
        labelled.mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    coded = sums["lang"].combine_chunks().dictionary_encode()
    names = sorted(coded.dictionary.to_pylist())
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column lang")
    counts = np.zeros((len(names), BUCKETS), np.int64)
    place = np.array([names.index(x) for x in coded.dictionary.to_pylist()], int)
    counts[place[coded.indices.to_numpy()], sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return LanguageModel.from_counts(names, counts, counts[:, 0])


def has_letter(texts: pa.Array) -> pa.Array:
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior, 0 to 1) to ``docs``.

    Reads only column ``text``. A text that is null or has no letter is
    ``und`` with score 0. Columns of these names are replaced, all others
    kept, and every row is returned.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            known = has_letter(batch["text"]).to_numpy(zero_copy_only=False) & bool(model.languages)
            names, scores = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if known.any():
                best, score = model.predict(batch["text"].filter(pa.array(known)))
                names[known] = np.array(model.languages, object)[best]
                scores[known] = score
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(label, extended(docs.schema, "lang_pred string, score double"))
