"""Toxicity scores from a convolutional text classifier written in NumPy.

Words are embedded through hashed features: the word itself and its first four
and five bytes, which inflected and compound forms share. Filters over one, two
and three words run over the whole text, their maxima feed a logistic output.
Raw outputs are then stretched so that the best threshold of each language lies
at the same score. The language is guessed from the text, never read from a
column, and is used for that threshold alone.

The model is fitted on all labelled documents and has a fixed size. It learns in
turns: every task goes on from the same model with the documents it has, and the
mean of their models starts the next turn. Every text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm import language
from tessel.llm.groups import stored
from tessel.llm.text import CACHED_BYTES, Run, extended, find_words, hash_ranges, runs

#: Turns of learning. Each takes its share of the documents, if every share has
#: so many; of fewer documents, each is learned from in several turns.
TURNS, TURN_DOCS = 4, 5000
#: Scores from here on are taken as toxic, in every language.
THRESHOLD = 0.3
FEATURES = 1 << 15
WIDTHS = (1, 2, 3)
PREFIXES = (4, 5)
_SIZE, _FILTERS, _PAD = 16, 8, max(WIDTHS) - 1
#: Pieces in which models are averaged, and steps of raw outputs when thresholds are chosen.
_BLOCKS, _STEPS = 64, 5000
#: Bits that tell which ids may have a label: a table of 4 MB at most, whatever the number of labels.
_ID_BITS = 1 << 25
_OUTSIDE = np.ones(256, bool)
_OUTSIDE[[*range(97, 123), *range(128, 256)]] = False


def word_features(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words of a run, and where texts begin. After
    each text come words without features (number ``FEATURES``)."""
    words = find_words(run, _OUTSIDE)
    rows = len(words.rows) - 1
    out = np.full((len(words.row) + _PAD * rows, 1 + len(PREFIXES)), FEATURES, np.int32)
    at = np.arange(len(words.row)) + _PAD * words.row
    for k, end in enumerate([words.end, *(np.minimum(words.end, words.start + n) for n in PREFIXES)]):
        out[at, k] = (hash_ranges(run.data, words.start, end) + np.uint64(k)) % np.uint64(FEATURES)
    return out, words.rows[:-1] + _PAD * np.arange(rows)


@dataclass
class Classifier:
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: list[np.ndarray]
    out: np.ndarray
    offset: float
    languages: language.LanguageModel | None = None
    thresholds: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    def convolve(self, features: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        embedded = self.embedding[features[:, 0]]
        for k in range(1, features.shape[1]):
            embedded += self.embedding[features[:, k]]
        maps = []
        for width, weights, bias in zip(WIDTHS, self.filters, self.bias, strict=True):
            z = embedded @ weights[0] + bias
            for k in range(1, width):
                z[:-k] += embedded[k:] @ weights[k]
            maps.append(z)
        return embedded, maps

    def raw(self, texts: pa.Array) -> np.ndarray:
        """Output for every text before the threshold of its language."""
        out = np.zeros(len(texts))
        for run in runs(pc.utf8_lower(texts), CACHED_BYTES):
            features, begins = word_features(run)
            _, maps = self.convolve(features)
            pooled = np.hstack([np.maximum.reduceat(z, begins, axis=0) for z in maps])
            out[run.first : run.last] = np.maximum(pooled, 0) @ self.out + self.offset
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1, with every language's threshold at ``THRESHOLD``."""
        raw = self.raw(texts)
        at = self.thresholds[self.languages.predict(texts)[0]] if self.languages else self.thresholds[0]
        return np.where(raw < at, raw / at * THRESHOLD, THRESHOLD + (raw - at) / (1 - at) * (1 - THRESHOLD))


@dataclass
class Learner:
    """A model with what learning needs: per-parameter sums of squared gradients."""

    model: Classifier
    speed: list[np.ndarray]
    pace: np.ndarray

    @classmethod
    def new(cls, odds: np.ndarray, share: float, seed: int = 7) -> Learner:
        """Starts from each feature's own evidence. It is the first coordinate
        of the embedding, and half of the filters read it."""
        rng = np.random.default_rng(seed)
        scale = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        model = Classifier(0.3 * scale(FEATURES + 1, _SIZE), [scale(w, _SIZE, _FILTERS) for w in WIDTHS], [np.zeros(_FILTERS, np.float32) for _ in WIDTHS], np.abs(scale(_FILTERS * len(WIDTHS))), float(np.log(share / (1 - share))))
        model.embedding[:, 0] = odds
        model.embedding[FEATURES] = 0
        for weights in model.filters:
            weights[0, 0, : _FILTERS // 2] = np.abs(weights[0, 0, : _FILTERS // 2]) + 0.1
        dense = [*model.filters, *model.bias, model.out]
        return cls(model, [np.full_like(x, 1e-6) for x in dense], np.full(FEATURES + 1, 1e-6, np.float32))

    def learn(self, texts: pa.Array, toxic: np.ndarray, rng: np.random.Generator) -> None:
        dense = [*self.model.filters, *self.model.bias, self.model.out]
        for run in runs(pc.utf8_lower(texts), 8 * CACHED_BYTES):
            features, begins = word_features(run)
            docs, labels = np.split(features, begins[1:]), toxic[run.first : run.last]
            order = rng.permutation(len(docs))
            for at in range(0, len(order), 32):
                _step(self.model, [docs[i] for i in order[at : at + 32]], labels[order[at : at + 32]], dense, self.speed, self.pace)

    def _arrays(self) -> list[np.ndarray]:
        return [self.model.embedding, *self.model.filters, *self.model.bias, self.model.out, *self.speed, self.pace]

    def numbers(self) -> np.ndarray:
        return np.concatenate([[self.model.offset], *(x.ravel() for x in self._arrays())]).astype(np.float32)

    def take(self, numbers: np.ndarray) -> None:
        """Replace all parameters by ``numbers``, in the order of that method."""
        self.model.offset, at = float(numbers[0]), 1
        for x in self._arrays():
            x[:] = numbers[at : at + x.size].reshape(x.shape)
            at += x.size


def with_known_id(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``doc_id`` is not in ``known``.

    Rows stay where they are. So a join that follows need not move the texts of
    documents that find nothing there.
    """
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(_ID_BITS))
    bucket, position = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    maps = known.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    found = docs.withColumn("_bucket", bucket).join(F.broadcast(maps), "_bucket")
    return found.where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*docs.columns)


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``lang`` and ``toxic`` of all documents that have a text and a label."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", "text", "lang")
    return with_known_id(texts, known).join(known, "doc_id")


def _log_odds(rows: DataFrame, share: float) -> np.ndarray:
    """How much more often a feature's documents are toxic than others."""
    kinds, size = 1 + len(PREFIXES), FEATURES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, kinds * size), np.int64)
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for run in runs(pc.utf8_lower(batch["text"]), CACHED_BYTES):
                features, begins = word_features(run)
                row = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(features)))
                for k in range(kinds):
                    pairs = np.unique(row * size + features[:, k])
                    label = toxic[run.first + pairs // size]
                    for i in (0, 1):
                        seen[i] += np.bincount(k * size + pairs[label == i] % size, minlength=kinds * size)
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], names=["feature", "miss", "hit"])

    sums = rows.select("text", "toxic").mapInArrow(count, "feature long, miss long, hit long").groupBy("feature").agg(F.sum("miss").alias("miss"), F.sum("hit").alias("hit")).toArrow()
    miss, hit = sums["miss"].to_numpy(), sums["hit"].to_numpy()
    seen = np.full(kinds * size, -np.inf)
    seen[sums["feature"].to_numpy()] = np.log((hit + 3 * share) / (miss + 3 * (1 - share)) * (1 - share) / share)
    # A feature number that no document has says nothing; others are raised to 0 at least.
    odds = np.maximum(seen.reshape(kinds, size).max(0), 0)
    odds[FEATURES] = 0
    return odds


def _turn(rows: DataFrame, learner: Learner, seed: int) -> None:
    """Let every task go on from ``learner`` with its documents, and take the
    mean of what they learned, weighted by their documents."""
    shared = rows.sparkSession.sparkContext.broadcast(learner)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, docs, rng = deepcopy(shared.value), 0, np.random.default_rng(seed)
        for batch in batches:
            own.learn(batch["text"], batch["toxic"].to_numpy(), rng)
            docs += len(batch)
        if docs:
            blocks = [x.tobytes() for x in np.array_split(own.numbers(), _BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array([docs] * _BLOCKS), pa.array(blocks)], names=["block", "docs", "numbers"])

    def mean(key: tuple[pa.Scalar, ...], models: pa.Table) -> pa.Table:
        numbers = [np.frombuffer(x.as_py(), np.float32) for x in models["numbers"]]
        average = np.average(numbers, axis=0, weights=models["docs"].to_numpy()).astype(np.float32)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "numbers": [average.tobytes()]})

    learned = rows.select("text", "toxic").mapInArrow(learn, "block int, docs long, numbers binary")
    blocks = learned.groupBy("block").applyInArrow(mean, "block int, numbers binary").toArrow().sort_by("block")
    if len(blocks):
        learner.take(np.frombuffer(b"".join(blocks["numbers"].to_pylist()), np.float32))


def _step(model: Classifier, docs: list[np.ndarray], toxic: np.ndarray, dense: list, speed: list, pace: np.ndarray, rate: float = 0.03) -> None:
    """One descent step with per-parameter rates. Gradients pass only through
    the places of the maxima."""
    features = np.vstack(docs)
    begins = np.cumsum([0, *map(len, docs)])
    embedded, maps = model.convolve(features)
    places = [np.array([z[a:b].argmax(0) + a for a, b in zip(begins, begins[1:])]) for z in maps]
    pooled = np.hstack([np.take_along_axis(z, p, 0) for z, p in zip(maps, places, strict=True)])
    hidden = np.maximum(pooled, 0)
    error = 1 / (1 + np.exp(-np.clip(hidden @ model.out + model.offset, -30, 30))) - toxic
    error /= len(docs)
    back = error[:, None] * model.out * (pooled > 0)
    gradients, moved, pulls = [], [], []
    for i, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
        part = back[:, i * _FILTERS : (i + 1) * _FILTERS]
        gradient = np.zeros_like(model.filters[i])
        for k in range(width):
            word = np.minimum(place + k, len(embedded) - 1)
            gradient[k] = np.einsum("df,dfe->ef", part, embedded[word])
            moved.append(features[word].reshape(-1, features.shape[1]))
            pulls.append((part[:, :, None] * model.filters[i][k].T).reshape(-1, _SIZE))
        gradients.append(gradient)
    gradients += [back[:, i * _FILTERS : (i + 1) * _FILTERS].sum(0) for i in range(len(WIDTHS))]
    gradients.append(hidden.T @ error + 1e-4 * model.out)
    for values, gradient, seen in zip(dense, gradients, speed, strict=True):
        seen += gradient**2
        values -= (rate * gradient / np.sqrt(seen)).astype(values.dtype)
    model.offset -= rate * float(error.sum())
    moved, pulls = np.vstack(moved), np.vstack(pulls)
    used, where = np.unique(moved, return_inverse=True)
    total = np.zeros((len(used), _SIZE), np.float32)
    for k in range(moved.shape[1]):
        np.add.at(total, where.reshape(moved.shape)[:, k], pulls)
    pace[used] += (total**2).mean(1)
    model.embedding[used] -= rate * total / np.sqrt(pace[used])[:, None]
    model.embedding[FEATURES] = 0


def _best_threshold(docs: np.ndarray, hits: np.ndarray) -> float:
    """Midway between the neighbouring outputs where the F1 score is highest.
    Both arrays count by step of output: all documents, and toxic ones."""
    steps = np.flatnonzero(docs)[::-1]
    found = np.cumsum(hits[steps])
    f1 = 2 * found / (np.cumsum(docs[steps]) + max(hits.sum(), 1))
    cut = int(f1.argmax())
    below = steps[cut + 1] + 0.5 if cut + 1 < len(steps) else 0.0
    return float(np.clip((steps[cut] + 0.5 + below) / 2 / _STEPS, 0.02, 0.98))


def _thresholds(rows: DataFrame, model: Classifier) -> np.ndarray:
    """Best threshold of each language that the model tells apart."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            languages = shared.value.languages
            found = languages.predict(batch["text"])[0] if languages else np.zeros(len(batch), np.int64)
            step = np.minimum(shared.value.raw(batch["text"]) * _STEPS, _STEPS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(step), batch["toxic"]], names=["language", "step", "toxic"])

    counts = rows.select("text", "toxic").mapInArrow(rate, "language long, step long, toxic int").groupBy("language", "step").agg(F.count("*").alias("docs"), F.sum("toxic").alias("hits")).toArrow()
    seen = np.zeros((2, len(model.languages.languages) if model.languages else 1, _STEPS), np.int64)
    for i, name in enumerate(("docs", "hits")):
        seen[i, counts["language"].to_numpy(), counts["step"].to_numpy()] = counts[name].to_numpy()
    common = _best_threshold(*seen.sum(1))
    # A language with few toxic texts keeps the common threshold.
    return np.array([_best_threshold(docs, hits) if hits.sum() >= 20 else common for docs, hits in zip(*seen, strict=True)])


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on documents (``doc_id``, ``text``, ``lang``) with ``labels``
    (``doc_id``, ``toxic``: 0 or 1).

    All of them are used. Rows without text or label are left out, an id with
    several labels is toxic if one of them says so, and a missing ``lang`` only
    keeps the row from teaching languages. Without texts of both classes the
    model scores every text 0.
    """
    rows = stored(labelled(docs, labels), "labelled", "zstd")
    n, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not n or toxic in (0, n):
        learner = Learner.new(np.zeros(FEATURES + 1), 0.5)
        learner.model.out[:], learner.model.offset = 0, -30.0
        return learner.model
    learner = Learner.new(_log_odds(rows, toxic / n), toxic / n)
    shares = max(1, min(TURNS, n // TURN_DOCS))
    for turn in range(TURNS):
        _turn(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(shares)) == turn % shares), learner, turn)
    model = learner.model
    languages = language.train(rows)
    model.languages = languages if languages.languages else None
    model.thresholds = _thresholds(rows, model)
    return model


def score(docs: DataFrame, model: Classifier, column: str = "score") -> DataFrame:
    """Add a score (0 to 1, higher is more likely toxic) to every row.

    Reads only ``text``; null counts as empty. A column that has the name of
    the new one is replaced, all others are kept.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            scores = shared.value.score(texts) if len(texts) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, column])

    return docs.mapInArrow(rate, extended(docs.schema, f"{column} double"))
