"""Personal data in text by aggregating weak labelers.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these spans are always reported. Looser patterns propose further
candidates: national phone numbers, numbers that run into a neighbour,
disguised addresses, IPv6. Labelers (the
strict rule, gazetteers, words nearby, the text around) vote on every candidate
or abstain. Expectation-maximisation estimates each labeler's reliability from
how often it agrees with the others, without any labelled data, and its
posteriors train a span classifier that decides on the loose candidates.

Candidates are summed up by their votes and features before they leave the
executors. There are only so many combinations, so the driver gets a table of
bounded size for any corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.text import extended

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Loose candidates at least this likely to be personal data are reported.
CONFIDENCE = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number only ever begins where its digits begin; saying so keeps long digit strings linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:.])"),
    "card": re.compile(r"(?<![\w.-])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w.-]*[0-9])"),
    "phone": re.compile(r"(?<![\w+.-])(?:\+[0-9]{1,3} )?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w.-]*[0-9])"),
}
_NUMBERS = re.compile(r"[0-9][0-9 ().-]{9,}[0-9]")
_NEAR = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|kontakt|correo|courriel|write|reply)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|client|login|addr)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|master|amex|credit|payment|karte|tarjeta|carte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|tel[eé]fono|t[eé]l[eé]phone)\b"),
}
#: Common top-level domains and the first digits of payment card networks.
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es uk eu us ca mx ar cl co br it nl ch at be".split())
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65", "35", "36")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield Span("email", start, done)
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns: leftmost and without overlap in each kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(Span("phone", *m.span()))
    return spans


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Further candidates, apart from every strict span."""
    found = []
    if any(at in text for at in ("at)", "at]", "AT)", "AT]")):
        found += [("email", m) for m in _LOOSE["email"].finditer(text)]
    if text.count(":") >= 7:
        found += [("ip", m) for m in _LOOSE["ip"].finditer(text)]
    for run in _NUMBERS.finditer(text):
        # A sign and a bracket may stand before the first digit.
        part = max(0, run.start() - 2), run.end()
        found += [("card", m) for m in _LOOSE["card"].finditer(text, *part) if luhn(re.sub("[ -]", "", m[0]))]
        found += [("phone", m) for m in _LOOSE["phone"].finditer(text, *part)]
    spans = [Span(kind, *m.span()) for kind, m in found]
    return [x for x in spans if not any(s.start < x.end and x.start < s.end for s in strict)]


def votes(text: str, span: Span, strict: bool) -> tuple[int, ...]:
    """1 for personal data, -1 against, 0 for no opinion: strict rule,
    gazetteer, words nearby, text around, and spread of the digits."""
    kind, start, end = span
    inner = text[start:end]
    digits = "".join(c for c in inner if c in "0123456789")
    if kind == "email":
        known = 1 if re.split(r"[^A-Za-z0-9]+", inner)[-1].lower() in TOP_DOMAINS else -1
    elif kind == "card":
        known = 1 if digits.startswith(CARD_PREFIXES) else -1
    elif kind == "phone":
        known = 0 if inner[0] == "+" else 1 if digits[0] not in "01" and digits[3] not in "01" else -1
    else:
        known = -1 if inner.startswith(("0.", "127.", "255.")) else 0
    before, after = text[max(0, start - 40) : start], text[end : end + 15]
    near = 1 if _NEAR[kind].search(before) or _NEAR[kind].search(after) else 0
    glued = before[-1:].isalnum() or after[:1].isalnum()
    spread = 0 if kind == "email" else 1 if len(set(digits)) > 3 else -1
    return int(strict), known, near, -1 if glued else 1, spread


def features(text: str, span: Span) -> tuple[int, ...]:
    """What the classifier sees of a span itself."""
    inner = text[span.start : span.end]
    return (
        KINDS.index(span.kind),
        min(3, (span.end - span.start) // 8),
        min(3, sum(not c.isalnum() for c in inner)),
        int(inner[0] in "+("),
        int(text[span.start - 1 : span.start].isspace() or span.start == 0),
    )


_LEVELS = (len(KINDS), 4, 4, 2, 2)


def _one_hot(rows: np.ndarray) -> np.ndarray:
    """Features as indicators, each also crossed with the kind."""
    parts = [np.eye(len(KINDS))[rows[:, 0]]]
    parts += [np.eye(len(KINDS) * n)[rows[:, 0] * n + rows[:, k]] for k, n in enumerate(_LEVELS) if k]
    return np.hstack(parts)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of each vote pattern (rows; values -1, 0, 1) by
    expectation-maximisation over labelers that err independently."""
    posterior = np.clip(0.5 + 0.15 * votes.sum(1), 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((2, len(votes)))
        for side, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            total = weight.sum()
            log[side] = np.log((total + 1) / (counts.sum() + 2))
            for labeler in votes.T:
                # One pseudo-count for each outcome, two where the labeler is right, keep its meaning.
                prior = {-1: 2 - side, 0: 1, 1: 1 + side}
                for vote in (-1, 0, 1):
                    share = (weight[labeler == vote].sum() + prior[vote]) / (total + 4)
                    log[side][labeler == vote] += np.log(share)
        posterior = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return posterior


@dataclass
class SpanModel:
    """Logistic weights over span features; without evidence nothing passes."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(sum((len(KINDS), *(len(KINDS) * n for n in _LEVELS[1:])))))
    offset: float = -10.0

    def probability(self, rows: list[tuple[int, ...]]) -> np.ndarray:
        return 1 / (1 + np.exp(-(_one_hot(np.array(rows)) @ self.weights + self.offset)))


def fit(votes: np.ndarray, features: np.ndarray, counts: np.ndarray, rounds: int = 500) -> SpanModel:
    """Train the classifier on the labelers' posteriors."""
    if not len(counts):
        return SpanModel()
    target, seen = estimate(votes, counts), _one_hot(features)
    model, share = SpanModel(offset=0.0), counts / counts.sum()
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-(seen @ model.weights + model.offset))) - target) * share
        model.weights = model.weights - 2.0 * (seen.T @ error + 1e-5 * model.weights)
        model.offset -= 2.0 * error.sum()
    return model


def train(docs: DataFrame) -> SpanModel:
    """Fit on the candidates of every text in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, int] = {}
            for text in batch["text"]:
                text = text.as_py() or ""
                strict = strict_spans(text)
                for spans, sure in ((strict, True), (loose_spans(text, strict), False)):
                    for span in spans:
                        key = ",".join(map(str, (*votes(text, span, sure), *features(text, span))))
                        found[key] = found.get(key, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["pattern", "n"])

    rows = docs.select("text").mapInArrow(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    table = np.array([[int(x) for x in r.pattern.split(",")] for r in rows], int).reshape(-1, 5 + len(_LEVELS))
    return fit(table[:, :5], table[:, 5:], np.array([r.n for r in rows], float))


def find(docs: DataFrame, model: SpanModel, confidence: float = CONFIDENCE) -> DataFrame:
    """Add the spans of personal data to every row of ``docs``.

    New columns ``strict_spans`` (from the strict patterns) and ``spans`` (all)
    are arrays of (kind, start, end) in code points, end exclusive, ordered by
    start and then kind. Null text counts as empty. Columns of these names are
    replaced, all others are kept.
    """
    docs = docs.drop("strict_spans", "spans")
    item = "array<struct<kind:string,start:int,end:int>>"

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = lambda s: (s.start, KINDS.index(s.kind), s.end)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            base, every = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                strict = strict_spans(text)
                loose = loose_spans(text, strict)
                if loose:
                    likely = model.probability([features(text, s) for s in loose]) >= confidence
                    loose = [s for s, yes in zip(loose, likely, strict=True) if yes]
                base.append([s._asdict() for s in sorted(strict, key=order)])
                every.append([s._asdict() for s in sorted(strict + loose, key=order)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base, kind), pa.array(every, kind)], names=[*batch.schema.names, "strict_spans", "spans"])

    return docs.mapInArrow(mark, extended(docs.schema, f"strict_spans {item}, spans {item}"))
