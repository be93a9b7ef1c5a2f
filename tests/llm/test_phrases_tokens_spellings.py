"""Repeated phrases, token files and spelling variants against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from tessel.llm import periods, spellings, token_files
from tessel.llm.byte_tokenizer import ByteTokenizer

DOCS = "doc_id long, text string, n_words string, ids int"
ODD = [None, "", "   ", "\n\n", "word", "ñ́ 🙂 \x00 x", "a b c d " * 3000]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)], DOCS)


def plain_runs(words, min_words=6, min_repeats=4):
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            smaller = any(all(run[k] == run[k + p] for k in range(len(run) - p)) for p in range(1, q))
            if j > i and len(run) >= max(min_words, min_repeats * q) and not smaller:
                found.append((i, len(run), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(4)
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(1, 6)):
            phrase = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 14))]
            words += (phrase * rng.randrange(1, 9))[: rng.randrange(1, 60)]
        for limits in ((6, 4), (1, 3)):
            got = periods.find_runs(np.array(words, np.uint64), len(words), *limits)
            assert [tuple(r) for r in got.tolist()] == plain_runs(words, *limits)


def test_repeated_phrases_are_collapsed(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 50))) for _ in range(30)]
    texts += [t + "  buy now! " * 9 + t for t in texts[:9]] + ["x x x x x", "x " * 6, *ODD, *ODD]
    rows = {r.doc_id: r for r in periods.collapse(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, 12000, 4)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_words == len(words)
        assert rows[i].text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    assert periods.collapse(none).count() == 0 and spellings.group_spellings(none).count() == 0
    token_files.write_tokens(none, lambda: as_bytes, 0, f"{scratch}/tokens")
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [0, 1, 2, 3], [0, 7, 7, 900, 2**40, 2**63 + 5], sorted(random.Random(1).choices(range(10**7), k=9000))])
def test_elias_fano_gives_every_value(values):
    made, rest = token_files.EliasFano.read(memoryview(token_files.EliasFano.encode(np.array(values, np.uint64)).to_bytes() + b"rest"))
    order = np.random.default_rng(2).permutation(len(values))
    assert made.select(order).tolist() == [values[i] for i in order] and bytes(rest) == b"rest"


def test_boundaries_take_little_space():
    lengths = np.random.default_rng(3).integers(1, 1000, 100_000)
    assert len(token_files.EliasFano.encode(np.cumsum(lengths)).to_bytes()) * 8 < 11.5 * len(lengths)


def as_bytes(text):
    """One id per character."""
    return np.array([ord(c) for c in text], "<u4").tobytes()


def test_tokens_come_back_from_files(spark, scratch):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdef 🙂", k=rng.randrange(60))) for _ in range(300)] + ODD
    ids = rng.sample(range(-(10**12), 10**12), len(texts) - 3) + [None, None, 77]
    docs = documents(spark, texts + ["same"] * 3, ids + [77, 77, 77])
    token_files.write_tokens(docs, lambda: as_bytes, 9, f"{scratch}/tokens", file_tokens=500)
    rows = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids + [77] * 3, key=lambda i: (i is not None, i or 0))
    held = Counter((r.doc_id, r.ids) for r in rows)
    assert held == Counter((r.doc_id, as_bytes(r.text or "") + as_bytes("\t")) for r in docs.collect())
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens


def test_cached_ids_equal_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours = ByteTokenizer(path)
    plain = lambda text: ours.tokenizer.encode(text, add_special_tokens=False).ids
    texts = [f"a{chr(c)} b{chr(c)}.c {chr(c)}\n{chr(c)}d. \n" for c in range(1, 0x3100)]
    rng = random.Random(7)
    parts = [*"aabbc'  \n\n\t.,;:!?)]\"'09é🙂ñ中\xa0", "'s", "don't", " word", "<|endoftext|>"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain(text), text


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words", [None, 20])
def test_spelling_variants_match_brute_force(spark, monkeypatch, part_words):
    if part_words:
        # Small parts split blocks as large vocabularies do.
        monkeypatch.setattr(spellings, "INDEX_WORDS", part_words)
    rng = random.Random(8)
    word, texts = "ababéb", [None, "", "12 --"]
    for _ in range(150):
        # Each word differs from the one before by a letter, or is a new one.
        at = rng.randrange(len(word))
        word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abé") + word[at:], word[:at] + "b" + word[at + 1 :], "".join(rng.choices("abé", k=9))])
        texts.append("1".join([word.upper() if word.isascii() and rng.random() < 0.2 else word] * rng.choice([2, 5, 30, 160])))
    counts = Counter()
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update("".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in lowered).split())
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = {}
    for word, n in known.items():
        near = sorted((-known[x], x) for x in known if one_apart(word, x))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        expected[word] = (n, len(near), form, known.get(form))
    got = {r.word: r for r in spellings.group_spellings(documents(spark, texts)).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n) for w, r in got.items()} == expected
    assert sum(r.form is not None for r in got.values()) > 5
    for word, row in got.items():
        while expected[word][2]:
            word = expected[word][2]
        assert row.root == word
