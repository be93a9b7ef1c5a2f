"""Corpus operators against brute force, round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessel.llm import archives, language, leaks, near_copies, near_vectors, packing, personal, repeats, toxicity
from tessel.llm.groups import components
from tessel.llm.text import find_words, pack_sorted, runs, unpack_sorted, word_hashes

DOCS = "doc_id long, text string, lang string, source string, score double, removed int"
ODD = [None, "", "   ", "\n\n", "word", "ñ́ 🙂 \x00 x", "a b c d " * 3000]


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", 1.0, 2) for i, t in zip(ids, texts, strict=True)], DOCS)


def similar_texts(rng):
    """Texts with copies, edited copies, shared passages and odd rows."""
    texts = [" ".join(words(rng, rng.choice([3, 30, 60, 120, 200]))) for _ in range(40)]
    for text in texts[:15]:
        own = text.split()
        own[rng.randrange(len(own))] = "edited"
        texts += [text, " ".join(own), " ".join(words(rng, 20)) + " " + text]
    rng.shuffle(texts)
    return texts + ODD + ODD


def ascii_words(text):
    return (text or "").encode().split()


def test_words_are_cut_at_ascii_white_space_and_rows():
    texts = pa.array(["a b  c\n", None, "", " é", "a", "x" * 3_000_000 + " a"])
    found = {}
    for run in runs(texts, 4):
        for s, e, h in zip(*(w := find_words(run))[:2], word_hashes(run, w), strict=True):
            found.setdefault(bytes(run.data[s:e]), set()).add(int(h))
    assert {k[:5] for k in found} == {b"a", b"b", b"c", "é".encode(), b"xxxxx"}
    assert all(len(v) == 1 for v in found.values()) and len({min(v) for v in found.values()}) == 5


def test_packed_integers_come_back():
    for values in ([], [7], [3, 3, 900, 2**32 - 1], [9, 1, 5]):
        assert unpack_sorted(pack_sorted(np.array(values, np.uint32))).tolist() == values


def test_repeats_match_brute_force(spark):
    texts = similar_texts(random.Random(1))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        w = ascii_words(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = ascii_words(text)
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        assert got[i] == (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))


def test_repeats_with_equal_and_missing_ids(spark):
    text = " ".join(words(random.Random(2), 60))
    got = repeats.remove_repeats(documents(spark, [text] * 4, [5, 5, None, 9])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 60), (5, 0), (5, 0), (9, 60)]


def test_windows_of_a_slice_are_sent_once():
    """Twenty documents with one text send its eleven windows, not each its own."""
    key, text = (pa.scalar(0, pa.int32()),), " ".join(words(random.Random(2), 60, 10**6))
    docs = pa.table({"slice": pa.array([0] * 20, pa.int32()), "row": range(20), "doc_id": range(20), "text": [text] * 20})
    hits = repeats._match(key, pa.Table.from_batches(repeats._probe(50, 1)(key, docs.to_batches())))
    found = repeats._extend(50, 1)(key, docs, hits)
    assert sum(len(x.as_py()) for x in found["hashes"]) == 11 * 8


def test_slices_grow_in_number_with_the_text(spark, monkeypatch):
    docs = documents(spark, similar_texts(random.Random(1)))
    rows = lambda: sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    few = rows()
    monkeypatch.setattr(repeats, "SLICE_BYTES", 1000)
    size = sum(len((r.text or "").encode()) for r in docs.collect())
    assert repeats.sliced(docs)[1] == -(-size // 1000) > 8
    assert rows() == few


def test_near_copies_match_brute_force(spark):
    texts = similar_texts(random.Random(3))
    low = [[w.lower() for w in ascii_words(t)] for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in low]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 16))
    rows = np.vstack([base, base[:60] + rng.normal(0, 0.08, (60, 16)), base[:10], base[:10]])
    table = [(i, [float(x) for x in v], i % 150 % 3) for i, v in enumerate(rows)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, table[0][1], None), (904, [None] * 16, 0), (905, [], 0), (906, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in near_vectors.link(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int"), leaf=32).collect()}
    assert len(got) == len(table) + len(odd)
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = (units @ units.T >= 0.93) & (np.arange(len(rows))[:, None] % 150 % 3 == np.arange(len(rows)) % 150 % 3)
    degree = close.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= degree).all() and found.sum() >= 0.95 * degree.sum() > 0
    assert all(got[i].kept == (got[i].component_id == i) for i in range(len(rows)))


def test_leaks_are_found_reordered_and_edited(spark):
    rng = random.Random(6)
    items = [words(rng, 40, 5000) for _ in range(5)]
    texts = [
        " ".join(words(rng, 50) + items[0] + words(rng, 50)), " ".join(items[1][20:] + words(rng, 9) + items[1][:20]),
        ", ".join(w.upper() for w in [*items[2][:20], "edited", *items[2][21:]]), " ".join(items[3][:15] + words(rng, 80)), *ODD,
    ]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None), (None, "x"), (8, "word")], "item_id long, text string")
    got = leaks.find_leaks(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in got if r.leaks} == {0: [0], 1: [1], 2: [2]}
    assert len(got) == len(texts)


def test_tiles_are_longest_first_and_apart():
    seeds = [(i, 10 + i) for i in range(6)] + [(i, 100 + i) for i in range(2, 5)]
    at = np.array(seeds)
    assert leaks.greedy_tiles(at[:, 0], at[:, 1], 3) == [(0, 10, 8)]


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_are_converted(spark, scratch, version):
    fields = {"1": "URL IP-address Archive-date Content-type Archive-length", "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    middle = {"1": " ", "2": " 200 - - 0 x.arc "}[version]
    about = f"{version} 0 test\n{fields}\n\n".encode()
    payloads = [b"<p>" + b"x" * 2000, "é\r\n\r\nfiledesc:// 5\n".encode(), b"<p>" + b"x" * 2000, b"", b"short", b"short"]
    content = f"filedesc://x.arc 0.0.0.0 20260101000000 text/plain{middle}{len(about)}\n".encode() + about
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n" % i + payload
        content += f"http://x.example/a b 1.2.3.4 20260102030405 text/html{middle}{len(block)}\n".encode() + block + b"\n"
    arcs = spark.createDataFrame([(bytearray(content), 1), (None, 2)], "content binary, key int")
    key = F.regexp_extract(F.col("http_header").cast("string"), r"X-Key: (\d+)", 1).cast("long")
    got = {r.key: r for r in archives.convert(arcs, key, f"{scratch}/warc").collect()}
    assert {k: r.record_type for k, r in got.items()} == {0: "revisit", **dict.fromkeys(range(1, 6), "response")}
    assert got[0].refers_key == 2 and got[0].payload_digest == got[2].payload_digest and "Content-Length: 2003" in got[0].http_header
    assert [bytes(got[i].payload) for i in range(1, 6)] == payloads[1:]
    assert got[1].url == "http://x.example/a b" and got[1].date == "2026-01-02T03:04:05Z"
    with pytest.raises(ValueError, match="cut short"):
        list(archives.parse_arc(content[:-20]))


def test_record_identifiers_carry_their_key():
    for key in (0, 1, 65536, 2**62 + 12345, -1, -(2**63)):
        assert archives.record_key(archives.record_id(key, "00")) == key
    assert archives.record_key(archives.record_id(None, "00")) is None


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)

    def text(toxic):
        own = words(rng, rng.randrange(5, 80))
        return " ".join(own[:3] + [rng.choice(["foulish", "foulest", "Fouling!"])] * toxic + own[3:])

    rows = [(i, text(i % 4 == 0), "en", int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    long = spark.createDataFrame([(600, "w1 " * 900, "en")], "doc_id long, text string, lang string")
    labels = labelled.select("doc_id", "toxic").union(spark.createDataFrame([(600, 0), (601, 1)], "doc_id long, toxic int"))
    assert toxicity.labelled(labelled.drop("toxic").union(long), labels).count() == 601
    assert {r.doc_id for r in toxicity.labelled(long, labels).collect()} == {600}
    assert toxicity.labelled(long, labels.where("doc_id <> 600")).count() == 0
    model = toxicity.train(labelled.drop("toxic"), labels)
    fresh = [text(i % 2 == 0) for i in range(100)]
    got = {r.doc_id: r.score for r in toxicity.score(documents(spark, fresh + ODD), model).collect()}
    assert len(got) == 100 + len(ODD) and all(0 <= x <= 1 for x in got.values())
    assert sum((got[i] >= toxicity.THRESHOLD) == (i % 2 == 0) for i in range(100)) >= 95


def test_personal_data_spans():
    text = "mail a.b@c.example.com, @x a@b 1.2.3.4.5 999.1.1.1 card 4111 1111-1111 1111 and 4111111111111112 +1 (255) 555-8013."
    found = [(s.kind, text[s.start : s.end]) for s in personal.strict_spans(text)]
    assert found == [("email", "a.b@c.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (255) 555-8013")]


def test_numbers_that_run_into_each_other_are_candidates():
    text = "call +1 (255) 555-8013 4111111111111111 now"
    assert personal.strict_spans(text) == []
    assert [(s.kind, text[s.start : s.end]) for s in personal.loose_spans(text, [])] == [("card", "4111111111111111"), ("phone", "+1 (255) 555-8013")]


def test_labelers_teach_the_span_classifier(spark):
    rng = random.Random(8)
    number = lambda: f"{rng.randrange(200, 999)}-{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    texts = [f"call me by phone {number()} or +1 {number()} today" for _ in range(60)]
    docs = documents(spark, texts + ODD)
    got = personal.find(docs, personal.train(docs)).orderBy("doc_id").collect()
    assert all([s.kind for s in r.strict_spans] == ["phone"] and len(r.spans) == 2 for r in got[:60])
    assert all(not r.spans for r in got[60:])
    empty = docs.limit(0)
    assert personal.find(empty, personal.train(empty)).count() == 0


def test_packing_loses_no_token(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, rng.choice([1, 7, 300, 2500]))) for _ in range(80)] + ODD
    encode = lambda text: np.array([len(w) for w in text.split()], "<u4").tobytes()
    pieces = packing.pack(documents(spark, texts), lambda: encode, end_id=2, capacity=512).collect()
    held = {}
    for p in pieces:
        held.setdefault(p.doc_id, []).append(p)
    for i, text in enumerate(texts):
        ids = np.frombuffer(encode(text or "") + b"\2\0\0\0", "<u4")
        own = sorted(held[i], key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and sum(p.length for p in own) == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) and p.doc_tokens == len(ids) for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    sizes = []
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        sizes.append(sum(n for _, n in parts))
    assert max(sizes) <= 512
    padded = sum(n if n & (n - 1) == 0 else 512 for n in sizes)
    assert sum(sizes) >= 0.97 * padded


def test_languages_on_held_out_texts(spark):
    rng = random.Random(10)
    parts = {"aa": ["tion", "the", "ing", "sh"], "bb": ["ñez", "que", "ción", "ll"], "cc": ["жив", "ово", "ить"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12))
    rows = [(i, text(k), k) for i in range(60) for k in parts] + [(1, None, "aa"), (2, "x", None)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    wanted = [k for k in parts for _ in range(20)]
    got = language.identify(documents(spark, [text(k) for k in wanted] + [None, "", "12 !"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == wanted + ["und"] * 3 and all(0 <= r.score <= 1 for r in got)


def test_cached_ids_equal_the_tokenizers():
    tokenizer = packing.CachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = lambda text: tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    letters = [chr(c) for c in range(1, 0x3100)]
    texts = [f"a{c}. .{c}b {c}, ({c}a{c})" for c in letters]
    rng = random.Random(9)
    texts += ["".join(rng.choices([*"ab .,'!-9\n", "'s", *rng.choices(letters, k=3)], k=rng.randrange(12))) for _ in range(20_000)]
    for text in texts:
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == plain(text), text


def letters(rng, n):
    """Words without digits, which lines would take as equal."""
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_labelled_text_teaches_toxicity(spark):
    """Each toxic text has a word of its own kind, which only it can teach."""
    rng = random.Random(12)
    own = letters(rng, 6000)
    rows = [(i, " ".join(words(rng, 3) + [own[i]] * (i % 6 == 0)), "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic"))
    found = toxicity.score(docs, toxicity.train(docs, labels)).where("doc_id % 6 = 0").agg(F.min("score"), F.count_if(F.col("score") >= toxicity.THRESHOLD)).first()
    assert found[1] == 1000


def test_texts_without_label_are_not_moved(spark):
    """Only documents whose id may have a label reach the join with the labels."""
    docs = spark.range(-500, 20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("en").alias("lang"))
    docs = docs.union(spark.createDataFrame([(None, "a b", "en")], "doc_id long, text string, lang string"))
    known = docs.where("doc_id % 10 = 0").select("doc_id")
    found = {r.doc_id for r in toxicity.with_known_id(docs, known).collect()}
    assert set(range(-500, 20_000, 10)) <= found and len(found) < 2100
