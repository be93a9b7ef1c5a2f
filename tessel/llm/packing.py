"""Packing tokenised documents into training sequences by harmonic classes.

A sequence holds ``capacity`` tokens. A piece whose length lies just under
``capacity / k`` belongs to class k, and the sequences of class k hold exactly
k pieces. Documents may be cut, so each one gives up pieces that fill their
slot until what is left fits a slot with at most ``slack`` of it wasted. Every
task fills its own sequences: there is no shuffle, and a large document or a
frequent source does not concentrate work. Pieces of sequences that a task
could not complete are joined end to end at its end. The very last rest is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Words remembered by each Python worker.
CACHED_WORDS = 400_000
_EDGE = ".,;:!?*#$%&()[]{}\"-+=/|<>_~@^"


class CachedTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    For tokenizers that split at white space and between letters and
    punctuation, and ignore case, as word-level byte-pair vocabularies do: the
    ids of a text are then those of its words, so frequent words are encoded
    once. Texts that may hold special tokens are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.cores: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _core(self, core: str) -> bytes:
        """Ids of the part of a word between punctuation."""
        if core.isascii():
            core = core.lower()
        ids = self.cores.get(core)
        if ids is None:
            if len(self.cores) >= CACHED_WORDS:
                self.cores.clear()
            if core.isascii() and core.isalpha():
                ids = np.asarray([t.id for t in self.tokenizer.model.tokenize(core)], "<u4").tobytes()
            else:
                ids = self._whole(core)
            self.cores[core] = ids
        return ids

    def _word(self, word: str) -> bytes:
        core = word.strip(_EDGE)
        # Letters may become letters with marks when the tokenizer normalises them.
        plain = core if core.isascii() else self.tokenizer.normalizer.normalize_str(core)
        if plain and plain[0].isalpha() and plain[-1].isalpha() and len(core) < len(word):
            at = word.index(core)
            head, tail = word[:at], word[at + len(core) :]
            return (self._core(head) if head else b"") + self._core(core) + (self._core(tail) if tail else b"")
        return self._core(word)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._whole(text)
        out, known = [], self.words
        for word in text.replace("\n", " ").split(" "):
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[word] = self._word(word) if word else b""
            out.append(ids)
        return b"".join(out)


@lru_cache(1)
def cached_tokenizer(path: str) -> CachedTokenizer:
    return CachedTokenizer(path)


def slots(length: int, capacity: int, slack: float) -> list[tuple[int, int]]:
    """Cut ``length`` tokens into (piece length, class) in order."""
    out = []
    while length:
        k = max(1, capacity // length)
        if length < capacity // k * (1 - slack):
            k += 1
        piece = min(length, capacity // k)
        out.append((piece, k))
        length -= piece
    return out


class HarmonicPacker:
    """Sequences of one task. ``add`` and ``finish`` return placed pieces as
    (document, start, length, sequence, offset)."""

    def __init__(self, capacity: int, slack: float, first: int):
        self.capacity, self.slack, self.next = capacity, slack, first
        self.open: dict[int, list[tuple[int, int, int]]] = {}

    def _close(self, pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
        offset = 0
        for document, start, length in pieces:
            yield document, start, length, self.next, offset
            offset += length
        self.next += 1

    def add(self, document: int, length: int) -> Iterator[tuple[int, int, int, int, int]]:
        start = 0
        for piece, k in slots(length, self.capacity, self.slack):
            held = self.open.setdefault(k, [])
            held.append((document, start, piece))
            start += piece
            if len(held) == k:
                yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        rest = [piece for k in sorted(self.open) for piece in self.open[k]]
        self.open = {}
        left = sum(piece[2] for piece in rest)
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                document, start, length = rest.pop(0)
                if length > room:
                    rest.insert(0, (document, start + room, length - room))
                    length = room
                taken.append((document, start, length))
                room -= length
            yield from self._close(taken)


def pack(
    docs: DataFrame,
    encode: Callable[[], Callable[[str], bytes]],
    end_id: int,
    capacity: int = 4096,
    slack: float = 0.02,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``; other columns are ignored) into
    sequences of at most ``capacity`` tokens.

    ``encode`` is called in each task and returns the function from a text to
    its token ids as little-endian unsigned 32-bit bytes. ``end_id`` is
    appended to every document. A null or empty text is that id alone; rows
    without a ``doc_id`` and repeated rows are packed like all others. Returns
    one row per piece (see ``PIECES``): where the piece begins in its document,
    its length, the CRC-32 of its ids, the document's length, and its place in
    a sequence. Pieces of a sequence follow each other without gaps. An empty
    table gives no rows.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encode()
        packer = HarmonicPacker(capacity, slack, TaskContext.get().partitionId() << 36)
        # Pieces wait for their sequence with their document's id and checksum, not its tokens.
        waiting: dict[tuple[int, int], tuple[int | None, bytes, int]] = {}
        count = 0

        def rows(placed) -> pa.RecordBatch:
            out = []
            for document, start, length, sequence, offset in placed:
                doc_id, ids, total, origin = find(document, start)
                cut = (start - origin) * 4
                out.append((doc_id, start, length, zlib.crc32(ids[cut : cut + length * 4]), total, sequence, offset))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 7)],
                names=[c.split()[0] for c in PIECES.split(", ")],
            )

        def find(document: int, start: int):
            """The waiting piece that holds a position of a document."""
            pieces = waiting[document]
            origin = max(s for s in pieces[2] if s <= start)
            return pieces[0], pieces[2][origin], pieces[1], origin

        for batch in batches:
            placed = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokens(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                parts = {}
                for length, _ in slots(total, capacity, slack):
                    parts[start] = ids[start * 4 : (start + length) * 4]
                    start += length
                waiting[count] = (doc_id, total, parts)
                placed += packer.add(count, total)
                count += 1
                if len(placed) >= 5000:
                    yield rows(placed)
                    placed = []
            yield rows(placed)
            held = {}
            for pieces in packer.open.values():
                for document, start, _ in pieces:
                    doc_id, total, parts = waiting[document]
                    held.setdefault(document, (doc_id, total, {}))[2][start] = parts[start]
            waiting = held
        yield rows(packer.finish())

    return docs.select("doc_id", "text").mapInArrow(place, PIECES)
