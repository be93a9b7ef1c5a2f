"""Tokenised documents in binary files, with compressed document boundaries.

A file holds the token ids of many documents as one array. Where each document
begins is an Elias-Fano sequence: the low bits of every offset stand side by
side, the high bits are counted in unary, and a small directory of counts finds
the i-th offset without decoding the others. That takes about two bits more per
document than the logarithm of its length. Document ids, which ascend, are held
the same way.

Layout: the header (``HEADER``, big-endian), the offsets, the document ids, the
token ids. A sequence is its count, its number of low bits and the sizes of its
three parts (``PARTS``), then low bits, high bits and directory. All of these
are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = b"TOKENS01"
#: Magic, partition, number within it, token ids, documents, documents without
#: an id (they come first), smallest id, bytes of a token id.
HEADER = ">8sIIQQQqB"
PARTS = "<QBQQQ"
#: Most token ids in a file, unless one document has more, and most documents.
FILE_TOKENS = 8 << 20
FILE_DOCS = 1 << 20
#: Bytes of text that a writing task gets.
PART_BYTES = 256 << 20
#: Bits of the unary part that one entry of the directory covers.
BLOCK = 512
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


class EliasFano:
    """A sequence of ascending non-negative integers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, ranks: np.ndarray):
        self.count, self.low_bits = count, low_bits
        self.low, self.high, self.ranks = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8).reshape(-1, BLOCK // 8), ranks

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        bits = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> bits & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(-(-(int(ones[-1]) + 1 if count else 0) // BLOCK) * BLOCK, np.uint8)
        high[ones] = 1
        ranks = np.cumsum(high.reshape(-1, BLOCK).sum(1, dtype=np.int64)).astype(np.uint32)
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(), ranks)

    def to_bytes(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.ranks.astype("<u4").tobytes()]
        return struct.pack(PARTS, self.count, self.low_bits, *map(len, parts)) + b"".join(parts)

    @classmethod
    def read(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """The sequence at the beginning of ``data``, and what follows it."""
        count, low_bits, *sizes = struct.unpack_from(PARTS, data)
        at = struct.calcsize(PARTS)
        ends = at + np.cumsum([0, *sizes])
        low, high, ranks = (data[a:b] for a, b in zip(ends, ends[1:]))
        return cls(count, low_bits, low, high, np.frombuffer(ranks, "<u4")), data[ends[-1] :]

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places, without decoding the others."""
        out = np.empty(len(index), np.uint64)
        for at in range(0, len(index), 4096):
            i = index[at : at + 4096]
            block = np.searchsorted(self.ranks, i, "right")
            before = np.where(block > 0, self.ranks[block - 1], 0).astype(np.int64)
            counts = np.cumsum(np.unpackbits(self.high[block], axis=1, bitorder="little"), axis=1, dtype=np.uint16)
            one = block * BLOCK + (counts > (i - before)[:, None]).argmax(1)
            value = (one - i).astype(np.uint64)
            for bit in range(self.low_bits - 1, -1, -1):
                place = i * self.low_bits + bit
                value = value << np.uint64(1) | (self.low[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(np.uint64)
            out[at : at + 4096] = value
        return out


def encode_file(part: int, number: int, doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    """One file of documents, given in ascending order of their id."""
    ends = np.cumsum([0, *map(len, tokens)])
    ids = np.concatenate(tokens)
    wide = "<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4"
    missing = sum(x is None for x in doc_ids)
    known = doc_ids[missing:]
    least = known[0] if known else 0
    header = struct.pack(HEADER, MAGIC, part, number, len(ids), len(doc_ids), missing, least, int(wide[-1]))
    gaps = np.array([x - least for x in known], np.uint64)
    return b"".join([header, EliasFano.encode(ends).to_bytes(), EliasFano.encode(gaps).to_bytes(), ids.astype(wide).tobytes()])


def decode_file(content: bytes) -> tuple[np.ndarray, list[int | None], np.ndarray]:
    """Offsets (one more than documents), document ids and token ids of a file."""
    magic, _, _, n_tokens, n_docs, missing, least, width = struct.unpack_from(HEADER, content)
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    offsets, rest = EliasFano.read(memoryview(content)[struct.calcsize(HEADER) :])
    gaps, rest = EliasFano.read(rest)
    ids = np.frombuffer(rest, f"<u{width}", n_tokens)
    known = gaps.select(np.arange(n_docs - missing))
    return offsets.select(np.arange(n_docs + 1)).astype(np.int64), [None] * missing + [least + int(g) for g in known], ids


def write_tokens(docs: DataFrame, encode: Callable[[], Callable[[str], bytes]], end_id: int, path: str, file_tokens: int = FILE_TOKENS) -> None:
    """Write the token ids of all documents (``doc_id``, ``text``) to new files
    in ``path``, in ascending order of ``doc_id``.

    ``encode`` is called in each task and returns the function from a text to
    its ids as little-endian unsigned 32-bit bytes. ``end_id`` is appended to
    every document, so null and empty texts are that id alone. Rows without an
    id come first; rows with equal ids are ordered by a hash of their text. Other columns are
    ignored. An empty table gives a folder without documents.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encode(), TaskContext.get().partitionId()
        end = np.asarray([end_id], "<u4").tobytes()
        number, held, waiting, doc_ids = 0, 0, [], []

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([encode_file(part, number, doc_ids, waiting)], pa.binary())], names=["value"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.frombuffer(tokens(text.as_py() or "") + end, "<u4")
                if waiting and (held + len(ids) > file_tokens or len(waiting) == FILE_DOCS):
                    yield file()
                    number, held, waiting, doc_ids = number + 1, 0, [], []
                held += len(ids)
                waiting.append(ids)
                doc_ids.append(doc_id)
        if waiting:
            yield file()

    # Spark's text sink writes the bytes of a row as they are, and a line end.
    (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")).repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        .mapInArrow(render, "value binary").select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the files in ``path`` (see ``DOCUMENTS``): ``start`` is
    the number of token ids in all documents before, ``ids`` holds the
    document's own as little-endian unsigned 32-bit integers."""
    number = lambda first, size: F.conv(F.hex(F.substring("content", first, size)), 16, 10).cast("long")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
        .select(number(9, 4).alias("part"), number(13, 4).alias("number"), number(17, 8).alias("n"), "content")
    )
    # One short row for each file, that is for millions of token ids.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select("part", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in DOCUMENTS.split(", ")]
        for batch in batches:
            for begin, content in zip(batch["begin"].to_pylist(), batch["content"], strict=True):
                offsets, doc_ids, ids = decode_file(content.as_py())
                for at in range(0, len(doc_ids), 10_000):
                    cuts = offsets[at : at + 10_001]
                    own = pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids[at : at + 10_000], pa.int64()), pa.array(begin + cuts[:-1]), pa.array(np.diff(cuts)), own], names=names)

    return files.join(F.broadcast(begins), ["part", "number"]).select("begin", "content").mapInArrow(parse, DOCUMENTS)
