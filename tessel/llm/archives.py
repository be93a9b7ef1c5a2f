"""Conversion of legacy ARC web archives to WARC files, and a WARC reader.

An ARC file starts with a version block that names the fields of its header
lines; version 1 has five fields, version 2 ten. Records follow, each with a
header line whose last field is the length of its content. ``read_arc`` walks
them by those lengths. ``to_warc`` derives what WARC asks for and ARC lacks:
record identifiers, timestamps, types and digests. ``write_warc`` and
``read_warc`` store records as compressed WARC files through Spark's own
sources, so any file system that Spark reaches will do.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are stored again rather than referred to.
REVISIT_BYTES = 1000
#: Records in a WARC file, which bounds what a reading task holds.
FILE_RECORDS = 1000
#: Number of header fields by ARC version.
ARC_FIELDS = {"1": 5, "2": 10}
RECORD = "url string, ip string, date string, http_header binary, payload binary"
WARC = "record_id string, record_type string, url string, date string, payload_digest string, refers_to string, http_header string, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def parse_arc(content: bytes) -> Iterator[tuple[str, str | None, str, bytes, bytes]]:
    """Records of an ARC file as (url, ip, date, HTTP header, payload).

    Fields are read by the names the version block declares. A line that is no
    header, or a record cut short, raises an error, since data would be lost.
    """
    at, names = 0, None
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : max(end, at)].decode("utf-8", "replace").strip("\r")
        # URLs may hold spaces, the other fields do not.
        values = line.rsplit(" ", len(names) - 1 if names else 1)
        if not values[-1].isdigit() or names and len(values) != len(names):
            raise ValueError(f"no ARC header line at byte {at}: {line[:80]!r}")
        block = content[end + 1 : end + 1 + int(values[-1])]
        if len(block) < int(values[-1]):
            raise ValueError(f"ARC record at byte {at} is cut short")
        at = end + 1 + len(block)
        if names is None:
            version, declared = (block.decode("utf-8", "replace").split("\n") + [""])[:2]
            names = declared.split()
            if not line.startswith("filedesc:") or ARC_FIELDS.get(version[:1]) != len(names):
                raise ValueError("the file does not start with an ARC version block")
            continue
        row = dict(zip(names, values, strict=True))
        head, gap, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        ip = row["IP-address"]
        yield row["URL"], None if ip in ("-", "0.0.0.0") else ip, row["Archive-date"], head + gap, body


def read_arc(archives: DataFrame) -> DataFrame:
    """All records of ARC files given as rows with their bytes in ``content``
    (as ``spark.read.format("binaryFile")`` gives them; may be gzipped).

    Null and empty contents have no records. Columns are those of ``RECORD``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("http_header", pa.binary()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                content = content.as_py() or b""
                content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                rows = list(zip(*parse_arc(content), strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, schema.types, strict=True)], schema=schema)

    return archives.select("content").mapInArrow(parse, RECORD)


def record_id(key: int | None, digest: str) -> str:
    """A WARC identifier that carries an integer key (UUID version 8). Without
    a key it is made from the payload's digest."""
    if key is None:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest)}>"
    high, low = key >> 16 & (1 << 48) - 1, key & 0xFFFF
    # Version and variant take six bits in the middle of the identifier.
    value = high << 80 | 8 << 76 | low >> 4 << 64 | 2 << 62 | (low & 15) << 58
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def record_key(identifier: str | None) -> int | None:
    """The key in an identifier made by ``record_id``, or None."""
    value = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")) if identifier else None
    if value is None or value.version != 8:
        return None
    key = value.int >> 80 << 16 | (value.int >> 64 & 0xFFF) << 4 | value.int >> 58 & 15
    return key - (1 << 64) if key >> 63 else key


def plan_revisits(records: DataFrame, key: str = "key", minimum: int = REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` (SHA-1, hex) and ``refers_to`` to records with ``payload``.

    Of records with equal payloads of at least ``minimum`` bytes the one with
    the largest key stays a response; ``refers_to`` of the others is its key.
    It is null for responses. Null payloads count as empty. Only keys and
    digests are shuffled to find this, and a payload that a large share of all
    records has is spread over many tasks.
    """
    salts = 64
    records = records.withColumn("digest", F.sha1(F.coalesce("payload", F.lit(b""))))
    sized = records.select(key, "digest").where(F.length("payload") >= minimum)
    latest = (
        sized.groupBy("digest").agg(F.max(key).alias("latest"), F.count("*").alias("n")).where("n > 1")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).drop("n")
    )
    refers = (
        sized.withColumn("salt", F.pmod(F.xxhash64(key), F.lit(salts)).cast("int"))
        .join(latest, ["digest", "salt"]).where(F.col(key) < F.col("latest"))
        .select(key, "digest", F.col("latest").alias("refers_to")).distinct()
    )
    return records.join(refers, [key, "digest"], "left")


def _timestamp(date: str | None) -> str:
    """ARC dates are YYYYMMDDhhmmss; shorter ones are rounded down."""
    digits = re.sub(r"\D", "", date or "")[:14]
    digits += "19700101000000"[len(digits) :]
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return datetime.fromtimestamp(0, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def warc_record(key: int | None, url: str, ip: str | None, date: str, http_header: bytes, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record without the blank lines that end it. A revisit keeps the
    HTTP header, whose Content-Length still tells the size of the payload."""
    http = re.sub(rb"(?i)\r\ncontent-length:[^\r]*", b"", http_header.removesuffix(b"\r\n\r\n") or b"HTTP/1.0 200 OK")
    http += b"\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(key, digest)}",
        f"WARC-Date: {_timestamp(date)}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-IP-Address: {ip}"] if ip else []),
        *([f"WARC-Refers-To: {record_id(refers_to, digest)}", f"WARC-Profile: {_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def write_warc(records: DataFrame, path: str, file_records: int = FILE_RECORDS) -> None:
    """Write records with ``key`` (unique), the columns of ``RECORD``,
    ``digest`` and ``refers_to`` as gzipped WARC files. ``path`` must not exist.

    Spark's text sink writes the bytes of each record as they are and the blank
    lines that end it; a lost task is written again, so files are whole.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100).to_pylist()
                out = [
                    warc_record(r["key"], r["url"] or "-", r["ip"], r["date"], r["http_header"] or b"", r["payload"] or b"", r["digest"], r["refers_to"])
                    for r in rows
                ]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    columns = ["key", "url", "ip", "date", "http_header", "payload", "digest", "refers_to"]
    (
        records.select(*columns).mapInArrow(render, "value binary").select(F.col("value").cast("string"))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path)
    )


def parse_warc(content: bytes) -> Iterator[dict]:
    """Records of an uncompressed WARC file as rows of ``WARC``, walked by
    their declared lengths."""
    at = 0
    while at < len(content):
        gap = content.find(b"\r\n\r\n", at)
        first, *lines = content[at:gap].decode("utf-8", "replace").split("\r\n")
        if gap < 0 or not first.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(head["content-length"])
        block = content[gap + 4 : gap + 4 + length]
        if len(block) < length:
            raise ValueError(f"WARC record at byte {at} is cut short")
        at = gap + 4 + length + 4
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head.get("warc-payload-digest", "").partition(":")[2]
        yield {
            "record_id": head["warc-record-id"], "record_type": head["warc-type"], "url": head.get("warc-target-uri"), "date": head.get("warc-date"),
            "payload_digest": base64.b32decode(digest).hex() if digest else None, "refers_to": head.get("warc-refers-to"),
            "http_header": http.decode("utf-8", "replace"), "payload": payload,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files (plain or gzipped) in a folder, with the
    columns of ``WARC`` and ``key`` and ``refers_key``, the keys their
    identifiers carry."""
    types = {"payload": pa.binary(), "key": pa.int64(), "refers_key": pa.int64()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                content = content.as_py()
                rows = list(parse_warc(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content))
                for row in rows:
                    row |= {"key": record_key(row["record_id"]), "refers_key": record_key(row["refers_to"])}
                names = [c.split()[0] for c in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names=names)

    schema = WARC + ", key long, refers_key long"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def convert(archives: DataFrame, key: Column, path: str) -> DataFrame:
    """Convert ARC files to WARC files in ``path`` and return what these hold.

    ``key`` is an expression over the columns of ``RECORD`` that gives each
    record a unique integer.
    """
    write_warc(plan_revisits(read_arc(archives).withColumn("key", key)), path)
    return read_warc(archives.sparkSession, path)
