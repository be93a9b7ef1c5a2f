"""Jobs that apply the text operators to stored tables.

Each takes a session and the folder of the tables ``documents``, ``labels``,
``benchmark`` and ``embeddings``, and returns one result row per document,
piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm import archives, language, leaks, lines, near_copies, near_vectors, packing, periods, personal, repeats, spellings, token_files, toxicity
from tessel.llm.byte_tokenizer import byte_tokenizer
from tessel.session import job_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(parts: int):
    """A fixed random part of the documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their coverage."""
    found = leaks.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") > 0).select("doc_id", F.col("leaks.item_id").alias("item_ids"), F.array_max("leaks.coverage").alias("coverage"))


def convert_legacy_archives(arc_files: DataFrame) -> DataFrame:
    """Convert ARC files of numbered web pages (HTTP header ``X-Page-Id``) to
    WARC files in a new shared folder, and report what those hold per page."""
    key = F.regexp_extract(F.col("http_header").cast("string"), r"X-Page-Id: (-?\d+)", 1).cast("long")
    held = archives.convert(arc_files, key, job_dir(arc_files.sparkSession, "warc"))
    size = F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast("long")
    return held.select(F.col("key").alias("page_id"), size.alias("payload_bytes"), "payload_digest", "record_type", F.col("refers_key").alias("refers_to"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs.where(_part(4) != 2), labels)
    held_out = F.coalesce(_part(4) == 2, F.lit(False)).alias("held_out")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs.select("doc_id", "text"), model).select("doc_id", held_out, "score", predicted)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, and counts of the strict ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal.find(docs, personal.train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.filter("strict_spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("strict_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word 5-grams."""
    return near_copies.link(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with lines that repeat earlier ones, and these lines' numbers."""
    found = lines.repeated_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", F.sort_array("removed").alias("removed_lines"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens.

    ``tokenizer`` is a tokenizer file on every machine, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return packing.pack(_table(spark, folder, "documents"), word_tokenizer(tokenizer), end_id=2)


def word_tokenizer(path: str | None = None):
    """Opens the tokenizer where a task runs."""
    return lambda: packing.cached_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_part(5) != 0))
    held_out = F.coalesce(_part(5) == 0, F.lit(False)).alias("held_out")
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out, "lang_pred", "score")


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return near_vectors.link(_table(spark, folder, "embeddings"))


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Runs of a repeated phrase in every document: their number, the longest
    one, and checksums of all of them and of the text without repetitions."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (
        periods.collapse(docs).withColumn("longest", longest)
        .select(
            "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
            F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"), digest(listed).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256"),
        )
    )


def token_files_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as files of token ids in a new shared folder, and
    report what those hold per document.

    ``tokenizer`` is a tokenizer file on every machine, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    encode = lambda: byte_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    path = job_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), encode, 0, path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """All frequent words of the documents with their common form."""
    return spellings.group_spellings(docs).select("word", "form", "root", "n", "n_near", "form_n")
