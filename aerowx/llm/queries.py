"""The operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents``,
``pages`` and ``benchmark`` (Parquet), and works on whole tables.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import decontaminate, infill, language, neardup, pieces, quality, repeats, sharding, substrings, tokenstore, warc
from aerowx.session import new_work_dir

# Rows of whole texts that one Arrow batch hands to a Python task.
TEXTS_PER_BATCH = 1000

TRAINING_SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def prepare(spark: SparkSession) -> None:
    """Hand whole texts to Python tasks in batches that stay small, and let the
    tasks also look for this package where the driver has it."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    documents = table(spark, folder, "documents")
    model = language.learn(documents.where(~language.is_held_out()))
    found = language.identify(documents, model)
    return found.select("doc_id", language.is_held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the verdict on every document."""
    documents = table(spark, folder, "documents")
    return quality.judge(documents, quality.learn_norms(documents))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document."""
    return sharding.place(table(spark, folder, "documents").select("doc_id"), "doc_id", TRAINING_SHARDS)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: those that share most of their
    four-word shingles, directly or through others."""
    return neardup.link_texts(table(spark, folder, "documents"), size=4)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    left = repeats.remove_repeats(table(spark, folder, "documents"))
    return left.select(
        "doc_id",
        (F.octet_length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        repeats.left_text().alias("text"),
    )


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without windows of 50 words that an
    earlier document has."""
    left = substrings.remove_seen(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.col("kept_text").alias("text"))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as training text for filling in a missing middle, and the
    text rebuilt from that."""
    moved = infill.rearrange(table(spark, folder, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text, 256)
    return moved.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(infill.restored("output", "form")).alias("restored_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return pieces.round_trip(documents, pieces.load_pieces()).select("doc_id", "ids", "exact")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, written in order of doc_id and read back:
    where they start, how many they are, and their checksum."""
    path = new_work_dir(spark, "token-ids")
    tokenstore.write_tokens(table(spark, folder, "documents"), path)
    tokens = tokenstore.read_tokens(spark, path)
    return tokenstore.checksums(tokens).join(tokenstore.token_starts(tokens), "place").select("doc_id", "start", "n_tokens", "ids_crc32")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's WARC record, written to archives and read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
