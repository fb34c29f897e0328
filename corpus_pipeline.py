"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder): the documents that the stage before it
kept, and the folder that holds the other tables. All but the last return the
columns of ``documents``. Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import decontaminate, language, neardup, pieces, repeats
from aerowx.llm.queries import prepare, table
from aerowx.sources.worktable import written

# Below this score a text is in none of the known languages.
MIN_LANGUAGE_SCORE = 0.05
# Passages of this length that occur again go: some fifty short words.
PASSAGE_BYTES = 250


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a known language; missing language labels are filled in.

    Null texts and texts without a letter go. So does a text too unlike all
    labelled ones; if no document has a label, nothing can be told and every
    text with a letter stays. Texts too short to tell stay as they are.
    """
    prepare(spark)
    model = language.learn(docs)
    # Whole rows travel as one column, so none of theirs meets the new names.
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = language.identify(rows, model, ["row"]).where(F.col("lang_pred") != language.UNDETERMINED)
    if model.langs:
        # Without a single n-gram nothing speaks for or against a language.
        letters = F.regexp_replace("row.text", r"[^A-Za-z\x{80}-\x{10FFFF}]+", " ")
        undecided = F.octet_length(letters) < language.NGRAM_BYTES
        found = found.where(undecided | (F.col("score") >= MIN_LANGUAGE_SCORE))
        told = F.when(~undecided, F.col("lang_pred"))
        found = found.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", told)))
    return found.select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near
    duplicates. Documents without an id or a word are in no group and stay."""
    prepare(spark)
    copies = neardup.link_texts(docs).where("not kept").select("doc_id")
    return docs.join(written(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts. Documents with
    nothing else go; those without such a passage stay as they are."""
    prepare(spark)
    left = repeats.remove_repeats(docs, size=PASSAGE_BYTES)
    cut = F.col("n_removed") > 0
    left = left.withColumn("text", F.when(cut, repeats.left_text()).otherwise(F.col("text")))
    left = left.withColumn("n_chars", F.when(cut, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.where(~cut | (F.trim("text") != "")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, table(spark, folder, "benchmark"))
    return docs.join(written(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document: doc_id, lang, source, ids."""
    prepare(spark)
    return pieces.encode(docs, pieces.load_pieces()).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder; each stage's result is
    written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
