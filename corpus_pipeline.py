"""Corpus pipeline: documents in, token ids of the cleaned documents out.

Each stage reads what the stage before it wrote, and all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuitas.llm import bpe, decontamination, language, line_dedup, near_duplicates
from annuitas.llm.jobs import held_out
from annuitas.llm.joins import counted_side
from annuitas.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: null, or without a letter."""
    found = language.identify_languages(docs, language.train(docs.where(~held_out())))
    rejected = found.where(F.col("lang_pred") == language.UNKNOWN).select("doc_id")
    return docs.join(counted_side(rejected), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return (cleaned.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates.group_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(counted_side(copies), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text.

    Encoding and decoding are passes of their own, so that a task never needs two Python workers at once.
    """
    ranks, folder = bpe.read_ranks(), new_work_dir(spark, "token_ids")
    bpe.encode_texts(docs, ranks).write.parquet(folder)
    decoded = bpe.decode_ids(spark.read.parquet(folder), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.crc32("decoded").alias("text_crc32"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
