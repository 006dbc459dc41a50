"""Runnable text jobs of (spark, folder of tables): each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuitas.llm import (bpe, chat, collocations, decontamination, language, lexical_search, licenses, line_dedup,
                          near_duplicates, prefix_join, quality, secrets, url_filter)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices and wordings found in every document."""
    places = F.transform("notices", lambda n: n["first"])
    notice_labels = F.transform("notices", lambda n: n["label"])
    score = F.when(F.size("notices") > 0, 1.0).otherwise(
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0)))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("notices").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(notice_labels).alias("base_labels"),
        joined(F.concat(notice_labels, F.transform("blocks", lambda b: b["label"]))).alias("labels"), score.alias("score"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality.judge_quality(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words")


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's perspective."""
    return chat.rotate_perspectives(_table(spark, tables_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that stand verbatim in every document."""
    found = decontamination.find_contamination(_table(spark, tables_dir, "documents"),
                                               _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks()
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(id_column: str = "doc_id"):
    """True for the fourth of documents that language models don't learn from."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(4)) == 2


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a model of the documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out()))
    return language.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                                                           "languages")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles, and the one of each that stays."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many those were."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of credentials and random tokens in every document."""
    docs = _table(spark, tables_dir, "documents")
    kinds = [p.kind for p in secrets.PATTERNS]
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
                        F.sha2(secrets.span_list(*kinds), 256).alias("base_sha256"),
                        secrets.span_list(*kinds, secrets.RANDOM).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.8 or more on five-word shingles."""
    return prefix_join.join_similar(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-scoring documents for every benchmark item."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in every language."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents"))
