"""The corpus jobs over a folder of exported tables, with their production
settings. Each takes ``(spark, tables_dir)``, works on whole tables and whole
texts, and returns its complete result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from postflow.llm import (bpe, decontamination, languages, near_duplicates, paragraphs, personal_data, quality_ranking,
                          quality_rules, resampling, sharding, suffix_index, toxicity, whitening)
from postflow.sources.tables import read_table

N_SHARDS = 16
#: Steps in which the index of repeated strings grows: the second merges levels, the third only reads them.
INDEX_BATCHES = 3


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot and next shard of every document, for 16 equal shards."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), [1.0] * N_SHARDS)


def quality_rule_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict."""
    entries = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        (quality_rules.passes(quality_rules.BASE) & quality_rules.passes(quality_rules.STANDARD)).alias("kept"),
        "failed", F.lit(quality_rules.STANDARD.version).alias("policy"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return bpe.encode(read_table(spark, tables_dir, "documents"), tokenizer_file(), with_ids=False)


def _labelled(documents: DataFrame, tables_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """``documents`` with ``label`` whose id is not in the held-out fold."""
    spark = documents.sparkSession
    labels = read_table(spark, tables_dir, "labels").select("doc_id", label).where(_fold(folds) != held_out)
    return documents.join(labels, "doc_id")


def _fold(folds: int):
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from preference pairs. One fold of
    three is held out of the training."""
    documents = quality_ranking.measured(read_table(spark, tables_dir, "documents"))
    scored = quality_ranking.score(documents, quality_ranking.train(_labelled(documents, tables_dir, "quality", 3, 1)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """The classifier of the labelled documents outside the held-out fold of five."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.train(_labelled(documents, tables_dir, "toxic", 5, 0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. One fold of five is held out of the training."""
    scored = toxicity.score(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that disclose it."""
    found = personal_data.sanitise(read_table(spark, tables_dir, "documents"))

    def places(kind: str):
        return F.transform(F.col("spans")[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def named(*kinds: str):
        return F.array_join(F.concat(*map(places, kinds)), ",")

    return found.select(
        "doc_id", *[F.size(F.col("spans")[k]).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(named(*personal_data.KINDS), 256).alias("base_sha256"), named(*personal_data.KINDS, "term").alias("spans"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item."""
    found = decontamination.contaminated_words(read_table(spark, tables_dir, "documents"),
                                               read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4)


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that several documents share, and which ones to remove."""
    return paragraphs.repeated_paragraphs(read_table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that an
    earlier place has."""
    cut = suffix_index.remove_repeats(read_table(spark, tables_dir, "documents"), INDEX_BATCHES)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the wording of the benchmark."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 10)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the principal components, each with variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document. One fold of four is held out of the training."""
    documents = read_table(spark, tables_dir, "documents")
    found = languages.identify(documents, languages.train(documents.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")
