"""Corpus preparation from raw documents to tokens.

Each stage takes the documents that the one before it kept, written as Parquet
in between, so that a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from postflow.config import run_dir
from postflow.llm import bpe, decontamination, near_duplicates, personal_data, queries, toxicity
from postflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier of the labelled ones doesn't call toxic."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    scored = toxicity.score(whole, queries.toxicity_model(spark, sf_dir), "document")
    return scored.where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group, and one of equal rows."""
    found = near_duplicates.near_duplicate_groups(docs).select("doc_id", "text_key", "leads").checkpoint()
    keyed = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))

    def among(rows: DataFrame, how: str) -> DataFrame:
        same = keyed["doc_id"].eqNullSafe(rows["doc_id"]) & (keyed["text_key"] == rows["text_key"])
        return keyed.join(rows, same, how)

    copies = found.where("NOT leads").select("doc_id", "text_key").distinct()
    repeated = found.where("leads").groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key").checkpoint()
    if repeated.isEmpty():
        return among(copies, "left_anti").select("document.*")
    once = among(repeated, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return among(copies.unionByName(repeated), "left_anti").unionByName(once).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontamination.contaminated_words(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    clean = personal_data.sanitise(docs, *others)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests to check them by."""
    return bpe.encode(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of all documents that pass every stage."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
