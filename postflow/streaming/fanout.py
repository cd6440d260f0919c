"""Several tables from one reading of the topic.

Each micro-batch is parsed once, and what the tables take of it is held while
they are written. A table stores every row with its record key (topic, partition, offset) and
takes only records it doesn't hold. So when a run breaks off with some tables
written, the next one completes the others, with or without its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow import schemas
from postflow.functions.text import contains_keyword
from postflow.operators import parse as P
from postflow.operators import transforms as X
from postflow.streaming.jobs import RECORD_KEY, start_query, unseen
from postflow.streaming.sinks import BatchTable

_KEY = "topic string, partition int, offset bigint"
TARGETS = {
    "basic": f"{_KEY}, id bigint, text string, timestamp_ms string",
    "deep": f"{_KEY}, id bigint, text string, timestamp_ms string, userId bigint, userLocation string, hashtags string",
    "notices": f"{_KEY}, kind string, doc string",
    "invalid": f"{_KEY}, reason string, doc string",
}


def target_tables(path: str) -> dict[str, BatchTable]:
    """The table of each target, in folders under ``path``."""
    return {name: BatchTable(os.path.join(path, name)) for name in TARGETS}


def target_rows(parsed: DataFrame, keyword: str = X.DEFAULT_KEYWORD, hashtag: str = X.DEFAULT_HASHTAG) -> dict[str, DataFrame]:
    """What each target takes from records parsed by ``deep_with_reason``:
    posts with the keyword, valid deep posts with keyword and hashtag, control
    notices, and records that are neither a valid deep post nor a notice."""
    basic = X.filter_keyword(parsed.where(P.required_present(schemas.BASIC_REQUIRED)), keyword)
    return {
        "basic": basic.select(*RECORD_KEY, *schemas.BASIC_COLUMNS),
        "deep": X.deep_transform(parsed.where("reason IS NULL"), keyword, hashtag, None, RECORD_KEY)
                 .select(*RECORD_KEY, *schemas.FLAT_COLUMNS),
        "notices": parsed.where(F.col("kind").isin(*schemas.NOTICE_KINDS)).select(*RECORD_KEY, "kind", "doc"),
        "invalid": parsed.where("reason != 'notice'").select(*RECORD_KEY, "reason", "doc"),
    }


def wanted_rows(parsed: DataFrame, keyword: str = X.DEFAULT_KEYWORD) -> DataFrame:
    """The records of ``parsed`` that a target can take, with their payload only
    where one stores it. They are spread by record key, so that the size of a
    part doesn't follow from the files that the topic came in."""
    odd = F.col("reason").isNotNull()
    return parsed.where(odd | contains_keyword(F.col("text"), keyword)) \
        .withColumn("doc", F.when(odd, F.col("doc"))).repartition(*RECORD_KEY)


def topic_fanout(topic: DataFrame, tables: dict[str, BatchTable], checkpoint: str, keyword: str = X.DEFAULT_KEYWORD,
                 hashtag: str = X.DEFAULT_HASHTAG, available_now: bool = False) -> StreamingQuery:
    """Fill ``tables`` (see ``target_tables``) from the stream ``topic``, each
    with every one of its records exactly once."""
    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        parsed = wanted_rows(P.deep_with_reason(batch, RECORD_KEY), keyword).persist()
        try:
            for name, rows in target_rows(parsed, keyword, hashtag).items():
                table = tables[name]
                number = table.batch_number(batch.sparkSession, batch_id, query)
                table.write(unseen(rows.dropDuplicates(RECORD_KEY), RECORD_KEY, table, number), batch_id, query)
        finally:
            parsed.unpersist()

    return start_query(topic, run, checkpoint, "topic_fanout", available_now)


def placements(spark: SparkSession, tables: dict[str, BatchTable]) -> DataFrame:
    """Every record of every table: ``target``, the record key, and the id of
    the post in the tables that hold posts."""
    found = None
    for name, ddl in TARGETS.items():
        post = F.col("id") if "id bigint" in ddl else F.lit(None).cast("bigint")
        rows = tables[name].rows(spark, ddl).select(F.lit(name).alias("target"), *RECORD_KEY, post.alias("id"))
        found = rows if found is None else found.unionByName(rows)
    return found
