"""The raw topic as an hourly archive, to replay records that the topic dropped.

A record's hour is that of its broker timestamp, so a repeated record always
falls into the hour that holds it already. Each micro-batch is compared with
the records stored for its own hours only. That keeps the archive free of
repeats even when a write was cut short or the stream starts without progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.time import utc_day, utc_hour
from postflow.schemas import TOPIC
from postflow.sources.sinks import path_exists
from postflow.streaming.jobs import RECORD_KEY, start_query

STORED = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def archived(spark: SparkSession, path: str) -> DataFrame:
    """The archive: topic records with their ``day`` and ``hour``. A filter on
    these reads only the folders it needs."""
    schema = f"{STORED}, day date, hour int"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def add_records(batch: DataFrame, path: str) -> None:
    """Store the records that the archive doesn't hold yet, one row each."""
    spark = batch.sparkSession
    hour = utc_hour(F.col("timestamp"))
    records = batch.select(*TOPIC.names).dropDuplicates(RECORD_KEY).withColumn("day", utc_day(F.col("timestamp"))) \
        .withColumn("hour", F.pmod(F.floor(F.unix_seconds(hour) / 3600), F.lit(24)).cast("int")).persist()
    hours = [os.path.join(path, f"day={r['day']}", f"hour={r['hour']}") for r in records.select("day", "hour").distinct().collect()]
    stored = [h for h in hours if path_exists(spark, h)]
    new = records
    if stored:
        new = records.join(spark.read.schema(STORED).parquet(*stored).select(*RECORD_KEY), RECORD_KEY, "left_anti")
    # One file an hour, unless an hour has very many records.
    new.repartition("day", "hour").write.mode("append").partitionBy("day", "hour").parquet(path)
    records.unpersist()


def topic_archive(topic: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Copy every record of the stream ``topic``, its bytes unchanged, into the archive at ``path``."""
    return start_query(topic, lambda batch, batch_id, query: add_records(batch, path), checkpoint, "topic_archive", available_now)
