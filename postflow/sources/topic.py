"""The message topic as a batch or a stream.

Deployed, the topic is Kafka: ``format("kafka")`` with ``subscribe``. A topic
can also be an export with the same columns (key, value, topic, partition,
offset, timestamp, timestampType) in Parquet files, which is how retained
topic contents are archived and replayed. Both give the same columns, so all
downstream code is shared.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from postflow.schemas import TOPIC


def file_source(spark: SparkSession, path: str) -> tuple[str, dict]:
    """A folder to scan plus options; a single file is read through its
    folder with a name filter, which file streams require. ``path`` may be on
    any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        return os.path.dirname(path) or ".", {"pathGlobFilter": os.path.basename(path)}
    return path, {}


def kafka_source_options(topic: str, kafka: dict, *, batch: bool,
                         starting_offsets: dict | str | None = None,
                         max_offsets_per_trigger: int | None = None) -> dict:
    """Options for Spark's Kafka source on ``topic``.

    A batch read spans earliest to latest offsets. ``starting_offsets`` is
    'earliest', 'latest' or a ``{partition: offset}`` map; records at or above
    each offset are read. Caller options (brokers, security) come last.
    """
    opts = {"subscribe": topic, "startingOffsets": "earliest"}
    if batch:
        opts["endingOffsets"] = "latest"
    if isinstance(starting_offsets, dict):
        opts["startingOffsets"] = json.dumps({topic: {str(p): int(o) for p, o in sorted(starting_offsets.items())}})
    elif starting_offsets:
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger and not batch:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(kafka)
    return opts


def kafka_sink_options(topic: str | None, kafka: dict) -> dict:
    """Options for Spark's Kafka sink: every record acknowledged by all
    in-sync replicas, no key. With ``topic`` None each row's ``topic``
    column names its topic."""
    opts = {"kafka.acks": "all"}
    if topic is not None:
        opts["topic"] = topic
    opts.update(kafka)
    return opts


def read_topic(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
               topic: str | None = None) -> DataFrame:
    """Everything the topic retains, as a table: Kafka when ``kafka`` holds
    broker options, else the Parquet export at ``path``."""
    if kafka is not None:
        return spark.read.format("kafka").options(**kafka_source_options(topic, kafka, batch=True)).load()
    return spark.read.parquet(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
                      topic: str | None = None, starting_offsets: dict | str | None = None,
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream.

    On Kafka the stream starts at ``starting_offsets``. For a Parquet export
    the stream starts with the files present and picks up new files as they
    land.
    """
    if kafka is not None:
        opts = kafka_source_options(topic, kafka, batch=False, starting_offsets=starting_offsets,
                                    max_offsets_per_trigger=max_offsets_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    folder, opts = file_source(spark, path)
    reader = spark.readStream.schema(TOPIC).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def publish(records: DataFrame, *, kafka: dict | None = None, path: str | None = None,
            topic: str | None = None) -> None:
    """Publish records to the topic, acknowledged by all in-sync replicas.

    With ``kafka`` options the Kafka sink is used (``kafka.acks=all``);
    otherwise the records are appended to a Parquet topic export at
    ``path``, with the broker-assigned columns left null.
    """
    if kafka is not None:
        # Without a topic option the sink takes each row's ``topic`` column.
        records.select("topic", "value").write.format("kafka").options(**kafka_sink_options(topic, kafka)).save()
        return
    out = records.select(
        "key", "value", "topic",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    out.write.mode("append").parquet(path)
