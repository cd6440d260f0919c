"""Delivery reports and deep-table maintenance jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from postflow import schemas
from postflow.config import run_dir
from postflow.functions.time import delivered_post_time, post_time_from_ms, utc_day, utc_hour
from postflow.operators import delivery as D
from postflow.operators import maintenance as M
from postflow.operators import parse as P
from postflow.operators import records as RC
from postflow.operators import transforms as X
from postflow.operators.history import location_history
from postflow.operators.maintenance import deleted_id
from postflow.operators.posts import build_posts, reshared_copies
from postflow.sources.sinks import Table
from postflow.sources.tables import read_table
from postflow.sources.topic import publish

LATE_LIMIT_SECONDS = 600
SILENCE_LIMIT_SECONDS = 1800

# Ids with several rows in the deep table, counting rows and distinct versions.
DUPLICATE_IDS_SQL = """
SELECT id, sum(c) AS n_rows, count(*) AS n_versions
FROM (SELECT id, text, timestamp_ms, userId, userLocation, hashtags, count(*) AS c
      FROM deep_status_rows GROUP BY id, text, timestamp_ms, userId, userLocation, hashtags) v
GROUP BY id HAVING sum(c) >= 2
"""

# The deep table with identical repeated rows collapsed.
DISTINCT_DEEP_ROWS_SQL = """
SELECT DISTINCT id, text, timestamp_ms, userId, userLocation, hashtags FROM deep_status_rows
"""

# Rows, records, offset range, gaps and repeats per topic partition.
PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(*) - count(DISTINCT "offset") AS repeated,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM feed_topic GROUP BY topic, "partition"
"""


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_topic")


def _deep_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deep_status_rows").select(*schemas.FLAT_COLUMNS)


def _working_copy(spark: SparkSession, tables_dir: str, name: str) -> Table:
    """A writable copy of the deep table in this run's folder."""
    table = Table(path=os.path.join(run_dir(spark, name), name))
    table.append(_deep_table(spark, tables_dir))
    return table


def sink_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_report(_deep_table(spark, tables_dir))


def sink_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a copy of the deep table without identical repeated rows."""
    table = _working_copy(spark, tables_dir, "deep_status")
    table.replace(M.compact(table.read(spark)))
    return table.read(spark)


def apply_deletion_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete, from a copy of the deep table, every post a notice names."""
    table = _working_copy(spark, tables_dir, "deep_status")
    ids = M.deletion_ids(_topic(spark, tables_dir))
    table.replace(M.apply_deletions(table.read(spark), ids))
    return table.read(spark)


def apply_geo_scrub_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank the author location, in a copy of the deep table, wherever a
    geo-scrub notice asks for it."""
    table = _working_copy(spark, tables_dir, "deep_status")
    table.replace(M.scrub_locations(table.read(spark), M.scrubbed_authors(_topic(spark, tables_dir))))
    return table.read(spark)


def partition_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when a topic partition received nothing for over 30 minutes, and
    whether the feed sent a warning in them."""
    return D.silence_gaps(P.classify(_topic(spark, tables_dir), keep=["topic", "partition", "timestamp"]), SILENCE_LIMIT_SECONDS)


def reshared_originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that the topic holds only as copies in reshares, without those
    that a deletion notice names."""
    topic = _topic(spark, tables_dir)
    return M.apply_deletions(reshared_copies(topic), M.deletion_ids(topic))


def deep_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the deep load's rows into a copy of the deep table by id."""
    table = _working_copy(spark, tables_dir, "deep_status")
    incoming = RC.deep_rows(_topic(spark, tables_dir), keep=["timestamp", "partition", "offset"])
    table.replace(M.upsert(table.read(spark), incoming))
    return table.read(spark)


def _valid_topic(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    return RC.valid_deep_rows(_topic(spark, tables_dir), keep)


def _timed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid deep post records with a post time, one per topic record."""
    v = _valid_topic(spark, tables_dir, ["topic", "partition", "offset", "timestamp", "value"])
    v = v.select("topic", "partition", "offset", "timestamp", "id",
                 delivered_post_time(F.col("timestamp_ms"), F.col("value")).alias("post_time"))
    return D.distinct_records(v.where(F.col("post_time").isNotNull()))


def duplicate_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_posts(_valid_topic(spark, tables_dir, ["partition", "offset", "value"]))


def partition_offset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.partition_offset_report(_topic(spark, tables_dir))


def delivery_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latency_stats(_timed_records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.late_records(_timed_records(spark, tables_dir), LATE_LIMIT_SECONDS)


def _line_docs(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    return RC.landing_docs(read_table(spark, tables_dir, "feed_lines"), keep)


def lines_topic_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic_ids = _valid_topic(spark, tables_dir, []).select("id")
    line_ids = RC.valid_deep_docs(_line_docs(spark, tables_dir, [])).select("id")
    return D.source_overlap(topic_ids, line_ids)


def unified_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One FLAT row per post id over the landing files and the topic."""
    topic_flat = X.flatten_deep(_valid_topic(spark, tables_dir, ["partition", "offset"]), ["partition", "offset"])
    keep = ["file_name", "line_no"]
    line_flat = X.flatten_deep(RC.valid_deep_docs(_line_docs(spark, tables_dir, keep), keep), keep)
    return D.unify(topic_flat, line_flat)


def unified_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged posts table and return it."""
    table = Table(path=os.path.join(run_dir(spark, "unified_posts"), "unified_posts"))
    table.replace(unified_flat(spark, tables_dir))
    return table.read(spark)


def _all_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``value`` of every topic record and landing line, where notices can be."""
    lines = _line_docs(spark, tables_dir, []).select(F.col("doc").cast("binary").alias("value"))
    return _topic(spark, tables_dir).select("value").unionByName(lines)


def merged(table: DataFrame, new: DataFrame) -> DataFrame:
    """``table`` with the ``new`` rows in place of all rows of their ids, one
    row an id."""
    latest = [F.lit(0).alias(c) for c in ("timestamp", "partition", "offset")]
    return M.upsert(table, new.select(*schemas.FLAT_COLUMNS, *latest))


def refreshed(table: DataFrame, new: DataFrame, notices: DataFrame) -> DataFrame:
    """``merged`` without posts that ``notices`` withdraw and locations that
    they scrub."""
    return M.scrub_locations(M.apply_deletions(merged(table, new), M.deletion_ids(notices)), M.scrubbed_authors(notices))


def job_deep_table_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a copy of the deep table up to date from the topic and the landing
    files, and honour the deletion and geo-scrub notices of both."""
    table = _working_copy(spark, tables_dir, "deep_status")
    new = X.filter_keyword_and_hashtag(unified_flat(spark, tables_dir))
    table.replace(refreshed(table.read(spark), new, _all_payloads(spark, tables_dir)))
    return table.read(spark)


def job_topic_refill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landing posts that the topic lacks, each once, and return
    what was published. Posts that a notice withdraws are left out."""
    path = os.path.join(run_dir(spark, "topic_refill"), "social_posts")
    missing = RC.undelivered_lines(read_table(spark, tables_dir, "feed_lines"), _topic(spark, tables_dir),
                                   M.deletion_ids(_all_payloads(spark, tables_dir)))
    publish(RC.topic_records(missing, "social_posts"), path=path)
    value = F.col("value").cast("string")
    return spark.read.parquet(path).select(F.from_json(value, "id BIGINT")["id"].alias("id"), value.alias("value"))


def feed_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of all posts the feed delivers, judged by the accounts whose
    timelines were fetched."""
    day = utc_day(post_time_from_ms(F.col("timestamp_ms"))).alias("day")
    fetched = read_table(spark, tables_dir, "account_timelines").select("fetched_at", F.col("value").alias("doc"), "value")
    newest = RC.valid_deep_docs(fetched, ["fetched_at", "value"]).groupBy("id") \
        .agg(F.max(F.struct("fetched_at", "value", "timestamp_ms"))["timestamp_ms"].alias("timestamp_ms"))
    return D.daily_coverage(unified_flat(spark, tables_dir).select("id", day), newest.select("id", day))


def control_notice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control notices per hour of arrival and kind; for limit notices the
    sum of the numeric ``limit.track`` values."""
    t = _topic(spark, tables_dir)
    k = P.classify(t, keep=["topic", "partition", "offset", "timestamp", "value"])
    n = D.distinct_records(k.where(F.col("kind").isin(*schemas.NOTICE_KINDS)))
    track = F.from_json(F.col("value").cast("string"), "`limit` STRUCT<track: BIGINT>")["limit"]["track"]
    n = n.select(utc_hour(F.col("timestamp")).alias("hour"), "kind",
                 F.when(F.col("kind") == "limit", track).alias("track"))
    return n.groupBy("hour", "kind").agg(F.count(F.lit(1)).alias("n"), F.sum("track").alias("tracked"))


def deletion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after posting each deletion notice arrived, and whether the
    deleted post was ever delivered."""
    t = _topic(spark, tables_dir)
    k = P.classify(t, keep=["topic", "partition", "offset", "timestamp", "value"])
    n = D.distinct_records(k.where(F.col("kind") == "delete"))
    n = n.select("partition", "offset", "timestamp", deleted_id(F.col("value")).alias("deleted_id"))
    n = n.where(F.col("deleted_id").isNotNull())
    posts = build_posts(t, columns=["post_time"])
    return D.deletion_lag(n, posts)


def job_author_location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of where each author says they are, from the posts of
    the topic, the landing files and the deep table."""
    posts = merged(_deep_table(spark, tables_dir), unified_flat(spark, tables_dir))
    table = Table(path=os.path.join(run_dir(spark, "author_location_history"), "author_locations"))
    table.replace(location_history(posts.select("id", F.col("userId").alias("user_id"), F.col("userLocation").alias("location"),
                                                post_time_from_ms(F.col("timestamp_ms")).alias("post_time"))))
    return table.read(spark)
