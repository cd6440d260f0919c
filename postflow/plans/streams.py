"""Streaming jobs run over the topic export of a tables folder.

Each function starts its stream with an available-now trigger (process what
is there, then stop), waits for it, and returns what the job wrote. Pointed
at Kafka and left running, the same jobs process records as they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from postflow import schemas
from postflow.config import run_dir
from postflow.operators import records as RC
from postflow.operators import rules as R
from postflow.plans.texts import saved_model
from postflow.sources.sinks import Table
from postflow.sources.tables import read_table, table_path
from postflow.sources.topic import publish, read_topic_stream
from postflow.streaming import jobs as J
from postflow.streaming.archive import archived, topic_archive
from postflow.streaming.daily import DailyReport, daily_report
from postflow.streaming.fanout import placements, target_tables, topic_fanout
from postflow.streaming.replies import PAIRS, first_pairs, reply_latency
from postflow.streaming.sinks import BatchTable

FLAT_DDL = "id bigint, text string, timestamp_ms string, userId bigint, userLocation string, hashtags string"


class _Run:
    """Folders of one run: checkpoints and output tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.root = run_dir(spark, name)

    def checkpoint(self, name: str = "main") -> str:
        return os.path.join(self.root, "checkpoints", name)

    def table(self, name: str) -> BatchTable:
        return BatchTable(os.path.join(self.root, name))


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, table_path(tables_dir, "feed_topic"))


def _wait(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def job_basic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, "basic_stream")
    table = run.table("basic_status")
    _wait(J.basic_stream(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True))
    # A restart on the same checkpoint must add nothing.
    _wait(J.basic_stream(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True))
    return table.rows(spark, "id bigint, text string, timestamp_ms string")


def job_deep_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, "deep_stream")
    table = run.table("deep_status")
    _wait(J.deep_stream(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True))
    _wait(J.deep_stream(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True))
    return table.rows(spark, FLAT_DDL)


def _restart(spark: SparkSession, tables_dir: str, query_name: str, rows, ddl: str) -> DataFrame:
    run = _Run(spark, f"{query_name}_restart")
    progress = Table(path=os.path.join(run.root, "stream_offsets"))
    progress.append(read_table(spark, tables_dir, "stream_offsets"))
    current = progress.read(spark)
    starts = J.committed_offsets(current, query_name)
    last = current.where(F.col("query_name") == query_name).agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else int(last)
    table = run.table("rows")
    topic = J.from_offsets(_topic_stream(spark, tables_dir), starts)
    _wait(J.resume_stream(topic, rows, table, progress, query_name, run.checkpoint(), last, available_now=True))
    return table.rows(spark, ddl)


def job_basic_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _restart(spark, tables_dir, "basic_stream", lambda b: RC.basic_rows(b),
                    "id bigint, text string, timestamp_ms string")


def job_deep_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _restart(spark, tables_dir, "deep_stream", lambda b: RC.deep_rows(b), FLAT_DDL)


def job_deep_replay_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the replay-safe load, then rerun it from scratch (new checkpoint)
    over the same records: the rerun adds nothing."""
    run = _Run(spark, "deep_replay_safe")
    table = run.table("deep_status")
    _wait(J.replay_safe_deep(_topic_stream(spark, tables_dir), table, run.checkpoint("a"), available_now=True))
    _wait(J.replay_safe_deep(_topic_stream(spark, tables_dir), table, run.checkpoint("b"), available_now=True))
    return table.rows(spark, FLAT_DDL + ", topic string, partition int, offset bigint").select(*schemas.FLAT_COLUMNS)


def stream_deep_with_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, "deep_with_deletions")
    rows, tombstones = run.table("deep_status"), run.table("deleted_ids")
    _wait(J.stream_with_deletions(_topic_stream(spark, tables_dir), rows, tombstones, run.checkpoint(),
                                  available_now=True))
    return J.deletions_applied(spark, rows, tombstones)


def stream_hashtag_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hourly counts; windows closed by the watermark also land in a
    finalised table. Returns the running result after the whole topic."""
    run = _Run(spark, "hashtag_window_counts")
    table, final = run.table("counts"), run.table("final_windows")
    _wait(J.hashtag_window_counts(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True,
                                  finalized=final))
    latest = table.latest(spark, ["window_start", "tag"], "window_start timestamp, tag string, n_posts bigint, "
                          "newest timestamp")
    return latest.select("window_start", "tag", "n_posts")


def stream_dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, "dedupe_posts")
    table = run.table("deep_status")
    _wait(J.dedupe_posts(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True))
    return table.rows(spark, FLAT_DDL)


def stream_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, "rule_matches")
    table = run.table("matches")
    rules = read_table(spark, tables_dir, "track_rules")
    _wait(J.rule_matches(_topic_stream(spark, tables_dir), rules, table, run.checkpoint(), available_now=True))
    return table.rows(spark, "partition int, offset bigint, rule_id bigint, id bigint")


def stream_volume_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, "volume_sliding")
    table = run.table("partials")
    _wait(J.volume_partials(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True))
    parts = table.rows(spark, "window_start timestamp, window_end timestamp, user_id bigint, n bigint")
    return parts.groupBy("window_start", "window_end").agg(F.sum("n").alias("n"),
                                                           F.count_distinct("user_id").alias("n_authors"))


def stream_author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per author over the whole topic; sessions the watermark has
    closed are also emitted to their own table as the stream runs."""
    run = _Run(spark, "author_sessions")
    table = run.table("sessions")
    _wait(J.author_sessions(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True,
                            closed=run.table("closed_sessions")))
    df = table.read(spark, "user_id bigint, session_start timestamp, session_end timestamp, n_posts bigint")
    return J.latest_by_key(df, "user_id")


def stream_late_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, "late_quarantine")
    late, main = run.table("late"), run.table("deep_status")
    _wait(J.late_quarantine(_topic_stream(spark, tables_dir), late, main, run.checkpoint(), available_now=True))
    return late.rows(spark, "partition int, offset bigint, id bigint, lateness_ms bigint")


def stream_notice_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, "notice_monitor")
    table = run.table("counts")
    _wait(J.notice_monitor(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True))
    counts = table.rows(spark, "window_start timestamp, kind string, n bigint")
    return counts.groupBy("window_start", "kind").agg(F.sum("n").alias("n"))


def sentiment_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the topic stream with the saved model (trained and saved first
    if no training job has saved one for these tables)."""
    _, model_path = saved_model(spark, tables_dir)
    run = _Run(spark, "sentiment_scoring")
    table = run.table("scores")
    _wait(J.score_stream(_topic_stream(spark, tables_dir), model_path, table, run.checkpoint(), available_now=True))
    return table.rows(spark, "partition int, offset bigint, id bigint, label string")


def job_feed_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landing lines into a topic, then stream the deep load from that
    topic into the deep table. The consuming stream starts from the topic's
    first record, so records published before it starts are loaded."""
    run = _Run(spark, "feed_to_table")
    topic_path = os.path.join(run.root, "topic")
    lines = read_table(spark, tables_dir, "feed_lines")
    publish(RC.topic_records(RC.forward_lines(lines, "en", 1.0), "social_posts"), path=topic_path)
    table = run.table("deep_status")
    _wait(J.deep_stream(read_topic_stream(spark, topic_path), table, run.checkpoint(), available_now=True))
    return table.rows(spark, FLAT_DDL)


def stream_reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply with the post it answers and the time between them."""
    run = _Run(spark, "reply_latency")
    table = run.table("pairs")
    _wait(reply_latency(_topic_stream(spark, tables_dir), table, run.checkpoint(), available_now=True))
    return first_pairs(table.rows(spark, PAIRS))


def job_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the daily overview up to date, then once more: the second run
    finds no new records and writes nothing."""
    run = _Run(spark, "daily_report")
    report = DailyReport(os.path.join(run.root, "report"))
    for _ in range(2):
        _wait(daily_report(_topic_stream(spark, tables_dir), report, run.checkpoint(), available_now=True))
    return report.rows(spark)


def job_topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw topic by hour, then again without the earlier progress:
    the second run adds nothing. Returns what the archive holds."""
    run = _Run(spark, "topic_archive")
    path = os.path.join(run.root, "archive")
    for name in ("a", "b"):
        _wait(topic_archive(_topic_stream(spark, tables_dir), path, run.checkpoint(name), available_now=True))
    return archived(spark, path).select("topic", "partition", "offset", "timestamp", "day", "hour",
                                        F.octet_length("value").cast("bigint").alias("n_bytes"), F.md5("value").alias("payload_md5"))


def job_topic_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the basic, deep, notice and invalid-record tables from one reading
    of the topic. Returns which table holds which record."""
    run = _Run(spark, "topic_fanout")
    tables = target_tables(run.root)
    _wait(topic_fanout(_topic_stream(spark, tables_dir), tables, run.checkpoint(), available_now=True))
    return placements(spark, tables)
