"""Streaming jobs over the topic.

Every job takes a streaming DataFrame of topic records (Kafka or a Parquet
topic export, see ``postflow.sources.topic``), a sink and a checkpoint
folder, and returns the started ``StreamingQuery``; the caller decides how
long to wait. The transformations are the batch ones, so a stream and a
batch over the same records produce the same rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow import schemas
from postflow.functions.hashtags import concat_hashtags, lower_tags, tag_names
from postflow.functions.payload import decode_utf8
from postflow.functions.time import delivered_post_time, post_time
from postflow.operators import parse as P
from postflow.operators import rules as R
from postflow.operators import sentiment as S
from postflow.operators import transforms as X
from postflow.operators.maintenance import apply_deletions, deletion_ids
from postflow.operators import records as RC
from postflow.sources.sinks import Table, read_small
from postflow.sources.landing import read_landing_stream
from postflow.sources.topic import kafka_sink_options
from postflow.streaming.sinks import BatchTable, ExactlyOnceJdbc

LATENESS = "48 hours"
RECORD_KEY = ["topic", "partition", "offset"]


def start_query(df: DataFrame, fn: Callable[[DataFrame, int, str], None], checkpoint: str, name: str | None,
           available_now: bool, output_mode: str = "append") -> StreamingQuery:
    """Start a query that calls ``fn`` with each micro-batch, its number and
    the id of the query, which stays the same for as long as its checkpoint."""
    def run(batch: DataFrame, batch_id: int) -> None:
        metadata = read_small(batch.sparkSession, os.path.join(checkpoint, "metadata"))
        fn(batch, batch_id, json.loads(metadata)["id"])

    w = df.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def unseen(rows: DataFrame, keys: list[str], table: BatchTable, number: int) -> DataFrame:
    """Rows whose key is in no batch of ``table`` but number ``number``.

    The range of the last key column (per value of the others: one row per
    topic partition for record keys, one in all for post ids) is pushed into
    the scan of stored keys, so only overlapping row groups are read.
    """
    *groups, last = keys
    near = F.lit(False)
    for r in rows.groupBy(*groups).agg(F.min(last).alias("lo"), F.max(last).alias("hi")).collect():
        here = F.col(last).between(F.lit(r["lo"]), F.lit(r["hi"]))
        for name in groups:
            here = here & (F.col(name) == F.lit(r[name]))
        near = near | here
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    stored = table.read(rows.sparkSession, ddl).where((F.col("_batch") != number) & near).select(*keys)
    return rows.join(stored, keys, "left_anti")


def once_each(table: BatchTable, keys: list[str], write: Callable[[DataFrame, int, str], None],
              rows: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int, str], None]:
    """A micro-batch writer that hands each key's first row to ``write``.

    The keys of every batch are stored beside ``table``, so a repeated row is
    found however much later it arrives, and no row is dropped as late.
    """
    seen = BatchTable(table.path.rstrip("/") + "_seen")

    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        distinct = rows(batch).dropDuplicates(keys).persist()
        number = seen.batch_number(batch.sparkSession, batch_id, query)
        write(unseen(distinct, keys, seen, number), batch_id, query)
        seen.write(distinct.select(*keys), batch_id, query)
        distinct.unpersist()

    return run


def append_to(table: Table | BatchTable | ExactlyOnceJdbc) -> Callable[[DataFrame, int, str], None]:
    """The micro-batch writer for a sink: batch folders and the exactly-once
    database sink take the batch id; a plain ``Table`` appends (at least
    once: a replayed batch is appended again)."""
    if isinstance(table, (BatchTable, ExactlyOnceJdbc)):
        return table.write
    return lambda batch, batch_id, query: table.append(batch)


# ------------------------------------------------------------ loads

def basic_stream(topic: DataFrame, table: Table | BatchTable, checkpoint: str, keyword: str = X.DEFAULT_KEYWORD,
                 available_now: bool = False) -> StreamingQuery:
    """Append keyword-matching basic posts to ``table`` micro-batch by
    micro-batch; invalid records are dropped."""
    return start_query(RC.basic_rows(topic, keyword), append_to(table), checkpoint, "basic_stream", available_now)


def deep_stream(topic: DataFrame, table: Table | BatchTable, checkpoint: str, keyword: str = X.DEFAULT_KEYWORD,
                hashtag: str = X.DEFAULT_HASHTAG, available_now: bool = False) -> StreamingQuery:
    """Append flattened posts matching keyword and hashtag to ``table``."""
    return start_query(RC.deep_rows(topic, keyword, hashtag), append_to(table), checkpoint, "deep_stream", available_now)


def committed_offsets(progress: DataFrame, query_name: str) -> dict[int, int]:
    """Per topic partition, the first offset not yet processed by
    ``query_name``: end_offset of its latest committed batch. One row per
    partition reaches the driver."""
    p = progress.where(F.col("query_name") == query_name)
    latest = p.groupBy("partition").agg(F.max_by("end_offset", "batch_id").alias("start"))
    return {r["partition"]: r["start"] for r in latest.collect()}


def from_offsets(topic: DataFrame, starts: dict[int, int]) -> DataFrame:
    """Records at or above each partition's start offset (a partition without
    one starts at its first offset). For Kafka, pass the same map as
    ``starting_offsets`` to the source instead."""
    if not starts:
        return topic
    # Plain comparisons joined by OR, so the file source can push them into
    # the Parquet scan and skip row groups below the committed offsets.
    cond = ~F.col("partition").isin(*starts)
    for part, off in sorted(starts.items()):
        cond = cond | ((F.col("partition") == F.lit(part)) & (F.col("offset") >= F.lit(off)))
    return topic.where(cond)


def resume_stream(topic: DataFrame, rows: Callable[[DataFrame], DataFrame], table: BatchTable,
                  progress: Table, query_name: str, checkpoint: str, last_batch_id: int,
                  available_now: bool = False) -> StreamingQuery:
    """Process records from the committed offsets on, append their rows, and
    after each micro-batch commit the new progress (one row per partition).
    Progress never moves back when a later batch holds lower offsets."""

    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        batch = batch.persist()
        table.write(rows(batch), batch_id, query)
        earlier = progress.read(batch.sparkSession).where(F.col("query_name") == query_name) \
            .groupBy("topic", "partition").agg(F.max("end_offset").alias("before"))
        done = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset")) \
            .join(earlier, ["topic", "partition"], "left") \
            .withColumn("end_offset", F.greatest("end_offset", "before"))
        progress.append(done.select(
            F.lit(query_name).alias("query_name"), F.lit(last_batch_id + 1 + batch_id).cast("long").alias("batch_id"),
            "topic", "partition", "end_offset", F.current_timestamp().alias("committed_at")))
        batch.unpersist()

    return start_query(topic, run, checkpoint, query_name, available_now)


def replay_safe_deep(topic: DataFrame, table: BatchTable, checkpoint: str, keyword: str = X.DEFAULT_KEYWORD,
                     hashtag: str = X.DEFAULT_HASHTAG, available_now: bool = False) -> StreamingQuery:
    """Deep load that never appends a topic record twice.

    Rows are stored with their record key (topic, partition, offset), so the
    rows and the record of what was processed are one write. Each batch
    skips records already in the table, and a replayed batch whose folder is
    committed is skipped. Reruns with a new checkpoint therefore add nothing old.
    """
    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        records = batch.dropDuplicates(RECORD_KEY).persist()
        new = unseen(records, RECORD_KEY, table, table.batch_number(batch.sparkSession, batch_id, query))
        table.write(RC.deep_rows(new, keyword, hashtag, keep=RECORD_KEY), batch_id, query)
        records.unpersist()

    return start_query(topic, run, checkpoint, "deep_replay_safe", available_now)


def stream_with_deletions(topic: DataFrame, rows: BatchTable, tombstones: BatchTable, checkpoint: str,
                          keyword: str = X.DEFAULT_KEYWORD, hashtag: str = X.DEFAULT_HASHTAG,
                          available_now: bool = False) -> StreamingQuery:
    """Deep load that honours deletion notices from the same stream.

    Each micro-batch appends its matching posts to ``rows`` and the ids its
    deletion notices name to ``tombstones``; both writes are proportional to
    the batch, never to the table. The deep table is ``rows`` without
    tombstoned ids (``deletions_applied``), so a notice removes its post
    whether it arrives before or after it, and the remembered ids keep
    hiding posts that arrive later. ``apply_deletions`` purges them
    physically during maintenance.
    """

    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        batch = batch.persist()
        tombstones.write(deletion_ids(batch), batch_id, query)
        rows.write(RC.deep_rows(batch, keyword, hashtag), batch_id, query)
        batch.unpersist()

    return start_query(topic, run, checkpoint, "deep_with_deletions", available_now)


def deletions_applied(spark: SparkSession, rows: BatchTable, tombstones: BatchTable) -> DataFrame:
    """The deep table as readers see it: stored rows whose id no deletion
    notice has named."""
    flat = "id bigint, text string, timestamp_ms string, userId bigint, userLocation string, hashtags string"
    deleted = tombstones.rows(spark, "id bigint").select("id").distinct()
    return apply_deletions(rows.rows(spark, flat), deleted)


# ------------------------------------------------------------ parsed records

def timed_posts(records: DataFrame) -> DataFrame:
    """Valid deep posts of topic records with post time, author and tags."""
    keep = ["partition", "offset", "timestamp"]
    decoded = records.select(*keep, decode_utf8(F.col("value")).alias("doc"))
    p = P.parse_json(decoded, schemas.POSTS_PARSE, keep=keep + ["doc"])
    p = p.where(F.col("id").isNotNull() & F.col("text").isNotNull()
                & F.col("user.id").isNotNull() & F.col("entities.hashtags").isNotNull())
    return p.select(*keep, "id", "text", "lang", F.col("user.id").alias("user_id"),
                    post_time(F.col("timestamp_ms")).alias("post_time"),
                    tag_names(F.col("entities.hashtags"), F.col("doc")).alias("tags"),
                    concat_hashtags(F.col("entities.hashtags")).alias("hashtags"))


def hashtag_window_counts(topic: DataFrame, table: BatchTable, checkpoint: str, available_now: bool = False,
                          finalized: BatchTable | None = None) -> StreamingQuery:
    """Hourly distinct-post counts per tag by post time.

    A post counts once per hour and tag, also when its deliveries differ in
    tags; window state is dropped after the lateness allowance. Each
    batch appends its updated counts to ``table`` (the latest per window and
    tag is the running result). With ``finalized``, windows that end at or
    before the watermark (newest post time seen minus the allowance) are
    appended there once, with their final counts.
    """
    p = timed_posts(topic).where(F.col("post_time").isNotNull()).withWatermark("post_time", LATENESS)
    t = p.select("id", "post_time", F.date_trunc("hour", "post_time").alias("hour"),
                 F.explode(F.array_distinct(lower_tags(F.col("tags")))).alias("tag"))
    t = t.dropDuplicatesWithinWatermark(["id", "hour", "tag"])
    g = t.groupBy(F.window("post_time", "1 hour"), "tag").agg(F.count(F.lit(1)).alias("n_posts"),
                                                              F.max("post_time").alias("newest"))
    out = g.select(F.col("window.start").alias("window_start"), "tag", "n_posts", "newest")
    allowance = F.expr(f"INTERVAL {LATENESS}")

    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        table.write(batch, batch_id, query)
        if finalized is None:
            return
        spark = batch.sparkSession
        log, number = table.read(spark), table.batch_number(spark, batch_id, query)
        marks = log.agg(F.max("newest").alias("now"),
                        F.max(F.when(F.col("_batch") != number, F.col("newest"))).alias("before")).first()
        if marks["now"] is None:
            return
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        closed = end <= F.lit(marks["now"]) - allowance
        if marks["before"] is not None:
            closed = closed & (end > F.lit(marks["before"]) - allowance)
        done = table.latest(spark, ["window_start", "tag"]).where(closed).select("window_start", "tag", "n_posts")
        finalized.write(done, batch_id, query)

    return start_query(out, run, checkpoint, "hashtag_window_counts", available_now, "update")


def dedupe_posts(topic: DataFrame, table: BatchTable, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """One flat row per post id: deliveries of an id that the table holds
    are left out, however late they come."""
    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        posts = RC.flat_rows(batch).dropDuplicates(["id"]).persist()
        new = unseen(posts, ["id"], table, table.batch_number(batch.sparkSession, batch_id, query))
        table.write(new.select(*schemas.FLAT_COLUMNS), batch_id, query)
        posts.unpersist()

    return start_query(topic, run, checkpoint, "dedupe_posts", available_now)


def rule_matches(topic: DataFrame, rules: DataFrame, table: BatchTable, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Each distinct topic record that is a valid deep post, matched against
    the tracking rules, which every batch reads as they are then."""
    def run(records: DataFrame, batch_id: int, query: str) -> None:
        m = R.match_rules(timed_posts(records), rules, ["partition", "offset", "id"], joined_hashtags="hashtags")
        table.write(m.select("partition", "offset", "rule_id", "id"), batch_id, query)

    return start_query(topic, once_each(table, RECORD_KEY, run), checkpoint, "rule_matches", available_now)


def volume_partials(topic: DataFrame, table: BatchTable, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per micro-batch, posts per (sliding window, author); windows are ten
    minutes long every five. Nothing is dropped as late: the running result
    sums the batches and counts distinct authors per window."""
    def run(records: DataFrame, batch_id: int, query: str) -> None:
        p = timed_posts(records).where(F.col("post_time").isNotNull())
        w = p.select(F.window("post_time", "10 minutes", "5 minutes").alias("w"), "user_id")
        g = w.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id") \
            .agg(F.count(F.lit(1)).alias("n"))
        table.write(g, batch_id, query)

    return start_query(topic, once_each(table, RECORD_KEY, run), checkpoint, "volume_sliding", available_now)


def merge_sessions(events: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge (key, session_start, session_end, n_posts) intervals whose gap
    is at most ``gap_seconds`` into sessions."""
    w = Window.partitionBy(key).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap_us = gap_seconds * 1_000_000
    new = F.when(prev_end.isNull() | ((F.unix_micros("session_start") - F.unix_micros(prev_end)) > gap_us), 1) \
        .otherwise(0)
    e = events.withColumn("__new", new)
    e = e.withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return e.groupBy(key, "__sid").agg(F.min("session_start").alias("session_start"),
                                       F.max("session_end").alias("session_end"),
                                       F.sum("n_posts").alias("n_posts")).drop("__sid")


def author_sessions(topic: DataFrame, table: BatchTable, checkpoint: str, gap_seconds: int = 1800,
                    available_now: bool = False, closed: BatchTable | None = None) -> StreamingQuery:
    """Per-author sessions by post time, kept in ``table``.

    Each micro-batch merges its posts (each post id once) into the stored sessions of the authors it
    touches and writes those authors' sessions again; an author's sessions
    are those of the latest batch that wrote them. A late post that bridges
    two sessions merges them, and nothing is dropped as late.

    With ``closed``, a session is also emitted there once the watermark
    (newest post time minus the allowance) passes its end plus the gap. A
    post that comes later still changes the session in ``table``.
    """
    def posts(batch: DataFrame) -> DataFrame:
        return timed_posts(batch).where(F.col("post_time").isNotNull()).select("id", "user_id", "post_time")

    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        users = batch.select("user_id").distinct()
        new = batch.select("user_id", F.col("post_time").alias("session_start"),
                           F.col("post_time").alias("session_end"), F.lit(1).cast("long").alias("n_posts"))
        ddl = "user_id bigint, session_start timestamp, session_end timestamp, n_posts bigint"
        number = table.batch_number(spark, batch_id, query)
        touched = table.read(spark, ddl).where(F.col("_batch") != number).join(users, "user_id", "left_semi")
        events = latest_by_key(touched, "user_id").unionByName(new)
        table.write(merge_sessions(events, "user_id", gap_seconds), batch_id, query)
        batch.unpersist()
        if closed is not None:
            emit_closed_sessions(spark, table, closed, batch_id, query, gap_seconds)

    return start_query(topic, once_each(table, ["id"], run, posts), checkpoint, "author_sessions", available_now)


def emit_closed_sessions(spark: SparkSession, table: BatchTable, closed: BatchTable, batch_id: int,
                         query: str, gap_seconds: int) -> None:
    """Append the sessions that this batch's watermark closes: current
    sessions whose end plus the gap lies behind the watermark now but not
    before this batch."""
    log, number = table.read(spark), table.batch_number(spark, batch_id, query)
    marks = log.agg(F.max("session_end").alias("now"),
                    F.max(F.when(F.col("_batch") != number, F.col("session_end"))).alias("before")).first()
    if marks["now"] is None:
        return
    allowance = F.expr(f"INTERVAL {LATENESS}")
    reach = F.col("session_end") + F.expr(f"INTERVAL {gap_seconds} SECONDS")
    cond = reach < F.lit(marks["now"]) - allowance
    if marks["before"] is not None:
        cond = cond & (reach >= F.lit(marks["before"]) - allowance)
    users = log.where(cond).select("user_id").distinct()
    current = latest_by_key(log.join(users, "user_id", "left_semi"), "user_id")
    closed.write(current.where(cond), batch_id, query)


def latest_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows of each key from the latest batch that wrote that key."""
    last = F.max("_batch").over(Window.partitionBy(key))
    return df.withColumn("__last", last).where(F.col("_batch") == F.col("__last")).drop("_batch", "__last")


def late_quarantine(topic: DataFrame, late: BatchTable, main: BatchTable, checkpoint: str,
                    limit_seconds: int = 6 * 3600, keyword: str = X.DEFAULT_KEYWORD,
                    hashtag: str = X.DEFAULT_HASHTAG, available_now: bool = False) -> StreamingQuery:
    """Divert late posts (broker time more than the limit after post time)
    to ``late``; the others continue to the deep load into ``main``."""
    def run(records: DataFrame, batch_id: int, query: str) -> None:
        v = RC.valid_deep_rows(records, ["partition", "offset", "timestamp", "value"])
        lateness = F.unix_millis("timestamp") - F.unix_millis(delivered_post_time(F.col("timestamp_ms"), F.col("value")))
        batch = v.withColumn("lateness_ms", lateness).drop("value").withColumn(
            "is_late", F.coalesce(F.col("lateness_ms") > F.lit(limit_seconds * 1000), F.lit(False))).persist()
        late.write(batch.where("is_late").select("partition", "offset", "id", "lateness_ms"), batch_id, query)
        on_time = batch.where(~F.col("is_late")).drop("is_late", "lateness_ms")
        main.write(X.deep_transform(on_time, keyword, hashtag), batch_id, query)
        batch.unpersist()

    return start_query(topic, once_each(late, RECORD_KEY, run), checkpoint, "late_quarantine", available_now)


def notice_monitor(topic: DataFrame, table: BatchTable, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Five-minute counts by broker time of control notices and malformed
    records. Each batch appends the counts of its records; their sum per
    window and kind is the running result."""
    def run(records: DataFrame, batch_id: int, query: str) -> None:
        k = P.classify(records, keep=["timestamp"]).where(F.col("kind").isin(*schemas.NOTICE_KINDS, "malformed"))
        g = k.groupBy(F.window("timestamp", "5 minutes"), "kind").agg(F.count(F.lit(1)).alias("n"))
        table.write(g.select(F.col("window.start").alias("window_start"), "kind", "n"), batch_id, query)

    return start_query(topic, once_each(table, RECORD_KEY, run), checkpoint, "notice_monitor", available_now)


def score_stream(topic: DataFrame, model_path: str, table: BatchTable, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Label each distinct valid deep post record with the saved sentiment
    model, loaded once when the query starts."""
    model = PipelineModel.load(model_path)

    def run(records: DataFrame, batch_id: int, query: str) -> None:
        v = RC.valid_deep_rows(records, ["partition", "offset"])
        scored = S.score(model, v.select("partition", "offset", "id", "text"), keep=["partition", "offset", "id"])
        table.write(scored.select("partition", "offset", "id", "label"), batch_id, query)

    return start_query(topic, once_each(table, RECORD_KEY, run), checkpoint, "sentiment_scoring", available_now)


# ------------------------------------------------------------ landing files

def landing_ingest(spark: SparkSession, landing: str, checkpoint: str, **options) -> StreamingQuery:
    """Forward new landing files to the topic as they appear. The file
    source records processed files in the checkpoint, so each file is read
    once across restarts; files present at start are included. Takes the
    options of ``forward_to_topic``."""
    return forward_to_topic(read_landing_stream(spark, landing), checkpoint, **options)


def forward_to_topic(lines: DataFrame, checkpoint: str, *, lang: str = "en", rate: float = 1.0,
                     topic_name: str = "social_posts", kafka: dict | None = None, topic_path: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Publish the posts of a stream of landing lines, as ``forward_lines``
    selects them, to Kafka or to the topic folder ``topic_path``."""
    records = RC.topic_records(RC.forward_lines(lines, lang, rate), topic_name)
    if kafka is not None:
        w = records.select("value").writeStream.format("kafka").options(**kafka_sink_options(topic_name, kafka))
    else:
        out = records.select("key", "value", "topic", F.lit(None).cast("int").alias("partition"),
                             F.lit(None).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
                             F.lit(0).alias("timestampType"))
        w = out.writeStream.format("parquet").option("path", topic_path)
    w = w.option("checkpointLocation", checkpoint).queryName("landing_ingest")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
