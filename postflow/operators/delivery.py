"""Reports on how records were delivered: offsets, repeats, delays, sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postflow import schemas
from postflow.config import ensure_checkpoint_dir
from postflow.functions.time import utc_floor, utc_hour


def partition_offset_report(topic: DataFrame) -> DataFrame:
    g = topic.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("offset").alias("n_records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return g.select("topic", "partition", "n_rows", "n_records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("gaps"),
                    (F.col("n_rows") - F.col("n_records")).alias("repeated"),
                    "first_time", "last_time")


def duplicate_posts(valid: DataFrame) -> DataFrame:
    """Ids delivered two or more times among valid post rows (with
    ``partition``, ``offset`` and ``value``)."""
    g = valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("partition", "offset").alias("offsets"),
        F.count_distinct(F.sha2("value", 256)).alias("payloads"))  # digests are what is shuffled
    return g.where(F.col("deliveries") >= 2)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic record (topic, partition, offset): identical repeated
    rows collapse."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def with_delay(df: DataFrame) -> DataFrame:
    """Adds ``delay_ms``: broker time minus post time, in milliseconds."""
    return df.withColumn("delay_ms", F.unix_millis("timestamp") - F.unix_millis("post_time"))


def exact_quantiles(df: DataFrame, group: str, value: str, qs: dict[str, float], bucket: int = 1000) -> DataFrame:
    """Exact nearest-rank quantiles per group: the smallest value with at
    least q of the group's values at or below it.

    Two passes keep every step small: a histogram of ``bucket``-wide value
    ranges per group locates the range holding each target rank, then only
    the values in those ranges are counted and ranked. Both passes aggregate
    map-side; the windows run over histogram bins, never over rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    d = df.select(group, value, F.floor(F.col(value) / F.lit(bucket)).alias("__b")).checkpoint(eager=True)
    hist = d.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("c"), F.max(value).alias("__max"))
    w = Window.partitionBy(group).orderBy("__b")
    hist = (hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("n", F.sum("c").over(Window.partitionBy(group))))
    targets = None
    for name, q in qs.items():
        rank = F.greatest(F.ceil(F.col("n") * F.lit(q)), F.lit(1))
        t = hist.where((F.col("cum") >= rank) & (F.col("cum") - F.col("c") < rank)).select(
            group, F.lit(name).alias("q"), "__b", (rank - (F.col("cum") - F.col("c"))).alias("r"))
        targets = t if targets is None else targets.unionByName(t)
    # Second pass: values of the target bins only, ranked within their bin.
    bins = targets.select(group, "__b").distinct()
    vals = d.join(bins, [group, "__b"], "left_semi").groupBy(group, "__b", value).agg(F.count(F.lit(1)).alias("c"))
    wb = Window.partitionBy(group, "__b").orderBy(value)
    vals = vals.withColumn("cum", F.sum("c").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
    picked = targets.join(vals, [group, "__b"]).where(
        (F.col("cum") >= F.col("r")) & (F.col("cum") - F.col("c") < F.col("r"))).select(group, "q", value)
    wide = picked.groupBy(group).pivot("q", list(qs)).agg(F.first(value))
    totals = hist.groupBy(group).agg(F.max("n").alias("n"), F.max("__max").alias("__max"))
    return totals.join(wide, group).select(group, "n", *list(qs), "__max")


def latency_stats(records: DataFrame) -> DataFrame:
    d = with_delay(records).withColumn("hour", utc_hour(F.col("post_time")))
    q = exact_quantiles(d, "hour", "delay_ms", {"p50": 0.5, "p95": 0.95})
    return q.select("hour", "n", "p50", "p95", F.col("__max").alias("max_delay"))


def late_records(records: DataFrame, limit_seconds: int) -> DataFrame:
    d = with_delay(records)
    late = d.where(F.col("delay_ms") > F.lit(limit_seconds * 1000))
    return late.select("partition", "offset", "id", "post_time", F.col("timestamp").alias("broker_time"),
                       F.col("delay_ms").alias("lateness_ms"))


def source_overlap(topic_ids: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Per id: whether and how often it has a valid post in each source."""
    both = (line_ids.select("id", F.lit(1).alias("l"), F.lit(0).alias("t"))
            .unionByName(topic_ids.select("id", F.lit(0).alias("l"), F.lit(1).alias("t"))))
    g = both.groupBy("id").agg(F.sum("l").alias("line_copies"), F.sum("t").alias("topic_copies"))
    return g.select("id", (F.col("line_copies") > 0).alias("in_lines"), (F.col("topic_copies") > 0).alias("in_topic"),
                    "line_copies", "topic_copies")


def unify(topic_flat: DataFrame, line_flat: DataFrame) -> DataFrame:
    """One FLAT row per id from a chosen copy: a topic copy wins over a line
    copy; among topic copies the smallest (partition, offset), among line
    copies the smallest (file_name, line_no).

    Both sides share one ordering struct (source rank, partition, file name,
    offset or line number), so the choice is a single min-aggregation.
    """
    rest = [c for c in schemas.FLAT_COLUMNS if c != "id"]
    t = topic_flat.select("id", F.lit(0).alias("src"), F.col("partition").cast("long").alias("part"),
                          F.lit(None).cast("string").alias("file"), F.col("offset").alias("pos"), *rest)
    l = line_flat.select("id", F.lit(1).alias("src"), F.lit(None).cast("long").alias("part"),
                         F.col("file_name").alias("file"), F.col("line_no").alias("pos"), *rest)
    g = t.unionByName(l).groupBy("id").agg(F.min(F.struct("src", "part", "file", "pos", *rest)).alias("r"))
    return g.select("id", *[F.col("r")[c].alias(c) for c in rest],
                    F.when(F.col("r.src") == 0, "topic").otherwise("lines").alias("source"))


def daily_coverage(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Per ``day`` of the posts in ``feed`` (``id``, ``day``), the share of the
    ``known`` posts of that day that the feed has, and how many posts there
    were in all if it has the same share of the others."""
    per_day = feed.where("day IS NOT NULL").groupBy("day").agg(F.count(F.lit(1)).alias("n_feed"))
    checked = known.where("day IS NOT NULL").join(feed.select("id", F.lit(True).alias("delivered")), "id", "left") \
        .groupBy("day").agg(F.count(F.lit(1)).alias("n_known"), F.count("delivered").alias("n_delivered"))
    counted = per_day.join(checked, "day", "left").fillna(0, ["n_known", "n_delivered"])
    coverage = F.when(F.col("n_known") > 0, F.col("n_delivered") / F.col("n_known"))
    return counted.withColumn("coverage", coverage) \
        .withColumn("estimated_posts", F.when(F.col("coverage") > 0, F.col("n_feed") / F.col("coverage")))


def deletion_lag(notices: DataFrame, posts: DataFrame) -> DataFrame:
    """Per deletion notice record: the id it names, whether that post is in
    the feed, and how long after the post time the notice reached the
    broker. ``notices`` has (partition, offset, timestamp, deleted_id);
    ``posts`` has (id, post_time)."""
    p = posts.select(F.col("id").alias("deleted_id"), "post_time", F.lit(True).alias("found"))
    j = notices.join(p, "deleted_id", "left")
    return j.select("partition", "offset", "deleted_id", F.coalesce("found", F.lit(False)).alias("post_found"),
                    (F.unix_millis("timestamp") - F.unix_millis("post_time")).alias("lag_ms"))


def silence_gaps(records: DataFrame, limit_seconds: int) -> DataFrame:
    """Times over ``limit_seconds`` between successive records of a topic
    partition, and from its last record to the newest of the topic (then
    ``gap_end`` is null). ``announced``: the topic has a warning in the gap.

    Takes the columns topic, partition, timestamp and ``kind``. A gap never
    lies within one slot of that length, so first and last times per slot are
    enough, and no partition's records go to one task.
    """
    warned = F.when(F.col("kind") == "warning", F.col("timestamp"))
    slots = records.groupBy("topic", "partition", utc_floor(F.col("timestamp"), limit_seconds).alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.min(warned).alias("first_warning"), F.max(warned).alias("last_warning"))
    newest = slots.groupBy("topic").agg(F.max("last").alias("newest"))
    following = F.lead("first").over(Window.partitionBy("topic", "partition").orderBy("slot"))
    gaps = slots.select("topic", "partition", F.col("last").alias("gap_start"), following.alias("gap_end")) \
        .join(newest, "topic").withColumn("until", F.coalesce("gap_end", "newest"))
    length = F.unix_micros("until") - F.unix_micros("gap_start")
    gaps = gaps.withColumn("gap_ms", F.floor(length / 1000)).where(length > limit_seconds * 1_000_000)
    warnings = slots.where("first_warning IS NOT NULL").groupBy("topic", "slot").agg(
        F.min("first_warning").alias("first_warning"), F.max("last_warning").alias("last_warning"))
    step = F.make_dt_interval(secs=F.lit(limit_seconds))
    covered = F.sequence(utc_floor(F.col("gap_start"), limit_seconds), utc_floor(F.col("until"), limit_seconds), step)
    inside = F.coalesce((F.col("last_warning") >= F.col("gap_start")) & (F.col("first_warning") <= F.col("until")), F.lit(False))
    return gaps.withColumn("slot", F.explode(covered)).join(warnings, ["topic", "slot"], "left") \
        .groupBy("topic", "partition", "gap_start", "gap_end", "gap_ms").agg(F.max(inside).alias("announced"))
