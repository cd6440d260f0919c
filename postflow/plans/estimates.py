"""Approximate reports with bounded error and mergeable state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postflow.functions.hashtags import lower_tags
from postflow.functions.text import code_point_length
from postflow.functions.time import delivered_post_time, utc_day, utc_hour
from postflow.operators import records as RC
from postflow.operators import sketches as S
from postflow.operators.delivery import with_delay
from postflow.operators.posts import build_posts
from postflow.plans.upkeep import _timed_records
from postflow.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return build_posts(read_table(spark, tables_dir, "feed_topic"), columns=columns)


def distinct_authors_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per UTC day from HLL sketches over every delivery."""
    v = RC.valid_deep_rows(read_table(spark, tables_dir, "feed_topic"), ["value"])
    v = v.select(F.col("user.id").alias("user_id"), delivered_post_time(F.col("timestamp_ms"), F.col("value")).alias("post_time"))
    v = v.where(F.col("post_time").isNotNull()).withColumn("day", utc_day(F.col("post_time")))
    return S.distinct_estimate(v, ["day"], "user_id", "approx_authors").select("day", "approx_authors")


def distinct_tags_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _posts(spark, tables_dir, ["tags", "post_time"]).where(F.col("post_time").isNotNull())
    t = p.select(utc_hour(F.col("post_time")).alias("hour"), F.explode(lower_tags(F.col("tags"))).alias("tag"))
    return S.distinct_estimate(t, ["hour"], "tag", "approx_tags").select("hour", "approx_tags")


def hashtag_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _posts(spark, tables_dir, ["tags"])
    items = p.select(F.explode(lower_tags(F.col("tags"))).alias("item"))
    return S.heavy_hitters(items).select(F.col("item").alias("tag"), "approx_uses")


def text_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _posts(spark, tables_dir, ["lang", "text"]).where(F.col("lang").isNotNull())
    p = p.select("lang", code_point_length(F.col("text")).alias("len"))
    return S.approx_quantiles(p, "lang", "len", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def delivery_latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = with_delay(_timed_records(spark, tables_dir)).withColumn("hour", utc_hour(F.col("post_time")))
    q = S.kll_quantiles(d, "hour", "delay_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return q.select("hour", "n", "p50", "p95", "p99")
