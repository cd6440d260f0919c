"""Reports over the posts table built from the topic.

Each report reads the topic export of ``tables_dir``, builds the posts it
needs (valid deep posts, one per id) and aggregates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postflow import schemas
from postflow.functions.time import utc_day
from postflow.operators import analytics as A
from postflow.operators import rules as R
from postflow.operators.fields import field_inventory
from postflow.operators.posts import build_posts
from postflow.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str, columns: list[str], extra: list[str] | None = None) -> DataFrame:
    return build_posts(read_table(spark, tables_dir, "feed_topic"), extra=extra, columns=columns)


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hashtag_counts(_posts(spark, tables_dir, ["tags"]))


def top_hashtags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_hashtags_daily(_posts(spark, tables_dir, ["tags", "post_time"]))


def author_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_post_counts(_posts(spark, tables_dir, ["user_id", "post_time", "tags", "retweet_of_id"]))


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_authors(_posts(spark, tables_dir, ["user_id", "screen_name"]))


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.location_counts(_posts(spark, tables_dir, ["user_id", "location"]))


def keyword_share_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.keyword_share_by_lang(_posts(spark, tables_dir, ["lang", "text"]), "twitter")


def hourly_volume_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_volume_by_lang(_posts(spark, tables_dir, ["lang", "post_time"]))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hashtag_cooccurrence(_posts(spark, tables_dir, ["tags"]))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mention_counts(_posts(spark, tables_dir, ["user_id", "mention_ids"]))


def retweet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.retweet_counts(_posts(spark, tables_dir, ["user_id", "retweet_of_id", "post_time"]))


def url_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.url_domain_counts(_posts(spark, tables_dir, ["id"], extra=["urls"]))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.term_frequency(_posts(spark, tables_dir, ["lang", "text"]))


def author_location_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_location_mode(_posts(spark, tables_dir, ["user_id", "location"]))


def hashtag_trend_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hashtag_trend_spikes(_posts(spark, tables_dir, ["tags", "post_time"]))


def new_hashtags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.new_hashtags_daily(_posts(spark, tables_dir, ["tags", "post_time"]))


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_sessions(_posts(spark, tables_dir, ["user_id", "post_time"]))


def reply_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reply_counts(_posts(spark, tables_dir, ["user_id", "reply_to_id"]))


def _rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = read_table(spark, tables_dir, "track_rules")
    posts = _posts(spark, tables_dir, ["user_id", "lang", "text", "post_time"], extra=["joined_hashtags"])
    return R.match_rules(posts, rules, ["id", "user_id", "post_time"], joined_hashtags="joined_hashtags")


def rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_matches(spark, tables_dir).select("id", "rule_id")


def rule_match_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _rule_matches(spark, tables_dir).where(F.col("post_time").isNotNull())
    return m.groupBy("rule_id", utc_day(F.col("post_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_authors"))


def source_app_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and authors per posting client."""
    return A.source_app_counts(_posts(spark, tables_dir, ["user_id"], extra=["source"]))


def author_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author and UTC hour of day."""
    return A.author_hourly_profile(_posts(spark, tables_dir, ["user_id", "post_time"]))


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the feed's payloads beside what the deep load declares."""
    return field_inventory(read_table(spark, tables_dir, "feed_topic"), schemas.DEEP)
