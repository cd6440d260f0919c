"""How a value that authors state about themselves changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postflow.functions.time import utc_day

PERIODS = ["user_id", "from_id", "location", "valid_from", "valid_to", "n_posts"]


def _periods(rows: DataFrame, *group: str) -> DataFrame:
    """Successive rows of a group that have the same location as one row."""
    in_order = Window.partitionBy(*group).orderBy("start")
    before = F.lag(F.struct("location")).over(in_order)
    changed = before.isNull() | ~before["location"].eqNullSafe(F.col("location"))
    numbered = rows.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(in_order))
    return numbered.groupBy(*group, "period", "location").agg(F.min("start").alias("start"), F.sum("n_posts").alias("n_posts")) \
        .drop("period")


def location_history(posts: DataFrame) -> DataFrame:
    """Every period in which an author gave the same location, from ``posts``
    with ``id``, ``user_id``, ``location`` and ``post_time``, one row an id.

    An author's posts are taken in the order of their time, then id. A period
    lasts until the next one starts; the latest has no end. No location is a
    location like any other, and posts without a time don't count. Periods are
    found within each day first, so an author with very many posts is spread
    over tasks and only the day's periods meet.
    """
    each = posts.where("post_time IS NOT NULL").select(
        "user_id", "location", F.struct("post_time", "id").alias("start"), F.lit(1).cast("bigint").alias("n_posts"),
        utc_day(F.col("post_time")).alias("day"))
    found = _periods(_periods(each, "user_id", "day"), "user_id")
    next_start = F.lead("start").over(Window.partitionBy("user_id").orderBy("start"))
    return found.select("*", F.col("start.id").alias("from_id"), F.col("start.post_time").alias("valid_from"),
                        next_start["post_time"].alias("valid_to")).select(*PERIODS)
