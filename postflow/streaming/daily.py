"""A daily overview of the feed that is kept up to date from new records alone.

``changes`` holds one narrow row for every post, under its day. New records add
rows there, and only the days that these rows belong to are counted again. A
post can leave a day, when an earlier delivery of it turns up with another post
time, and a deletion notice can name a post of any day, seen or not.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.hashtags import lower_tags
from postflow.functions.text import contains_keyword
from postflow.functions.time import utc_day
from postflow.operators import transforms as X
from postflow.operators.maintenance import deletion_ids
from postflow.operators.posts import first_delivery, parse_posts
from postflow.streaming.jobs import start_query
from postflow.streaming.sinks import BatchTable

CHANGES = ("day date, id bigint, partition int, offset bigint, change string, user_id bigint, keyword boolean, "
           "reshare boolean, reply boolean, tags array<string>")
REPORT = ("day date, n_posts bigint, n_authors bigint, n_keyword bigint, n_reshares bigint, n_replies bigint, "
          "n_deleted bigint, top_tag string")


def post_facts(topic: DataFrame, keyword: str) -> DataFrame:
    """What the overview counts of each post, from its first delivery."""
    posts = first_delivery(parse_posts(topic).select("id", "partition", "offset", "user_id", "text", "post_time", "tags",
                                                     "reply_to_id", "retweet_of_id"))
    return posts.select(
        utc_day(F.col("post_time")).alias("day"), "id", "partition", "offset", F.lit("post").alias("change"), "user_id",
        contains_keyword(F.col("text"), keyword).alias("keyword"), F.col("retweet_of_id").isNotNull().alias("reshare"),
        F.col("reply_to_id").isNotNull().alias("reply"), F.array_distinct(lower_tags(F.col("tags"))).alias("tags"))


def day_rows(changes: DataFrame) -> DataFrame:
    """The overview of every day in ``changes``: all rows of these days."""
    post = F.struct("user_id", "keyword", "reshare", "reply", "tags")
    state = changes.groupBy("day", "id").agg(
        F.max_by(F.when(F.col("change") == "post", post), F.when(F.col("change") != "deleted", F.col("_batch"))).alias("post"),
        F.max(F.col("change") == "deleted").alias("deleted")).where("post IS NOT NULL").select("day", "post.*", "deleted")
    counts = state.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_authors"),
        *[F.count_if(F.col(flag)).alias(name) for flag, name in
          (("keyword", "n_keyword"), ("reshare", "n_reshares"), ("reply", "n_replies"), ("deleted", "n_deleted"))])
    uses = state.select("day", F.explode("tags").alias("tag")).groupBy("day", "tag").count()
    top = uses.groupBy("day").agg(F.min(F.struct(-F.col("count"), "tag"))["tag"].alias("top_tag"))
    return counts.join(top, "day", "left")


class DailyReport:
    """The overview and what it needs to correct itself, in one folder."""

    def __init__(self, path: str):
        self.changes, self.deletions, self.report = (BatchTable(os.path.join(path, n)) for n in ("changes", "deletions", "report"))

    def _before(self, spark: SparkSession, table: BatchTable, ddl: str, ids: DataFrame, number: int) -> DataFrame:
        """Rows of earlier batches whose id is in ``ids``. The range of ids
        goes into the scan, so row groups of other times are skipped."""
        ends = ids.agg(F.min("id"), F.max("id")).first()
        near = table.read(spark, ddl).where((F.col("_batch") < number) & F.col("id").between(F.lit(ends[0]), F.lit(ends[1])))
        return near.join(ids.select("id").distinct(), "id", "left_semi")

    def update(self, batch: DataFrame, batch_id: int, query: str, keyword: str) -> None:
        """Take in new topic records and count the days they touch again."""
        spark = batch.sparkSession
        number = self.changes.batch_number(spark, batch_id, query)
        batch = batch.persist()
        self.deletions.write(deletion_ids(batch), batch_id, query)
        notices = self.deletions.read(spark, "id bigint").where(F.col("_batch") == number).select("id")
        arrived = post_facts(batch, keyword).persist()

        ids = arrived.select("id").union(notices)
        known = self._before(spark, self.changes, CHANGES, ids, number).where("change = 'post'") \
            .groupBy("id").agg(F.min(F.struct("partition", "offset", "day")).alias("known"))
        added = arrived.join(known, "id", "left").where("known IS NULL OR (partition, offset) < (known.partition, known.offset)").persist()
        posts = added.select(*arrived.columns)
        left = added.where("known IS NOT NULL AND NOT known.day <=> day").select("known.day", "id", F.lit("gone").alias("change"))
        named = notices.union(self._before(spark, self.deletions, "id bigint", ids, number).select("id")).distinct()
        where_now = posts.select("id", "day").union(
            known.join(posts, "id", "left_anti").join(notices, "id", "left_semi").select("id", "known.day"))
        deleted = where_now.join(named, "id", "left_semi").select("day", "id", F.lit("deleted").alias("change"))
        rows = posts.unionByName(left, True).unionByName(deleted, True)
        self.changes.write(rows.sortWithinPartitions("day", "id"), batch_id, query)
        for frame in (added, arrived, batch):
            frame.unpersist()

        changes = self.changes.read(spark, CHANGES)
        touched = changes.where((F.col("_batch") == number) & F.col("day").isNotNull()).select("day").distinct()
        days = [r["day"] for r in touched.collect()]
        if days:
            again = day_rows(changes.where(F.col("day").isin(days)))
            self.report.write(touched.join(again, "day", "left"), batch_id, query)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The overview as it is now. A day that lost all its posts has no row."""
        return self.report.latest(spark, ["day"], REPORT).where("n_posts > 0")


def daily_report(topic: DataFrame, report: DailyReport, checkpoint: str, keyword: str = X.DEFAULT_KEYWORD,
                 available_now: bool = False) -> StreamingQuery:
    """Keep ``report`` up to date with the stream ``topic``."""
    return start_query(topic, lambda batch, batch_id, query: report.update(batch, batch_id, query, keyword), checkpoint,
                       "daily_report", available_now)
