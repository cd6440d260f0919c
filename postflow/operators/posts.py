"""The analytic posts table: one row per valid deep post id."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postflow import schemas
from postflow.functions.hashtags import concat_hashtags, tag_names
from postflow.functions.payload import decode_utf8
from postflow.functions.time import post_time
from postflow.operators.parse import decode_value, parse_json, required_present

POST_COLUMNS = [f.name for f in schemas.POSTS.fields]


def parse_posts(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every valid deep post record of the topic with the posts-table fields
    (not deduplicated), plus ``urls`` (expanded URLs) for link reports,
    ``joined_hashtags`` (the flat row's hashtag string) for rule matching and
    ``source`` (the posting client) for client reports."""
    keep = list(keep or ["partition", "offset"])
    decoded = topic.select(*keep, decode_utf8(F.col("value")).alias("doc"))
    p = parse_json(decoded, schemas.POSTS_PARSE, keep=keep + ["doc"])
    p = p.where(F.col("id").isNotNull() & F.col("text").isNotNull()
                & F.col("user.id").isNotNull() & F.col("entities.hashtags").isNotNull())
    mentions = F.col("entities.user_mentions")
    urls = F.col("entities.urls")
    return p.select(
        "id",
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.location").alias("location"),
        "lang", "text",
        post_time(F.col("timestamp_ms")).alias("post_time"),
        tag_names(F.col("entities.hashtags"), F.col("doc")).alias("tags"),
        F.filter(F.transform(mentions, lambda m: m["id"]), lambda i: i.isNotNull()).alias("mention_ids"),
        F.col("in_reply_to_status_id").alias("reply_to_id"),
        F.col("retweeted_status.id").alias("retweet_of_id"),
        F.filter(F.transform(urls, lambda u: u["expanded_url"]), lambda u: u.isNotNull()).alias("urls"),
        concat_hashtags(F.col("entities.hashtags")).alias("joined_hashtags"),
        "source",
        *[c for c in keep],
    )


def first_delivery(df: DataFrame, key: str = "id", order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple.

    A min over a struct led by the ordering columns, so the work is a single
    aggregation with map-side partial results; a hot key costs one partial
    value per task, not a sorted group.
    """
    order = order or ["partition", "offset"]
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    g = df.groupBy(key).agg(F.min(packed).alias("__r"))
    return g.select(key, *[F.col("__r")[c].alias(c) for c in order + rest])


def build_posts(topic: DataFrame, extra: list[str] | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """The posts table: valid deep posts deduplicated by id, keeping the
    delivery with the smallest (partition, offset). ``extra`` adds
    ``urls`` and/or ``joined_hashtags`` from the chosen delivery.

    ``columns`` narrows the table to what a report reads, so the
    deduplicating aggregation carries only those fields through its shuffle.
    """
    cols = list(columns or POST_COLUMNS) + list(extra or [])
    for c in ("id", "partition", "offset"):
        if c not in cols:
            cols.append(c)
    parsed = parse_posts(topic).select(*cols)
    return first_delivery(parsed).select(*cols)


def reshared_copies(topic: DataFrame) -> DataFrame:
    """Originals that are no valid post of the topic themselves, from the
    copies in its posts: the copy of the first delivery, and ``n_copies``,
    the number of posts that have one. Copies without id or text don't count."""
    decoded = decode_value(topic, ["partition", "offset"])
    p = parse_json(decoded, schemas.RESHARES, keep=["partition", "offset"]).where(required_present(schemas.DEEP_REQUIRED))
    posts = first_delivery(p.select("id", "partition", "offset", F.col("retweeted_status").alias("copy")))
    copies = posts.where("copy.id IS NOT NULL AND copy.text IS NOT NULL")
    first = F.min(F.struct("partition", "offset", "copy.user.id", "copy.user.screen_name", "copy.text")).alias("first")
    originals = copies.groupBy(F.col("copy.id").alias("id")).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return originals.join(posts.select("id"), "id", "left_anti").select(
        "id", F.col("first.id").alias("user_id"), "first.screen_name", "first.text", "n_copies")
