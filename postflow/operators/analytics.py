"""Reports over the posts table (one row per post id).

All aggregations are expressed as groupBy/window plans so that Spark combines
partial results map-side before shuffling; per-post arrays (tags, mentions,
links) are exploded row-locally, and "distinct per post" is decided inside the
row rather than by a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from postflow.config import ensure_checkpoint_dir
from postflow.functions.hashtags import lower_tags
from postflow.functions.text import contains_keyword, normalize_location, words
from postflow.functions.time import utc_day, utc_hour
from postflow.functions.urls import url_host


def _first_in_array(arr: Column, pos: Column, item: Column) -> Column:
    """True when ``item`` at 0-based ``pos`` is its first occurrence."""
    return F.array_position(arr, item) == pos + 1


def exploded_with_first(df: DataFrame, arr: Column, name: str, keep: list[str]) -> DataFrame:
    """One row per array element with ``first``: whether it is the element's
    first occurrence in its row."""
    tmp = df.select(*keep, arr.alias("__arr"))
    ex = tmp.select(*keep, "__arr", F.posexplode("__arr").alias("__pos", name))
    return ex.select(*keep, name, _first_in_array(F.col("__arr"), F.col("__pos"), F.col(name)).alias("first"))


def post_tags(posts: DataFrame, keep: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """(keep..., tag) per lower-cased tag of each post, once per post when
    ``distinct``."""
    keep = list(keep or ["id"])
    tags = lower_tags(F.col("tags"))
    if distinct:
        tags = F.array_distinct(tags)
    return posts.select(*keep, F.explode(tags).alias("tag"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    ex = exploded_with_first(posts, lower_tags(F.col("tags")), "tag", [])
    return ex.groupBy("tag").agg(F.sum(F.col("first").cast("long")).alias("n_posts"),
                                 F.count(F.lit(1)).alias("n_uses"))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k with no
    ties. Spark applies the limit per task before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_hashtags_daily(posts: DataFrame, k: int = 10) -> DataFrame:
    p = posts.where(F.col("post_time").isNotNull()).withColumn("day", utc_day(F.col("post_time")))
    counts = post_tags(p, ["day"]).groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n_posts"))
    top = top_per_group(counts, ["day"], [F.col("n_posts").desc(), F.col("tag").asc()], k, "tag_rank")
    return top.select("day", "tag_rank", "tag", "n_posts")


def author_post_counts(posts: DataFrame) -> DataFrame:
    """Per author: posts, first and last post time, distinct tags and
    retweets, in one pass over the posts.

    Each post yields one row for itself (tag null) and one per distinct
    lower-cased tag; grouping by (author, tag) then by author gives every
    figure without a second scan or a join, and both levels aggregate
    map-side, so a prolific author never lands whole in one task.
    """
    tags = F.array_distinct(lower_tags(F.col("tags")))
    rows = posts.select("user_id", "post_time", F.col("retweet_of_id").isNotNull().cast("long").alias("rt"),
                        F.explode(F.concat(F.array(F.lit(None).cast("string")), tags)).alias("tag"))
    g1 = rows.groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("c"), F.min("post_time").alias("lo"),
                                            F.max("post_time").alias("hi"), F.sum("rt").alias("rt"))
    own = F.col("tag").isNull()
    g2 = g1.groupBy("user_id").agg(
        F.sum(F.when(own, F.col("c"))).alias("n_posts"),
        F.min(F.when(own, F.col("lo"))).alias("first_post"),
        F.max(F.when(own, F.col("hi"))).alias("last_post"),
        F.count("tag").alias("n_tags"),
        F.sum(F.when(own, F.col("rt"))).alias("n_retweets"))
    return g2.select("user_id", "n_posts", "first_post", "last_post", "n_tags", "n_retweets")


def top_authors(posts: DataFrame, k: int = 100) -> DataFrame:
    per_author = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.max_by("screen_name", "id").alias("screen_name"))
    top = per_author.orderBy(F.col("n_posts").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_posts").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("author_rank"), "user_id", "screen_name", "n_posts")


def location_counts(posts: DataFrame) -> DataFrame:
    p = posts.select(normalize_location(F.col("location")).alias("location"), "user_id")
    return (p.where(F.col("location").isNotNull()).groupBy("location")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_authors")))


def keyword_share_by_lang(posts: DataFrame, keyword: str = "twitter") -> DataFrame:
    g = posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(contains_keyword(F.col("text"), keyword).cast("long")).alias("n_keyword"))
    return g.select("lang", "n_posts", "n_keyword", (F.col("n_keyword") / F.col("n_posts")).alias("share"))


def hourly_volume_by_lang(posts: DataFrame) -> DataFrame:
    p = posts.where(F.col("post_time").isNotNull())
    return p.groupBy(utc_hour(F.col("post_time")).alias("hour"), "lang").agg(F.count(F.lit(1)).alias("n_posts"))


def tag_pairs(tags: Column) -> Column:
    """Every unordered pair (a, b), a < b, of a sorted distinct tag array."""
    n = F.size(tags)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.slice(tags, i + 1, F.greatest(n - i, F.lit(1))),
                              lambda b: F.struct(F.element_at(tags, i).alias("tag_a"), b.alias("tag_b")))))


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    sets = posts.select(F.array_sort(F.array_distinct(lower_tags(F.col("tags")))).alias("t"))
    sets = sets.where(F.size("t") >= 2)
    pairs = sets.select(F.inline(tag_pairs(F.col("t"))))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))


def mention_counts(posts: DataFrame) -> DataFrame:
    ex = posts.select("user_id", F.explode(F.array_distinct("mention_ids")).alias("mentioned_id"))
    return ex.groupBy("mentioned_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                          F.count_distinct("user_id").alias("n_authors"))


def retweet_counts(posts: DataFrame) -> DataFrame:
    r = posts.where(F.col("retweet_of_id").isNotNull())
    return r.groupBy(F.col("retweet_of_id").alias("original_id")).agg(
        F.count(F.lit(1)).alias("n_retweets"),
        F.count_distinct("user_id").alias("n_retweeters"),
        F.min("post_time").alias("first_retweet"))


def url_domain_counts(posts_with_urls: DataFrame) -> DataFrame:
    hosts = F.filter(F.transform(F.col("urls"), url_host), lambda h: h.isNotNull())
    ex = exploded_with_first(posts_with_urls, hosts, "host", [])
    return ex.groupBy("host").agg(F.sum(F.col("first").cast("long")).alias("n_posts"),
                                  F.count(F.lit(1)).alias("n_links"))


def term_frequency(posts: DataFrame, k: int = 20) -> DataFrame:
    p = posts.where(F.col("lang").isNotNull())
    ex = p.select("lang", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counts = ex.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n_posts"))
    top = top_per_group(counts, ["lang"], [F.col("n_posts").desc(), F.col("word").asc()], k, "word_rank")
    return top.select("lang", "word_rank", "word", "n_posts")


def author_location_mode(posts: DataFrame) -> DataFrame:
    p = posts.select("user_id", normalize_location(F.col("location")).alias("loc"))
    per = p.groupBy("user_id", "loc").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("loc").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("loc").alias("loc"))))
    g = per.groupBy("user_id").agg(best.alias("best"), F.count("loc").alias("n_locations"))
    return g.select("user_id", F.col("best.loc").alias("location"), "n_locations")


def new_hashtags_daily(posts: DataFrame) -> DataFrame:
    p = posts.where(F.col("post_time").isNotNull())
    ex = post_tags(p, ["id", "post_time"])
    g = ex.groupBy("tag").agg(F.min(F.struct("post_time", "id")).alias("f"))
    return g.select("tag", utc_day(F.col("f.post_time")).alias("first_day"),
                    F.col("f.post_time").alias("first_time"), F.col("f.id").alias("first_post_id"))


def hashtag_trend_spikes(posts: DataFrame, min_count: int = 10, factor: float = 3.0,
                         hours: int = 24) -> DataFrame:
    """Hours where a tag's post count is at least ``min_count`` and at least
    ``factor`` times its mean over the preceding ``hours`` hours (missing
    hours count as 0). Hours whose look-back window starts before the first
    posted hour are skipped."""
    p = posts.where(F.col("post_time").isNotNull())
    # Counts per (tag, hour), plus one row per hour with posts (tag null) that
    # gives the first posted hour; materialised once, so the posts are built
    # once and the first hour is read from the small aggregate.
    rows = p.select(utc_hour(F.col("post_time")).alias("hour"),
                    F.explode(F.concat(F.array(F.lit(None).cast("string")),
                                       F.array_distinct(lower_tags(F.col("tags"))))).alias("tag"))
    ensure_checkpoint_dir(posts.sparkSession)
    all_counts = rows.groupBy("tag", "hour").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    first_hour = all_counts.where(F.col("tag").isNull()).agg(F.min("hour")).first()[0]
    if first_hour is None:
        return posts.sparkSession.createDataFrame([], "tag string, hour timestamp, n bigint, baseline double")
    counts = all_counts.where(F.col("tag").isNotNull())
    secs = F.unix_seconds(F.col("hour"))
    w = Window.partitionBy("tag").orderBy(secs).rangeBetween(-hours * 3600, -3600)
    with_base = counts.withColumn("baseline", F.coalesce(F.sum("n").over(w), F.lit(0)) / F.lit(float(hours)))
    earliest_ok = F.unix_seconds(F.lit(first_hour).cast("timestamp")) + hours * 3600
    return with_base.where((secs >= earliest_ok) & (F.col("n") >= min_count)
                           & (F.col("n") >= F.lit(factor) * F.col("baseline"))) \
        .select("tag", "hour", "n", "baseline")


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
             bucket_seconds: int = 3600) -> DataFrame:
    """Split each key's events into sessions: consecutive events at most
    ``gap_seconds`` apart share a session.

    Two levels keep a hot key from landing in one task: sessions are first
    built per (key, time bucket), then sessions of consecutive buckets that lie
    within the gap of each other are merged per key, over far fewer rows.
    """
    e = events.select(F.col(key).alias("k"), F.col(ts).alias("t"),
                      F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).alias("b"))
    w1 = Window.partitionBy("k", "b").orderBy("t")
    gap_us = gap_seconds * 1_000_000
    prev = F.lag("t").over(w1)
    e = e.withColumn("new", F.when(prev.isNull() | ((F.unix_micros("t") - F.unix_micros(prev)) > gap_us), 1)
                     .otherwise(0))
    e = e.withColumn("s", F.sum("new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    level1 = e.groupBy("k", "b", "s").agg(F.min("t").alias("start"), F.max("t").alias("end"),
                                          F.count(F.lit(1)).alias("n"))
    w2 = Window.partitionBy("k").orderBy("start", "b")
    prev_end = F.lag("end").over(w2)
    level1 = level1.withColumn("new", F.when(prev_end.isNull() | (
        (F.unix_micros("start") - F.unix_micros(prev_end)) > gap_us), 1).otherwise(0))
    level1 = level1.withColumn("sid", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out = level1.groupBy("k", "sid").agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                                         F.sum("n").alias("n_posts"))
    return out.select(F.col("k").alias(key), "session_start", "session_end", "n_posts")


def author_sessions(posts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    p = posts.where(F.col("post_time").isNotNull())
    return sessions(p, "user_id", "post_time", gap_seconds)


def reply_counts(posts: DataFrame) -> DataFrame:
    """Per replied-to id: replies, distinct repliers and whether the id is a
    post of the feed, in one pass: each post yields a row for itself and one
    for the post it replies to."""
    me = F.struct(F.col("id").alias("post_id"), F.lit(None).cast("long").alias("replier"), F.lit(True).alias("own"))
    target = F.struct(F.col("reply_to_id").alias("post_id"), F.col("user_id").alias("replier"),
                      F.lit(False).alias("own"))
    rows = posts.select(F.inline(F.array(me, target))).where(F.col("post_id").isNotNull())
    g = rows.groupBy("post_id").agg(
        F.count("replier").alias("n_replies"),
        F.count_distinct("replier").alias("n_repliers"),
        F.max("own").alias("in_feed"))
    return g.where(F.col("n_replies") > 0)


def client_name(source: Column) -> Column:
    """The posting client's name: the text of the HTML anchor in ``source``,
    or the whole field trimmed when it holds no anchor."""
    anchor = F.regexp_extract(source, r"<a[^>]*>(.*?)</a>", 1)
    return F.when(anchor != "", anchor).otherwise(F.trim(source))


def source_app_counts(posts: DataFrame) -> DataFrame:
    p = posts.select(client_name(F.col("source")).alias("app"), "user_id")
    return p.groupBy("app").agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_authors"))


def author_hourly_profile(posts: DataFrame) -> DataFrame:
    """Posts per author and UTC hour of day (0-23); automated accounts post
    around the clock."""
    p = posts.where(F.col("post_time").isNotNull())
    hod = F.pmod(F.floor(F.unix_seconds("post_time") / 3600), F.lit(24)).cast("int")
    return p.groupBy("user_id", hod.alias("hour_of_day")).agg(F.count(F.lit(1)).alias("n_posts"))
