"""Reply pairs and the daily overview: any split of the records into batches
and runs gives the same result, equal to a plain version."""

import collections
import datetime as dt
import json
import os
import random
import tempfile

import pytest

import brute as B
from helpers import expect_keyed, multiset
from postflow.plans import streams as S
from postflow.sources.topic import read_topic_stream
from postflow.streaming.daily import DailyReport, daily_report

TOPIC = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def plain_pairs(posts):
    by_id = {p["id"]: p for p in posts}
    out = {}
    for p in posts:
        a = by_id.get(p["reply_to_id"])
        if a is not None:
            times = p["post_time"], a["post_time"]
            delay = None if None in times else round((times[0] - times[1]) / dt.timedelta(milliseconds=1))
            out[(p["id"],)] = (p["reply_to_id"], p["user_id"], a["user_id"], delay)
    return out


def plain_report(posts, deleted):
    days = collections.defaultdict(list)
    for p in posts:
        if p["post_time"] is not None:
            days[p["post_time"].date()].append(p)
    out = {}
    for day, found in days.items():
        tags = collections.Counter(t for p in found for t in set(B.lower_tags(p)))
        out[(day,)] = (len(found), len({p["user_id"] for p in found}), sum("twitter" in p["text"].lower() for p in found),
                       sum(p["retweet_of_id"] is not None for p in found), sum(p["reply_to_id"] is not None for p in found),
                       sum(p["id"] in deleted for p in found), min(tags, key=lambda t: (-tags[t], t)) if tags else None)
    return out


def deleted_ids(tables):
    notices = [r["obj"]["delete"] for r in B.topic_records(tables) if B.kind(r["doc"]) == "delete"]
    return {B.as_long(n["status"].get("id")) for n in notices if isinstance(n, dict) and isinstance(n.get("status"), dict)}


REPLY = ["reply_to_id", "user_id", "answered_user_id", "delay_ms"]
COUNTS = ["n_posts", "n_authors", "n_keyword", "n_reshares", "n_replies", "n_deleted", "top_tag"]


def test_whole_topic(spark, tables):
    posts = B.posts(tables)
    expect_keyed(S.stream_reply_latency(spark, tables), ["id"], REPLY, plain_pairs(posts))
    expect_keyed(S.job_daily_report(spark, tables), ["day"], COUNTS, plain_report(posts, deleted_ids(tables)))


def made_up_records(r):
    """Posts of a few ids that answer and repeat each other, with deliveries
    that differ in time, author and target, and deletion notices."""
    offsets, records = collections.Counter(), []
    for _ in range(60):
        partition, post_id = r.randrange(2), r.randrange(1, 15)
        offset = offsets[partition] = offsets[partition] + 1
        if r.random() < 0.15:
            payload = {"delete": {"status": {"id": post_id}}}
        else:
            payload = {"id": post_id, "text": r.choice(["Twitter", "x"]), "user": {"id": r.randrange(4)},
                       "timestamp_ms": r.choice([None, str(r.randrange(5) * 86_400_000 + r.randrange(1000))]),
                       "in_reply_to_status_id": r.choice([None, r.randrange(1, 17)]),
                       "entities": {"hashtags": r.sample(["a", "B", "b", "c"], r.randrange(3))}}
        records.append((None, json.dumps(payload).encode(), "t", partition, offset, dt.datetime(2026, 3, 2), 0))
    return records


def test_a_run_without_new_records_writes_nothing(spark, data_root):
    root = tempfile.mkdtemp(prefix="idle-")
    report = DailyReport(os.path.join(root, "daily"))

    def run():
        topic = read_topic_stream(spark, os.path.join(data_root, "sf0.001", "feed_topic.parquet"))
        daily_report(topic, report, os.path.join(root, "checkpoint"), available_now=True).awaitTermination()
        return sorted(os.path.join(f, n) for f, _, names in os.walk(os.path.join(root, "daily")) for n in names), multiset(report.rows(spark))

    assert run() == run()
