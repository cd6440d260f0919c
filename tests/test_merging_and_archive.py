"""Merged stream tables, the hourly archive and the nightly refresh."""

import collections
import datetime as dt
import hashlib
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

import brute as B
from helpers import expect_keyed, multiset
from postflow.operators.records import flat_rows
from postflow.plans import streams as S
from postflow.plans import upkeep as U
from postflow.sources.tables import read_table
from postflow.sources.topic import read_topic_stream
from postflow.streaming import merging
from postflow.streaming.archive import add_records, archived
from postflow.streaming.merging import MergingTable, merging_stream


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="merging-")


def files(root):
    return sorted(os.path.join(f, n) for f, _, names in os.walk(root) for n in names)


def test_merging_keeps_every_row_once(spark, root, monkeypatch):
    monkeypatch.setattr(merging, "GROUP", 4)
    table = MergingTable(os.path.join(root, "t"))
    assert table.rows(spark, "id bigint").count() == 0 and not table.merge(spark)
    for n in range(11):
        table.write(spark.range(n, n + 2).coalesce(1), n, "a")
        table.write(spark.range(100).coalesce(1), n, "a")  # a batch that is repeated adds nothing
        if n in (2, 3, 8):
            assert table.merge(spark)
        assert multiset(table.rows(spark, "id bigint")) == collections.Counter((i,) for k in range(n + 1) for i in (k, k + 1))
    table.write(spark.range(7), 0, "b")  # a query with a checkpoint of its own
    assert table.merge(spark)
    before = files(root)
    assert len(table.parts(spark)) == 2 and table.rows(spark, "id bigint").count() == 29
    assert not table.merge(spark) and files(root) == before


def test_what_a_broken_off_merge_leaves_is_not_read(spark, root):
    table = MergingTable(root)
    for n in range(3):
        table.write(spark.range(5), n, "a")
    table.merge(spark)
    table.write(spark.range(5), 3, "a")
    # Folders without their marker, as a merge leaves them that was stopped.
    spark.range(99).write.parquet(os.path.join(root, "a", "merged", "x"))
    os.makedirs(os.path.join(root, "a", "lists", "1", "x"))
    assert table.rows(spark, "id bigint").count() == 20
    assert table.merge(spark) and table.rows(spark, "id bigint").count() == 20 and len(table.parts(spark)) == 1


def test_readers_and_merges_beside_a_running_stream(spark, data_root, root):
    tables = os.path.join(data_root, "sf0.001")
    topic, table = os.path.join(root, "topic"), MergingTable(os.path.join(root, "posts"))
    read_table(spark, tables, "feed_topic").repartition(12).write.parquet(topic)
    done, counts, faults = threading.Event(), [], []

    def look():
        try:
            while not done.is_set():
                counts.append(table.rows(spark, S.FLAT_DDL).count())
                table.merge(spark)
        except Exception as e:
            faults.append(e)

    def run():
        rows = flat_rows(read_topic_stream(spark, topic, max_files_per_trigger=1))
        merging_stream(rows, table, os.path.join(root, "checkpoint"), available_now=True, merge_every=100).awaitTermination()

    thread = threading.Thread(target=look)
    thread.start()
    try:
        run()
        run()  # a restart adds nothing
    finally:
        done.set()
        thread.join()
    assert not faults and counts == sorted(counts)
    table.merge(spark)
    assert len(table.parts(spark)) == 1
    assert multiset(table.rows(spark, S.FLAT_DDL)) == multiset(flat_rows(read_table(spark, tables, "feed_topic")))


def test_topic_archive(spark, tables):
    exp = {}
    for r in B.table(tables, "feed_topic"):
        t = r["timestamp"] if r["timestamp"].tzinfo is None else r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        v = r["value"]
        exp[(r["topic"], r["partition"], r["offset"])] = (
            t, t.date(), t.hour, None if v is None else len(v), None if v is None else hashlib.md5(v).hexdigest())
    expect_keyed(S.job_topic_archive(spark, tables), ["topic", "partition", "offset"],
                 ["timestamp", "day", "hour", "n_bytes", "payload_md5"], exp)


def test_archive_after_a_write_cut_short(spark, data_root, root):
    topic = read_table(spark, os.path.join(data_root, "sf0.001"), "feed_topic")
    add_records(topic.where(F.col("offset") % 3 == 0), root)
    add_records(topic, root)
    assert archived(spark, root).count() == topic.select("topic", "partition", "offset").distinct().count()
    first = topic.agg(F.min("timestamp")).select(F.date_format("min(timestamp)", "yyyy-MM-dd"), F.hour("min(timestamp)")).first()
    one = archived(spark, root).where(f"day = '{first[0]}' AND hour = {first[1]}")
    assert one.count() > 0
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString()


def test_deep_table_refresh(spark, tables):
    notices = [(r["doc"], r["obj"]) for r in B.topic_records(tables)]
    for r in B.table(tables, "feed_lines"):
        doc = r["value"].removeprefix("﻿").removesuffix("\r")
        notices.append((doc, B.load_object(doc)))
    deleted, scrubbed = set(), {}
    for doc, o in notices:
        kind = B.kind(doc)
        n = o[kind] if kind in ("delete", "scrub_geo") else None
        if kind == "delete" and isinstance(n, dict) and isinstance(n.get("status"), dict):
            deleted.add(B.as_long(n["status"].get("id")))
        if kind == "scrub_geo" and isinstance(n, dict):
            user, last = B.as_long(n.get("user_id")), B.as_long(n.get("up_to_status_id"))
            if user is not None and last is not None:
                scrubbed[user] = max(last, scrubbed.get(user, last))
    new = {r["id"]: tuple(r)[:6] for r in U.unified_posts(spark, tables).collect() if B.matches(tuple(r)[:6])}
    old = collections.defaultdict(list)
    for r in B.table(tables, "deep_status_rows"):
        old[r["id"]].append(tuple(r[c] for c in ("id", "text", "timestamp_ms", "userId", "userLocation", "hashtags")))
    low = lambda v: (v is not None, v or "")
    kept = {i: max(rows, key=lambda f: (f[2] is not None, float(f[2] or 0), f[1], low(f[4]), f[5])) for i, rows in old.items()}
    exp = {}
    for i, f in (kept | new).items():
        if i not in deleted:
            exp[(i,)] = (*f[1:4], None if f[3] in scrubbed and i <= scrubbed[f[3]] else f[4], f[5])
    got = U.job_deep_table_refresh(spark, tables)
    expect_keyed(got, ["id"], ["text", "timestamp_ms", "userId", "userLocation", "hashtags"], exp)
    notices = read_table(spark, tables, "feed_topic").select("value")
    again = U.refreshed(got, got.limit(0), notices)
    assert multiset(again) == multiset(got)
