"""One reading of the topic for several tables, and the inventory of fields."""

import collections
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import brute as B
from helpers import expect_keyed, expect_multiset
from postflow import schemas
from postflow.operators import fields, parse
from postflow.plans import reports, streams
from postflow.sources.tables import read_table
from postflow.sources.topic import read_topic_stream
from postflow.streaming.fanout import placements, target_tables, topic_fanout, wanted_rows

DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def records(folder):
    return {(r["topic"], r["partition"], r["offset"]): r for r in B.topic_records(folder)}


def placed(folder):
    out = []
    for key, r in records(folder).items():
        kind, post, o = B.kind(r["doc"]), B.deep(r["obj"]), r["obj"] or {}
        number, text = B.as_long(o.get("id")), B.as_text(o.get("text"))
        if number is not None and text is not None and B.KEYWORD in text.lower():
            out.append(("basic", *key, number))
        if post and B.matches(B.flat(post)):
            out.append(("deep", *key, number))
        if kind in B.NOTICES:
            out.append(("notices", *key, None))
        elif not post:
            out.append(("invalid", *key, None))
    return out


def test_every_record_goes_to_all_its_tables(spark, tables):
    expect_multiset(streams.job_topic_fanout(spark, tables), placed(tables))


def test_only_what_the_tables_take_is_held_in_parts_of_their_own(spark):
    def post(text):
        return json.dumps({"id": 1, "text": text, "user": {"id": 2}, "entities": {"hashtags": []}, "filler": "x" * 1000})

    docs = [post("Twitter"), post("else"), "{made-up broken payload"] * 40
    topic = spark.createDataFrame([(None, d.encode(), "t", 0, i, None, 0) for i, d in enumerate(docs)], DDL).coalesce(1)
    held = wanted_rows(parse.deep_with_reason(topic, ["topic", "partition", "offset"]))
    rows = held.select("offset", "doc").collect()
    assert {r["offset"]: r["doc"] for r in rows} == {i: None if i % 3 == 0 else d for i, d in enumerate(docs) if i % 3 != 1}
    assert "hashpartitioning(topic" in held._jdf.queryExecution().toString()


@pytest.mark.parametrize("same_checkpoint", [True, False])
def test_next_run_completes_the_tables_that_a_failure_left_out(spark, data_root, monkeypatch, same_checkpoint):
    tables, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="fanout-")
    topic, folder = read_table(spark, tables, "feed_topic"), os.path.join(root, "topic")
    for b in range(2):
        topic.where(F.pmod("offset", F.lit(2)) == b).coalesce(1).write.mode("append").parquet(folder)
    targets = target_tables(root)
    write = targets["notices"].write

    def fail(df, batch_id, query=""):
        if batch_id == 1:
            raise RuntimeError("made-up failure between two tables")
        write(df, batch_id, query)

    def run(checkpoint):
        stream = read_topic_stream(spark, folder, max_files_per_trigger=1)
        query = topic_fanout(stream, targets, os.path.join(root, checkpoint), available_now=True)
        query.awaitTermination()

    with monkeypatch.context() as m:
        m.setattr(targets["notices"], "write", fail)
        with pytest.raises(Exception, match="made-up failure"):
            run("a")
    run("a" if same_checkpoint else "b")
    expect_multiset(placements(spark, targets), placed(tables))


def walk(value, path, found):
    """Every value below ``value`` with its path, by recursion."""
    inner = value.items() if isinstance(value, dict) else [(None, v) for v in value] if isinstance(value, list) else []
    for key, v in inner:
        at = f"{path}[]" if key is None else key if path is None else f"{path}.{key}"
        name = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "number"}.get(type(v), "null")
        found.append((at, name))
        walk(v, at, found)
    return found


DECLARED = {"id": "integer", "text": "string", "timestamp_ms": "string", "user": "object", "user.id": "integer",
            "user.location": "string", "entities": "object", "entities.hashtags": "array", "entities.hashtags[]": "string"}


def test_field_inventory(spark, tables):
    n_records, n_values = collections.Counter(), collections.Counter()
    for r in records(tables).values():
        found = walk(r["obj"], None, []) if r["obj"] else []
        n_records.update(set(found))
        n_values.update(found)
    expect_keyed(reports.payload_field_inventory(spark, tables), ["path", "type"], ["n_records", "n_values", "declared"],
                 {k: (n_records[k], n_values[k], DECLARED.get(k[0])) for k in n_values})


def test_field_inventory_of_odd_payloads(spark, monkeypatch):
    monkeypatch.setattr(fields, "HELD_FIELDS", 2)
    docs = ['{"a": [1, 1.0, 1e3, [true, null]], "A": {}, "": {"": "x"}}', '{"a": NaN}', "[1]", "", "{", '{"a": ' + "9" * 5000 + "}",
            json.dumps({"a": {"b": 1}, "a.b": "one path, two fields"}), "[" * 100_000, "{}"]
    rows = [(None, d.encode(), "t", 0, i, None, 0) for i, d in enumerate(docs)]
    rows += [rows[0], (None, b"\xff", "t", 0, 90, None, 0), (None, None, "t", 0, 91, None, 0)]
    found = fields.field_inventory(spark.createDataFrame(rows, DDL), schemas.DEEP).drop("declared")
    expect_multiset(found, [
        ("a", "array", 1, 1), ("a[]", "integer", 1, 1), ("a[]", "number", 1, 2), ("a[]", "array", 1, 1), ("a[][]", "boolean", 1, 1),
        ("a[][]", "null", 1, 1), ("A", "object", 1, 1), ("", "object", 1, 1), (".", "string", 1, 1), ("a", "integer", 1, 1),
        ("a", "object", 1, 1), ("a.b", "integer", 1, 1), ("a.b", "string", 1, 1)])
    assert fields.field_inventory(spark.createDataFrame([], DDL), schemas.DEEP).count() == 0
