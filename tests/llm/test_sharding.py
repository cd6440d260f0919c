import collections
import zlib

from postflow.llm.sharding import shard_documents


def test_shards_follow_weights_and_slots_have_no_gaps(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('é', int(id % 7)) AS text", "id AS slot", "1 AS shard")
    rows = shard_documents(docs, [1.0, 1.0, 2.0]).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == 2 * (r.doc_id % 7) + 1
        assert r.text_crc32 == zlib.crc32(("é" * (r.doc_id % 7)).encode())
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.45 < len(slots[2]) / 4000 < 0.55
    assert 0.15 < sum(r.grown_shard == 3 for r in rows) / 4000 < 0.25


def test_odd_rows(documents):
    rows = shard_documents(documents([(1, None), (1, None), (None, "x"), (None, "x"), (2, "")]), [1.0] * 2).collect()
    assert len(rows) == 5
    assert {r["size"] for r in rows if r.doc_id == 1} == {1}
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == 5


def test_empty_table(documents, spark):
    assert shard_documents(spark.createDataFrame([], "doc_id bigint, text string"), [1.0]).count() == 0
