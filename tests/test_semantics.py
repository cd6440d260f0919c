"""Record-level rules on small rows built here, including odd ones."""

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import expect_multiset
from postflow.operators import records as RC
from postflow.operators import transforms as X
from postflow.operators.posts import build_posts


def topic(spark, payloads):
    rows = [(None, None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8")), "t", 0, i)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")


def post(i, text, tags, uid=1, loc="italy", ts="1772409600001"):
    import json
    return json.dumps({"id": i, "text": text, "timestamp_ms": ts, "user": {"id": uid, "location": loc},
                       "entities": {"hashtags": tags}})


# Three small made-up posts: the second and third mention the keyword, none has the hashtag.
EXAMPLES = [
    (1, "lunch by the harbour", "1772409600001", 1, "italy", ["{noon}", "{sailing}"]),
    (2, "posting from TWITTER again", "1772409600002", 2, "italy", ["{late}"]),
    (3, "left twitter for a week", "1772409600003", 3, "france", ["{break}", "{sailing}"]),
]


def test_keyword_filter_example(spark):
    t = topic(spark, [post(i, x, h, u, loc, ts) for i, x, ts, u, loc, h in EXAMPLES])
    expect_multiset(RC.basic_rows(t), [(2, "posting from TWITTER again", "1772409600002"),
                                      (3, "left twitter for a week", "1772409600003")])


def test_deep_load_without_hashtag_gives_no_rows(spark):
    t = topic(spark, [post(i, x, h, u, loc, ts) for i, x, ts, u, loc, h in EXAMPLES])
    assert RC.deep_rows(t).count() == 0


def test_deep_load_with_hashtag_keeps_the_post(spark):
    rows = list(EXAMPLES)
    rows[2] = rows[2][:5] + (["{break}", "{elonmusk}"],)
    t = topic(spark, [post(i, x, h, u, loc, ts) for i, x, ts, u, loc, h in rows])
    expect_multiset(RC.deep_rows(t), [(3, "left twitter for a week", "1772409600003", 3, "france",
                                      "{break}{elonmusk}")])


def test_flattening_joins_hashtags(spark):
    t = topic(spark, [post(1, "tide tables", ["{sea}", "{moon}"], 7, "norway", "1772409600009")])
    expect_multiset(RC.flat_rows(t), [(1, "tide tables", "1772409600009", 7, "norway", "{sea}{moon}")])


@pytest.mark.parametrize("text,match", [("TWITTER", True), ("Twitterverse", True), ("twit ter", False)])
def test_keyword_is_case_insensitive_substring(spark, text, match):
    t = topic(spark, [post(1, text, ["elonmusk"])])
    assert (RC.deep_rows(t).count() == 1) == match


@pytest.mark.parametrize("tags,joined,match", [
    (["ElonMusk"], "ElonMusk", False),
    (["elonmuskfan"], "elonmuskfan", True),
    (["elon", "musk"], "elonmusk", True),
    ([{"text": "elonmusk", "indices": [0, 9]}], '{"text":"elonmusk","indices":[0,9]}', True),
    ([], "", False),
    (["x", None], "xnull", False),
])
def test_hashtag_join_and_match(spark, tags, joined, match):
    t = topic(spark, [post(1, "twitter", tags)])
    assert RC.flat_rows(t).first()["hashtags"] == joined
    assert (RC.deep_rows(t).count() == 1) == match


def test_ids_above_2_pow_53_stay_exact(spark):
    big = 2**62 + 1
    t = topic(spark, ['{"id": %d, "text": "twitter", "user": {"id": %d}, "entities": {"hashtags": ["elonmusk"]}}'
                      % (big, big - 2)])
    r = RC.deep_rows(t).first()
    assert r["id"] == big and r["userId"] == big - 2


def test_numeric_timestamp_keeps_digits_and_duplicates_stay(spark):
    p = '{"id": 5, "text": "twitter", "timestamp_ms": 1772518944500, "user": {"id": 1}, "entities": {"hashtags": ["elonmusk"]}}'
    t = topic(spark, [p, p])
    rows = RC.deep_rows(t).collect()
    assert [r["timestamp_ms"] for r in rows] == ["1772518944500", "1772518944500"]


# Made-up payloads for the test: broken, empty, wrongly typed or wrongly cased.
INVALID = {
    "empty": [None, ""],
    "malformed": [b"\xff\xfe{}", '{"id": 1, "text": "a"', "not json", "[1, 2]", '"str"', "null", " ",
                  '{"id": 1, "text": "a"} xyz', '{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', "{'id': 1, 'text': 'a'}",
                  '{"id": 1, "text": "a\tb"}', '{"id": NaN}'],
    "notice": ['{"delete": {"status": {"id": 1}}}', '{"limit": {"track": 3}}',
               '{"scrub_geo": {"up_to_status_id": 4}}', '{"warning": {"code": "X"}}'],
    "no_id": ['{"id": "12", "text": "t", "user": {"id": 1}, "entities": {"hashtags": []}}',
              '{"id_str": "12", "text": "t"}', '{"id": null, "text": "t"}'],
    "no_text": ['{"id": 1, "Text": "t", "user": {"id": 1}, "entities": {"hashtags": []}}',
                '{"id": 1, "text": 5, "user": {"id": 1}, "entities": {"hashtags": []}}',
                '{"id": 1, "text": {"a": "t"}, "user": {"id": 1}, "entities": {"hashtags": []}}'],
    "no_user_id": ['{"id": 1, "text": "t", "user": {"id": null}, "entities": {"hashtags": []}}',
                   '{"id": 1, "text": "t", "entities": {"hashtags": []}}'],
    "no_hashtags": ['{"id": 1, "text": "t", "user": {"id": 2}, "entities": {"hashtags": "x"}}',
                    '{"id": 1, "text": "t", "user": {"id": 2}}'],
}


def test_invalid_records_are_dropped_with_reasons(spark):
    payloads, reasons = [], []
    for reason, ps in INVALID.items():
        payloads += ps
        reasons += [reason] * len(ps)
    t = topic(spark, payloads)
    assert RC.flat_rows(t).count() == 0
    got = collections.Counter(r["reason"] for r in RC.quarantine(t).collect())
    assert got == collections.Counter(reasons)


def test_fields_of_another_json_type_are_null(spark):
    # Made-up post whose fields have unusual types: each keeps its value only if the type is right.
    doc = ('{"id": 1, "text": "t", "timestamp_ms": -1000, "lang": 5, "user": {"id": 2, "location": 7, "screen_name": ["s"]}, '
           '"entities": {"hashtags": ["{\\"text\\":\\"x\\"}", {"text": "y"}, {"text": 6}, null, "z"], "user_mentions": [{"id": 3}, {"id": "4"}]}}')
    row = build_posts(topic(spark, [doc])).selectExpr("*", "unix_millis(post_time) AS ms").first()
    assert (row["lang"], row["location"], row["screen_name"], row["ms"]) == (None, None, None, -1000)
    assert row["tags"] == ['{"text":"x"}', "y", "z"] and row["mention_ids"] == [3]
    flat = RC.flat_rows(topic(spark, [doc, doc.replace("-1000", '{"a": 1}')])).collect()
    assert [r["timestamp_ms"] for r in flat] == ["-1000", None]
    assert flat[0]["hashtags"] == '{"text":"x"}{"text":"y"}{"text":6}nullz'


def test_fail_mode_raises(spark):
    t = topic(spark, ['{"id": null, "text": "twitter"}'])
    with pytest.raises(Exception):
        RC.deep_rows(t, on_invalid="fail").collect()


def test_mapper_must_return_flat_schema(spark):
    t = topic(spark, [post(1, "twitter", ["elonmusk"])])
    with pytest.raises(ValueError):
        RC.deep_rows(t, mapper=lambda df: df.select("id", "text"))


def test_lowercase_mapper_lets_mixed_case_tags_through(spark):
    t = topic(spark, [post(1, "twitter", ["ElonMusk"])])
    assert RC.deep_rows(t).count() == 0
    assert RC.deep_rows(t, mapper=X.lowercase_hashtags_mapper).count() == 1


def test_missing_rows_ignores_multiplicity(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id bigint, t string")
    b = spark.createDataFrame([(1, "x")], "id bigint, t string")
    assert [tuple(r) for r in X.missing_rows(a, b).collect()] == [(2, None)]
    assert X.has_missing_rows(a, b)


def test_deep_plan_parses_once_without_shuffle_or_python(spark, data_root):
    t = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_topic.parquet"))
    plan = RC.deep_rows(t)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


# Made-up posts whose extra fields have wrong JSON types.
WRONG_EXTRAS = [5, "x", [1, 2], {"id": "q"}, [{"id": "q"}], [["n"]], None, True]


@pytest.mark.parametrize("field", ["retweeted_status", "in_reply_to_status_id", "user.screen_name",
                                   "entities.user_mentions", "entities.urls", "lang", "source"])
def test_wrong_extra_fields_do_not_change_validity(spark, field):
    import json
    payloads = []
    for i, v in enumerate(WRONG_EXTRAS):
        d = {"id": i, "text": "t", "user": {"id": 1, "screen_name": "s"},
             "entities": {"hashtags": ["a"], "user_mentions": [{"id": 2}], "urls": []}}
        if "." in field:
            a, b = field.split(".")
            d[a][b] = v
        else:
            d[field] = v
        payloads.append(json.dumps(d))
    t = topic(spark, payloads)
    assert RC.flat_rows(t).count() == len(WRONG_EXTRAS)
    assert build_posts(t).count() == len(WRONG_EXTRAS)


def test_pandas_mapper_matches_column_mapper(spark, data_root):
    def lower_tags(pdf):
        out = pdf.rename(columns={"user_id": "userId", "user_location": "userLocation"})
        out["hashtags"] = [None if h is None else "".join("null" if x is None else x.lower() for x in h)
                           for h in pdf["hashtags"]]
        return out

    t = topic(spark, [post(1, "twitter", ["ElonMusk", None]), post(2, "twitter", ["x"]), post(3, "no", ["elonmusk"])])
    got = RC.deep_rows(t, mapper=X.pandas_mapper(lower_tags))
    expect_multiset(got, [tuple(r) for r in RC.deep_rows(t, mapper=X.lowercase_hashtags_mapper).collect()])
    assert got.count() == 1


def test_exact_quantiles_match_nearest_rank(spark):
    import random
    from brute import percentile_nearest_rank
    from postflow.operators.delivery import exact_quantiles
    rnd = random.Random(7)
    rows = []
    for g in range(5):
        for _ in range(rnd.randint(1, 400)):
            rows.append((g, rnd.choice([rnd.randint(-5000, 5000), rnd.randint(0, 3) * 1000, 999, 1000, -1])))
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {r["g"]: r for r in exact_quantiles(df, "g", "v", {"p50": 0.5, "p95": 0.95, "p1": 0.01}).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        assert got[g]["n"] == len(vals) and got[g]["__max"] == max(vals)
        for name, q in [("p50", 0.5), ("p95", 0.95), ("p1", 0.01)]:
            assert got[g][name] == percentile_nearest_rank(vals, q), (g, name)


def test_stream_of_a_folder_named_by_a_uri(spark, tmp_path):
    from postflow.sources.topic import read_topic, read_topic_stream
    folder = tmp_path / "feed_topic.parquet"
    spark.range(3).selectExpr("CAST(NULL AS BINARY) AS key", "CAST('{}' AS BINARY) AS value", "'t' AS topic", "0 AS partition",
                              "id AS offset", "now() AS timestamp", "0 AS timestampType").write.parquet(str(folder))
    stream = read_topic_stream(spark, path=f"file:{folder}")
    stream.writeStream.format("memory").queryName("by_uri").trigger(availableNow=True) \
        .option("checkpointLocation", str(tmp_path / "checkpoint")).start().awaitTermination()
    assert spark.table("by_uri").count() == read_topic(spark, path=f"file:{folder}").count() == 3


def test_post_times_before_1970_count_only_as_numbers(spark):
    from postflow.functions.time import delivered_post_time
    rows = [("-1000", b'{"timestamp_ms": -1000}', True), ("-1000", b'{"timestamp_ms": "-1000"}', False), ("5", b'{"timestamp_ms": "5"}', True)]
    df = spark.createDataFrame(rows, "ms string, value binary, counts boolean")
    assert df.where(delivered_post_time(F.col("ms"), F.col("value")).isNotNull() != F.col("counts")).count() == 0
