"""Deep-table maintenance and delivery reports against brute-force versions."""

import collections
import datetime as dt
import random

import brute as B
from helpers import expect_keyed, expect_multiset
from postflow import schemas
from postflow.operators import delivery as D
from postflow.operators import maintenance as M
from postflow.plans import upkeep as U

COLS = ["id", "text", "timestamp_ms", "userId", "userLocation", "hashtags"]


def _table_rows(tables):
    return [tuple(r[c] for c in COLS) for r in B.table(tables, "deep_status_rows")]


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_sink_duplicate_report(spark, tables):
    per = collections.defaultdict(list)
    for r in _table_rows(tables):
        per[r[0]].append(r)
    exp = {(k,): (len(v), len(set(v))) for k, v in per.items() if len(v) >= 2}
    expect_keyed(U.sink_duplicate_report(spark, tables), ["id"], ["n_rows", "n_versions"], exp)


def test_sink_compaction(spark, tables):
    expect_multiset(U.sink_compaction(spark, tables), list(set(_table_rows(tables))))


def _deleted_ids(tables):
    ids = set()
    for r in B.topic_records(tables):
        if B.kind(r["doc"]) == "delete":
            st = r["obj"]["delete"].get("status") if isinstance(r["obj"]["delete"], dict) else None
            i = B.as_long(st.get("id")) if isinstance(st, dict) else None
            if i is not None:
                ids.add(i)
    return ids


def test_apply_deletion_notices(spark, tables):
    ids = _deleted_ids(tables)
    expect_multiset(U.apply_deletion_notices(spark, tables), [r for r in _table_rows(tables) if r[0] not in ids])


def test_deep_status_upsert(spark, tables):
    incoming = {}
    for r in B.topic_records(tables):
        d = B.deep(r["obj"])
        if d is None:
            continue
        f = B.flat(d)
        if not B.matches(f):
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if f[0] not in incoming or k > incoming[f[0]][0]:
            incoming[f[0]] = (k, f)
    out = {i: f for i, (k, f) in incoming.items()}

    def num(s):
        try:
            return float(s) if s is not None and s.strip() != "" else None
        except ValueError:
            return None

    def order(r):
        # nulls lowest
        return tuple((v is not None, v if v is not None else 0) for v in (num(r[2]),)) + tuple(
            (v is not None, v or "") for v in (r[1], r[4], r[5]))

    for r in _table_rows(tables):
        if r[0] in incoming:
            continue
        if r[0] not in out or order(r) > order(out[r[0]]):
            out[r[0]] = r
    expect_keyed(U.deep_status_upsert(spark, tables), ["id"], COLS[1:], {(k,): v[1:] for k, v in out.items()})


def _valid_topic(tables):
    out = []
    for r in B.topic_records(tables):
        d = B.deep(r["obj"])
        if d is not None:
            out.append((r, d))
    return out


def test_duplicate_post_report(spark, tables):
    per = collections.defaultdict(list)
    for r, d in _valid_topic(tables):
        per[d["id"]].append(r)
    exp = {(k,): (len(v), len({(r["partition"], r["offset"]) for r in v}), len({bytes(r["value"]) for r in v}))
           for k, v in per.items() if len(v) >= 2}
    expect_keyed(U.duplicate_post_report(spark, tables), ["id"], ["deliveries", "offsets", "payloads"], exp)


def test_partition_offset_report(spark, tables):
    per = collections.defaultdict(list)
    for r in B.table(tables, "feed_topic"):
        per[(r["topic"], r["partition"])].append(r)
    exp = {}
    for k, rs in per.items():
        offs = {r["offset"] for r in rs}
        exp[k] = (len(rs), len(offs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(offs), len(rs) - len(offs),
                  _naive(min(r["timestamp"] for r in rs)), _naive(max(r["timestamp"] for r in rs)))
    expect_keyed(U.partition_offset_report(spark, tables), ["topic", "partition"],
                 ["n_rows", "n_records", "min_offset", "max_offset", "gaps", "repeated", "first_time", "last_time"], exp)


def _timed(tables):
    seen = {}
    for r, d in _valid_topic(tables):
        t = B.post_time(d["obj"].get("timestamp_ms"))
        if t is not None:
            seen[(r["topic"], r["partition"], r["offset"])] = (r, d, t)
    return list(seen.values())


def _delay(r, t):
    return (r["timestamp"] - t) // dt.timedelta(milliseconds=1)


def test_delivery_latency_stats(spark, tables):
    per = collections.defaultdict(list)
    for r, d, t in _timed(tables):
        per[B.hour(t)].append(_delay(r, t))
    exp = {(_naive(h),): (len(v), B.percentile_nearest_rank(v, 0.5), B.percentile_nearest_rank(v, 0.95), max(v))
           for h, v in per.items()}
    expect_keyed(U.delivery_latency_stats(spark, tables), ["hour"], ["n", "p50", "p95", "max_delay"], exp)


def test_late_records(spark, tables):
    exp = {}
    for r, d, t in _timed(tables):
        if _delay(r, t) > 600_000:
            exp[(r["partition"], r["offset"])] = (d["id"], _naive(t), _naive(r["timestamp"]), _delay(r, t))
    expect_keyed(U.late_records(spark, tables), ["partition", "offset"],
                 ["id", "post_time", "broker_time", "lateness_ms"], exp)


def _line_posts(tables):
    out = []
    for r in B.table(tables, "feed_lines"):
        v = r["value"]
        if v.startswith("\ufeff"):
            v = v[1:]
        if v.endswith("\r"):
            v = v[:-1]
        d = B.deep(B.load_object(v))
        if d is not None:
            out.append((r, d))
    return out


def test_lines_topic_overlap(spark, tables):
    lc = collections.Counter(d["id"] for _, d in _line_posts(tables))
    tc = collections.Counter(d["id"] for _, d in _valid_topic(tables))
    exp = {(i,): (lc[i] > 0, tc[i] > 0, lc[i], tc[i]) for i in set(lc) | set(tc)}
    expect_keyed(U.lines_topic_overlap(spark, tables), ["id"], ["in_lines", "in_topic", "line_copies", "topic_copies"],
                 exp)


def test_unified_posts(spark, tables):
    best = {}
    for r, d in _valid_topic(tables):
        k = (0, r["partition"], r["offset"], "")
        if d["id"] not in best or k < best[d["id"]][0]:
            best[d["id"]] = (k, B.flat(d), "topic")
    for r, d in _line_posts(tables):
        k = (1, r["file_name"], r["line_no"])
        cur = best.get(d["id"])
        if cur is None or (cur[2] == "lines" and k < cur[0]):
            best[d["id"]] = (k, B.flat(d), "lines")
    exp = {(i,): f[1:] + (src,) for i, (k, f, src) in best.items()}
    expect_keyed(U.unified_posts(spark, tables), ["id"], COLS[1:] + ["source"], exp)


def test_control_notice_counts(spark, tables):
    seen = {}
    for r in B.topic_records(tables):
        k = B.kind(r["doc"])
        if k in B.NOTICES:
            seen[(r["topic"], r["partition"], r["offset"])] = (r, k)
    per = collections.defaultdict(list)
    for r, k in seen.values():
        track = None
        if k == "limit" and isinstance(r["obj"]["limit"], dict):
            track = B.as_long(r["obj"]["limit"].get("track"))
        per[(_naive(B.hour(r["timestamp"])), k)].append(track)
    exp = {key: (len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None)
           for key, v in per.items()}
    expect_keyed(U.control_notice_counts(spark, tables), ["hour", "kind"], ["n", "tracked"], exp)


def test_deletion_lag(spark, tables):
    posts = {p["id"]: p["post_time"] for p in B.posts(tables)}
    seen = {}
    for r in B.topic_records(tables):
        if B.kind(r["doc"]) != "delete" or not isinstance(r["obj"]["delete"], dict):
            continue
        st = r["obj"]["delete"].get("status")
        i = B.as_long(st.get("id")) if isinstance(st, dict) else None
        if i is not None:
            seen[(r["topic"], r["partition"], r["offset"])] = (r, i)
    exp = {}
    for r, i in seen.values():
        t = posts.get(i)
        lag = None if t is None else (r["timestamp"] - t) // dt.timedelta(milliseconds=1)
        exp[(r["partition"], r["offset"])] = (i, i in posts, lag)
    expect_keyed(U.deletion_lag(spark, tables), ["partition", "offset"], ["deleted_id", "post_found", "lag_ms"], exp)


def test_apply_geo_scrub_notices(spark, tables):
    last = {}
    for r in B.topic_records(tables):
        if B.kind(r["doc"]) == "scrub_geo" and isinstance(r["obj"]["scrub_geo"], dict):
            user, post = (B.as_long(r["obj"]["scrub_geo"].get(k)) for k in ("user_id", "up_to_status_id"))
            if user is not None and post is not None:
                last[user] = max(post, last.get(user, post))
    expect_multiset(U.apply_geo_scrub_notices(spark, tables),
                    [r[:4] + (None,) + r[5:] if r[0] <= last.get(r[3], -2**63) else r for r in _table_rows(tables)])


def test_geo_scrub_covers_ids_up_to_the_last(spark):
    table = spark.createDataFrame([(i, "t", None, u, "here", "") for i, u in [(1, 7), (2, 7), (3, 7), (1, 8), (1, 8)]], schemas.FLAT)
    # Made-up notices: two for one author, one quoted and one without a post id.
    docs = ['{"scrub_geo": {"user_id": 7, "up_to_status_id": 1}}', '{"scrub_geo": {"user_id": 7, "up_to_status_id": 2}}',
            '{"scrub_geo": {"user_id": "8", "up_to_status_id": 2}}', '{"scrub_geo": {"user_id": 8}}']
    topic = spark.createDataFrame([(d.encode(),) for d in docs], "value binary")
    got = M.scrub_locations(table, M.scrubbed_authors(topic))
    expect_multiset(got, [(1, 7, None), (2, 7, None), (3, 7, "here"), (1, 8, "here"), (1, 8, "here")], ["id", "userId", "userLocation"])


def _gaps(records, limit):
    """``records``: (topic, partition, time, kind)."""
    times, out = collections.defaultdict(list), []
    for t, p, ts, _ in records:
        times[t, p].append(ts)
    for (t, p), found in times.items():
        newest = max(r[2] for r in records if r[0] == t)
        found.sort()
        for a, b in zip(found, found[1:] + [None]):
            end = newest if b is None else b
            if end - a > limit:
                said = any(r[0] == t and r[3] == "warning" and a <= r[2] <= end for r in records)
                out.append((t, p, a, b, (end - a) // dt.timedelta(milliseconds=1), said))
    return out


def test_partition_silence_gaps(spark, tables):
    records = [(r["topic"], r["partition"], r["timestamp"], B.kind(r["doc"])) for r in B.topic_records(tables)]
    expect_multiset(U.partition_silence_gaps(spark, tables), _gaps(records, dt.timedelta(minutes=30)))


def test_silence_gaps_of_made_up_records(spark):
    rnd = random.Random(5)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    records = [("a", rnd.randrange(4), start + dt.timedelta(seconds=rnd.randrange(2000) * 5), rnd.choice(["post"] * 30 + ["warning"]))
               for _ in range(300)] + [("b", 0, start, "post"), ("b", 1, start + dt.timedelta(seconds=60), "warning")]
    df = spark.createDataFrame(records, "topic string, partition int, timestamp timestamp, kind string")
    for seconds in (59, 60, 100, 300):
        expected = _gaps(records, dt.timedelta(seconds=seconds))
        expect_multiset(D.silence_gaps(df, seconds), expected)
    assert _gaps(records, dt.timedelta(seconds=100))


def test_reshared_originals(spark, tables):
    posts, copies = B.posts(tables), collections.defaultdict(list)
    for p in posts:
        copy = p["obj"].get("retweeted_status")
        if isinstance(copy, dict) and B.as_long(copy.get("id")) is not None and B.as_text(copy.get("text")) is not None:
            user = copy["user"] if isinstance(copy.get("user"), dict) else {}
            copies[copy["id"]].append((p["partition"], p["offset"], B.as_long(user.get("id")), B.as_text(user.get("screen_name")), copy["text"]))
    gone = {p["id"] for p in posts} | _deleted_ids(tables)
    expect_multiset(U.reshared_originals(spark, tables),
                    [(i, *min(found, key=lambda c: c[:2])[2:], len(found)) for i, found in copies.items() if i not in gone])


def _lines(tables):
    return [(r["file_name"], r["line_no"], r["value"].removeprefix("\ufeff").removesuffix("\r")) for r in B.table(tables, "feed_lines")]


def test_topic_refill(spark, tables):
    from postflow.operators.records import undelivered_lines
    from postflow.sources.tables import read_table
    payloads = [r["doc"] for r in B.topic_records(tables)]
    there = {B.as_long(o.get("id")) for o in map(B.load_object, payloads) if o is not None}
    gone = set()
    for doc in [*payloads, *(v for _, _, v in _lines(tables))]:
        n = B.load_object(doc)["delete"] if B.kind(doc) == "delete" else None
        if isinstance(n, dict) and isinstance(n.get("status"), dict):
            gone.add(B.as_long(n["status"].get("id")))
    exp = {}
    for file, line, value in sorted(_lines(tables)):
        o = B.load_object(value)
        if o is not None and o.get("lang") == "en" and B.as_long(o.get("id")) not in {None, *there, *gone}:
            exp.setdefault((B.as_long(o["id"]),), (value,))
    got = U.job_topic_refill(spark, tables)
    assert exp
    expect_keyed(got, ["id"], ["value"], exp)
    topic = read_table(spark, tables, "feed_topic").select("value").union(got.selectExpr("CAST(value AS BINARY)"))
    assert undelivered_lines(read_table(spark, tables, "feed_lines"), topic, spark.createDataFrame([(i,) for i in gone if i], "id bigint")).count() == 0


def test_feed_coverage_daily(spark, tables):
    day = lambda ts: B.post_time(ts).date() if ts is not None and ts.isdigit() and B.post_time(ts) else None
    feed = {r["id"]: day(r["timestamp_ms"]) for r in U.unified_posts(spark, tables).collect()}
    newest = {}
    for r in B.table(tables, "account_timelines"):
        d, key = B.deep(B.load_object(r["value"])), (r["fetched_at"], r["value"])
        if d is not None and (d["id"] not in newest or key > newest[d["id"]][0]):
            newest[d["id"]] = key, day(B.flat(d)[2])
    exp = {}
    for d in {d for d in feed.values() if d}:
        n, known = sum(x == d for x in feed.values()), [i for i, (_, x) in newest.items() if x == d]
        share = sum(i in feed for i in known) / len(known) if known else None
        exp[(d,)] = (n, len(known), sum(i in feed for i in known), share, n / share if share else None)
    expect_keyed(U.feed_coverage_daily(spark, tables), ["day"], ["n_feed", "n_known", "n_delivered", "coverage", "estimated_posts"], exp)
