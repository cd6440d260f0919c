"""Plain-Python versions of the jobs and reports, written from their
definitions and used as brute-force references in the tests. They read the
same Parquet tables with pyarrow and never touch Spark."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json
import math
import os

import pyarrow.parquet as pq
import regex

KEYWORD = "twitter"
HASHTAG = "elonmusk"
NOTICES = ["delete", "limit", "scrub_geo", "warning"]
UTC = dt.timezone.utc
WS = regex.compile(r"[\p{White_Space}]+")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def decode(v):
    if v is None:
        return None
    try:
        return bytes(v).decode("utf-8")
    except UnicodeDecodeError:
        return None


def not_json(name):
    raise ValueError(name)


def load_object(s):
    if s is None or s == "":
        return None
    try:
        o = json.loads(s, parse_constant=not_json)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def kind(s):
    o = load_object(s)
    if o is None:
        return "malformed"
    if "id" in o:
        return "post"
    for n in NOTICES:
        if n in o:
            return n
    return "other"


def as_long(x):
    if isinstance(x, int) and not isinstance(x, bool) and -2**63 <= x < 2**63:
        return x
    return None


def as_text(x):
    """A JSON value read into a string field: null unless it is a string."""
    return x if isinstance(x, str) else None


def scalar_text(x):
    """``timestamp_ms``: a string, or the JSON text of another scalar."""
    if x is None or isinstance(x, (str, dict, list)):
        return as_text(x)
    return json.dumps(x)


def element_text(x):
    """A hashtag element: strings as themselves, others as compact JSON text."""
    return x if x is None or isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def deep(o):
    """The deep parse of an object, or None when not a valid deep post."""
    if o is None:
        return None
    i = as_long(o.get("id"))
    t = o.get("text")
    t = as_text(t)
    u = o.get("user") if isinstance(o.get("user"), dict) else None
    e = o.get("entities") if isinstance(o.get("entities"), dict) else None
    h = e.get("hashtags") if e is not None and isinstance(e.get("hashtags"), list) else None
    uid = as_long(u.get("id")) if u is not None else None
    if i is None or t is None or uid is None or h is None:
        return None
    return {"id": i, "text": t, "timestamp_ms": scalar_text(o.get("timestamp_ms")),
            "userId": uid, "userLocation": as_text(u.get("location")),
            "elements": [element_text(x) for x in h], "obj": o}


def flat(d, lower_tags=False):
    els = [x if x is None or not lower_tags else x.lower() for x in d["elements"]]
    hs = "".join("null" if x is None else x for x in els)
    return (d["id"], d["text"], d["timestamp_ms"], d["userId"], d["userLocation"], hs)


def matches(f, keyword=KEYWORD, hashtag=HASHTAG):
    return keyword in f[1].lower() and hashtag in f[5]


def topic_records(folder):
    out = []
    for r in table(folder, "feed_topic"):
        s = decode(r["value"])
        out.append({**r, "doc": s, "obj": load_object(s)})
    return out


def deep_rows(folder, mapper_lower=False):
    out = []
    for r in topic_records(folder):
        d = deep(r["obj"])
        if d is not None:
            f = flat(d, mapper_lower)
            if matches(f):
                out.append(f)
    return out


def basic_rows(folder):
    out = []
    for r in topic_records(folder):
        o = r["obj"]
        if o is None:
            continue
        i, t = as_long(o.get("id")), as_text(o.get("text"))
        if i is not None and t is not None and KEYWORD in t.lower():
            out.append((i, t, scalar_text(o.get("timestamp_ms"))))
    return out


def post_time(ts):
    o = ts
    if isinstance(o, int) and not isinstance(o, bool):
        ms = o
    elif isinstance(o, str) and regex.fullmatch(r"[0-9]{1,19}", o):
        ms = int(o)
    else:
        return None
    try:
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)
    except OverflowError:
        return None


def tag_name(x):
    if isinstance(x, dict):
        return as_text(x.get("text"))
    return element_text(x)


def posts(folder):
    """One post per id: the valid deep delivery with the smallest
    (partition, offset)."""
    best = {}
    for r in topic_records(folder):
        d = deep(r["obj"])
        if d is None:
            continue
        key = (r["partition"], r["offset"])
        if d["id"] in best and best[d["id"]][0] <= key:
            continue
        best[d["id"]] = (key, r, d)
    out = []
    for i, (key, r, d) in best.items():
        o = d["obj"]
        u = o["user"]
        e = o["entities"]
        ms = e.get("user_mentions")
        mids = None
        if isinstance(ms, list):
            mids = [as_long(m.get("id")) for m in ms if isinstance(m, dict)]
            mids = [m for m in mids if m is not None]
        rt = o.get("retweeted_status")
        urls = e.get("urls") if isinstance(e.get("urls"), list) else []
        out.append({
            "id": i, "user_id": d["userId"], "screen_name": as_text(u.get("screen_name")),
            "location": as_text(u.get("location")), "lang": as_text(o.get("lang")), "text": d["text"],
            "post_time": post_time(o.get("timestamp_ms")),
            "tags": [t for t in (tag_name(x) for x in e["hashtags"]) if t is not None],
            "mention_ids": mids,
            "reply_to_id": as_long(o.get("in_reply_to_status_id")),
            "retweet_of_id": as_long(rt.get("id")) if isinstance(rt, dict) else None,
            "partition": r["partition"], "offset": r["offset"],
            "urls": [u2.get("expanded_url") for u2 in urls
                     if isinstance(u2, dict) and isinstance(u2.get("expanded_url"), str)],
            "joined": flat(d)[5],
            "obj": o,
        })
    return out


def lower_tags(p):
    return [t.lower() for t in p["tags"] if t.lower() != ""]


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def hashtag_counts(folder):
    n_posts, n_uses = collections.Counter(), collections.Counter()
    for p in posts(folder):
        ts = lower_tags(p)
        n_uses.update(ts)
        n_posts.update(set(ts))
    return {(t,): (n_posts[t], n_uses[t]) for t in n_uses}


def top_hashtags_daily(folder):
    per = collections.defaultdict(collections.Counter)
    for p in posts(folder):
        if p["post_time"] is not None:
            per[p["post_time"].date()].update(set(lower_tags(p)))
    out = {}
    for day, c in per.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (t, n) in enumerate(ranked, 1):
            out[(day, i)] = (t, n)
    return out


def normalize_location(s):
    if s is None:
        return None
    n = WS.sub(" ", s).strip(" ").lower()
    return n or None


def location_counts(folder):
    posts_, authors = collections.Counter(), collections.defaultdict(set)
    for p in posts(folder):
        loc = normalize_location(p["location"])
        if loc is not None:
            posts_[loc] += 1
            authors[loc].add(p["user_id"])
    return {(k,): (v, len(authors[k])) for k, v in posts_.items()}


def words(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower()))


def shingles(text):
    low = text.lower()
    w = [x for x in WS.split(low) if x != ""]
    if len(w) < 3:
        return {low}
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def sessions(events, gap_s=1800):
    """events: {key: [times]} -> {(key, start): (end, n)}"""
    out = {}
    for k, ts in events.items():
        ts = sorted(ts)
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if (t - prev).total_seconds() > gap_s:
                out[(k, start)] = (prev, n)
                start, n = t, 0
            prev = t
            n += 1
        out[(k, start)] = (prev, n)
    return out


def rules(folder):
    out = []
    for r in table(folder, "track_rules"):
        if not r["active"] or r["pattern"] is None:
            continue
        p = r["pattern"].strip()
        k = (r["rule_kind"] or "").strip().lower()
        if p:
            out.append((r["rule_id"], k, p))
    return out


def rule_match(rule, text, joined, lang):
    _, k, p = rule
    if k == "keyword":
        return p.lower() in text.lower()
    if k == "hashtag":
        return p in joined
    if k == "lang":
        return lang == p
    return False


def md5_bucket(s):
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:4], 16)


def id_text(o):
    v = o["id"]
    if isinstance(v, str):
        return v
    return "null" if v is None else json.dumps(v)


def pagerank(edges, d=0.85, iters=500):
    nodes = sorted({u for e in edges for u in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = collections.defaultdict(list)
    for u, v in edges:
        out[idx[u]].append(idx[v])
    r = [1.0 / n] * n
    for _ in range(iters):
        dang = sum(r[i] for i in range(n) if not out[i])
        new = [(1 - d) / n + d * dang / n] * n
        for i, vs in out.items():
            if not vs:
                continue
            share = d * r[i] / len(vs)
            for j in vs:
                new[j] += share
        r = new
    return {(nodes[i],): (r[i],) for i in range(n)}


def percentile_nearest_rank(values, q):
    s = sorted(values)
    return s[max(1, math.ceil(q * len(s))) - 1]
