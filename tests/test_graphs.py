"""Graph reports against brute-force graph walks."""

import collections
import random

import pytest
from pyspark.sql import functions as F

import brute as B
from helpers import checkpointed_plans, expect_keyed
from postflow.operators import graph
from postflow.plans import graphs as G


def _roots(tables):
    ps = B.posts(tables)
    ids = {p["id"] for p in ps}
    parent = {p["id"]: p["reply_to_id"] for p in ps if p["reply_to_id"] in ids}
    out = {}
    for p in ps:
        cur, depth, seen = p["id"], 0, set()
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[p["id"]] = (None, None) if cur in parent else (cur, depth)
    return ps, out


def test_reply_thread_roots(spark, tables):
    _, roots = _roots(tables)
    expect_keyed(G.reply_thread_roots(spark, tables), ["id"], ["root_id", "depth"],
                 {(k,): v for k, v in roots.items()})


def test_thread_sizes(spark, tables):
    ps, roots = _roots(tables)
    user = {p["id"]: p["user_id"] for p in ps}
    per = collections.defaultdict(list)
    for i, (r, d) in roots.items():
        if r is not None:
            per[r].append((d, user[i]))
    exp = {(r,): (len(v), max(d for d, _ in v), len({u for _, u in v})) for r, v in per.items() if len(v) >= 2}
    expect_keyed(G.thread_sizes(spark, tables), ["root_id"], ["n_posts", "max_depth", "n_authors"], exp)


def _edges(tables):
    e = set()
    for p in B.posts(tables):
        for m in p["mention_ids"] or []:
            if m != p["user_id"]:
                e.add((p["user_id"], m))
    return e


def test_mention_graph_components(spark, tables):
    adj = collections.defaultdict(set)
    for u, v in _edges(tables):
        adj[u].add(v)
        adj[v].add(u)
    comp = {}
    for s in adj:
        if s in comp:
            continue
        stack, seen = [s], {s}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        m = min(seen)
        for x in seen:
            comp[x] = (m, len(seen))
    expect_keyed(G.mention_graph_components(spark, tables), ["user_id"], ["component", "component_size"],
                 {(k,): v for k, v in comp.items()})


def test_mention_pagerank(spark, tables):
    exp = B.pagerank(sorted(_edges(tables)))
    expect_keyed(G.mention_pagerank(spark, tables), ["user_id"], ["score"], exp, rel=1e-6)


def test_mention_label_communities(spark, tables):
    adj = collections.defaultdict(set)
    for u, v in _edges(tables):
        adj[u].add(v)
        adj[v].add(u)
    label = {v: v for v in adj}
    for _ in range(10):
        new = {}
        for v, nb in adj.items():
            c = collections.Counter(label[x] for x in nb)
            new[v] = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        changed = new != label
        label = new
        if not changed:
            break
    expect_keyed(G.mention_label_communities(spark, tables), ["user_id"], ["community"],
                 {(k,): (v,) for k, v in label.items()})


def test_author_mention_reach(spark, tables):
    out = collections.defaultdict(set)
    for u, v in _edges(tables):
        out[u].add(v)
    exp = {}
    for u, n1 in out.items():
        r2 = set(n1)
        for m in n1:
            r2 |= out.get(m, set())
        r2.discard(u)
        exp[(u,)] = (len(n1), len(r2))
    expect_keyed(G.author_mention_reach(spark, tables), ["user_id"], ["reach_1", "reach_2"], exp)


@pytest.mark.parametrize("hub_paths", [0, 30, 10**6])
def test_reach_through_hubs(spark, hub_paths):
    r = random.Random(3)
    edges = {(r.randrange(60), r.randrange(60)) for _ in range(90)} | {(i, i % 3) for i in range(3, 40)} | {(i % 3, i) for i in range(20, 70)}
    out = collections.defaultdict(set)
    for u, v in edges:
        if u != v:
            out[u].add(v)
    exp = {(u,): (len(near), len(near.union(*(out[m] for m in near if m in out)) - {u})) for u, near in out.items()}
    found = graph.two_step_reach(spark.createDataFrame([e for e in edges if e[0] != e[1]], "src bigint, dst bigint"), hub_paths)
    expect_keyed(found, ["user_id"], ["reach_1", "reach_2"], exp)


@pytest.mark.parametrize("step", [graph.pagerank, graph.label_propagation])
def test_rounds_broadcast_nothing(spark, monkeypatch, step):
    ring = spark.range(4).select(F.col("id").alias("src"), F.pmod(F.col("id") + 1, F.lit(4)).alias("dst"))
    assert not any("Broadcast" in p for p in checkpointed_plans(monkeypatch, lambda: step(ring)))
