"""Graph algorithms over reply links and the mention graph, as iterated
DataFrame joins.

Iterative jobs cut their lineage every few rounds with a reliable
``checkpoint()`` into the session's checkpoint folder, so a lost executor
recomputes at most a few rounds and plans stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from postflow.config import ensure_checkpoint_dir

CHECKPOINT_EVERY = 4
#: A graph of fewer edges per task is not worth the files of more tasks.
EDGES_PER_TASK = 250_000
#: Two-step paths through one node, above which they are counted together.
HUB_PATHS = 1_000_000


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


# ------------------------------------------------------------------ reply threads

def thread_roots(posts: DataFrame) -> DataFrame:
    """Root and depth of every post by following ``reply_to_id`` links.

    A post's parent is its reply target when that is itself a post. Pointer
    jumping doubles the followed distance each round, so a chain of length d
    resolves in about log2(d) rounds. Posts on or leading into a cycle never
    reach a root and get null root_id and depth.
    """
    nodes = posts.select("id", "reply_to_id")
    ids = nodes.select(F.col("id").alias("pid"))
    linked = nodes.join(ids, nodes["reply_to_id"] == ids["pid"], "left")
    state = linked.select(
        "id",
        F.coalesce(F.col("pid"), F.col("id")).alias("anc"),
        F.when(F.col("pid").isNull(), 0).otherwise(1).cast("long").alias("depth"),
        F.col("pid").isNull().alias("done"))
    ensure_checkpoint_dir(state.sparkSession)
    state = state.checkpoint(eager=True)
    max_rounds = max(1, math.ceil(math.log2(max(state.count(), 2)))) + 1
    for r in range(1, max_rounds + 1):
        if state.where(~F.col("done")).isEmpty():
            break
        t = state.select(F.col("id").alias("t_id"), F.col("anc").alias("t_anc"),
                         F.col("depth").alias("t_depth"), F.col("done").alias("t_done"))
        todo = state.where(~F.col("done")).join(t, F.col("anc") == F.col("t_id"))
        todo = todo.select("id", F.col("t_anc").alias("anc"), (F.col("depth") + F.col("t_depth")).alias("depth"),
                           F.col("t_done").alias("done"))
        state = _cut(state.where("done").unionByName(todo), r)
    return state.select("id", F.when(F.col("done"), F.col("anc")).alias("root_id"),
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))


def thread_sizes(roots: DataFrame, posts: DataFrame) -> DataFrame:
    j = roots.where(F.col("root_id").isNotNull()).join(posts.select("id", "user_id"), "id")
    g = j.groupBy("root_id").agg(F.count(F.lit(1)).alias("n_posts"), F.max("depth").alias("max_depth"),
                                 F.count_distinct("user_id").alias("n_authors"))
    return g.where(F.col("n_posts") >= 2)


# ------------------------------------------------------------------ mention graph

def mention_edges(posts: DataFrame) -> DataFrame:
    """Directed edges author -> mentioned user, self-edges dropped, each once."""
    e = posts.select(F.col("user_id").alias("src"), F.explode("mention_ids").alias("dst"))
    return e.where(F.col("src").isNotNull() & (F.col("src") != F.col("dst"))).distinct()


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, each once."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .distinct()


def components(edges: DataFrame) -> DataFrame:
    """``v`` and ``label`` for every node of the undirected ``edges`` (``src``,
    ``dst``): the smallest node it is connected to.

    Each round a node passes the smallest label around it to itself and to the
    node whose label it carries, then takes the label of its label, until
    nothing changes. That settles a chain of length d in about log2(d) rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    und = undirected(edges).checkpoint(eager=True)
    tasks = max(1, math.ceil(und.count() / EDGES_PER_TASK))
    und = und.coalesce(tasks)
    labels = und.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")).coalesce(tasks).checkpoint(eager=True)
    while True:
        least = und.join(labels.select(F.col("v").alias("dst"), "label"), "dst") \
            .groupBy(F.col("src").alias("v")).agg(F.min("label").alias("least")).coalesce(tasks)
        near = labels.join(least, "v")
        hooked = near.select("v", F.least("label", "least").alias("label")) \
            .unionByName(near.where(F.col("least") < F.col("label")).select(F.col("label").alias("v"), F.col("least").alias("label"))) \
            .groupBy("v").agg(F.min("label").alias("label")).coalesce(tasks)
        holders = hooked.select(F.col("v").alias("label"), F.col("label").alias("above"))
        new = hooked.join(holders, "label").join(labels.select("v", F.col("label").alias("old")), "v") \
            .select("v", F.least("label", "above").alias("label"), "old").coalesce(tasks).checkpoint(eager=True)
        labels = new.select("v", "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every user: the smallest user id it is connected to."""
    return components(edges).select(F.col("v").alias("user_id"), F.col("label").alias("component"))


def component_table(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("user_id", "component", "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 500) -> DataFrame:
    """PageRank over directed ``edges`` with uniform teleport and dangling
    mass spread uniformly; iterates until no score changes by more than
    ``tol`` of itself, and fails if ``max_rounds`` rounds don't reach that.

    One small action per round returns the largest relative change and the
    dangling mass for the next round. Scores are joined by shuffles: sent to
    every task, they would pass through Spark's driver in each round.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = edges.select(F.col("src").alias("v")).unionByName(edges.select(F.col("dst").alias("v"))).distinct()
    outdeg = edges.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("deg"))
    nodes = nodes.hint("merge").join(outdeg, "v", "left").checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "user_id bigint, score double")
    w_edges = edges.hint("merge").join(outdeg.withColumnRenamed("v", "src"), "src") \
        .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint(eager=True)
    ranks = nodes.select("v", "deg", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    dangling = ranks.where(F.col("deg").isNull()).agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = w_edges.hint("merge").join(ranks.select(F.col("v").alias("src"), "score"), "src") \
            .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("score") * F.col("w")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.hint("merge").join(contrib, "v", "left").select(
            "v", "deg", F.col("score").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("score"))
        # Ranks appear twice in each round's plan, so lineage is cut every round.
        new = new.checkpoint(eager=True)
        stats = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("change"),
                        F.sum(F.when(F.col("deg").isNull(), F.col("score"))).alias("dang")).first()
        ranks = new.select("v", "deg", "score")
        dangling = stats["dang"] or 0.0
        if stats["change"] <= tol:
            return ranks.select(F.col("v").alias("user_id"), "score")
    raise RuntimeError(f"scores still change after {max_rounds} rounds")


def label_propagation(edges: DataFrame, max_rounds: int = 10) -> DataFrame:
    """Synchronous label propagation on undirected ``edges``: each round every
    node takes the label most common among its distinct neighbours (ties to
    the smallest label), until nothing changes or ``max_rounds`` rounds.
    Labels are joined by shuffles, so none pass through Spark's driver."""
    ensure_checkpoint_dir(edges.sparkSession)
    und = undirected(edges).checkpoint(eager=True)
    labels = und.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")).checkpoint(eager=True)
    for _ in range(max_rounds):
        nb = und.hint("merge").join(labels.select(F.col("v").alias("dst"), F.col("label").alias("nl")), "dst")
        counts = nb.groupBy(F.col("src").alias("v"), "nl").agg(F.count(F.lit(1)).alias("c"))
        best = counts.groupBy("v").agg(F.max(F.struct("c", (-F.col("nl")).alias("neg"))).alias("b"))
        new = best.select("v", (-F.col("b.neg")).alias("label")).checkpoint(eager=True)
        changed = new.hint("merge").join(labels.select("v", F.col("label").alias("old")), "v") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("v").alias("user_id"), F.col("label").alias("community"))


def two_step_reach(edges: DataFrame, hub_paths: int = HUB_PATHS) -> DataFrame:
    """Per node with out-edges: distinct nodes reached in one step, and in one
    or two steps (itself excluded).

    A node through which more than ``hub_paths`` two-step paths lead is a hub.
    What hubs lead to is listed once for all nodes that point to the same hubs,
    and only the size of that list is added to each. So the paths through a hub
    are never laid out one by one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select("src", "dst").checkpoint(eager=True)
    r1 = e.groupBy("src").agg(F.count(F.lit(1)).alias("reach_1"))
    into = e.groupBy(F.col("dst").alias("src")).agg(F.count(F.lit(1)).alias("n_in"))
    hubs = r1.join(into, "src").where(F.col("reach_1") * F.col("n_in") > hub_paths).select(F.col("src").alias("dst")).checkpoint(eager=True)

    # Nodes that point to the same hubs form a group, named by its smallest node.
    pointing = e.join(hubs, "dst").groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("hubs"))
    groups = pointing.groupBy("hubs").agg(F.min("src").alias("group"))
    grouped = pointing.join(groups, "hubs").select("src", "group").checkpoint(eager=True)
    onward = e.select(F.col("src").alias("mid"), F.col("dst").alias("far"))
    listed = groups.select("group", F.explode("hubs").alias("mid")).join(onward, "mid") \
        .select("group", F.col("far").alias("dst")).distinct().checkpoint(eager=True)
    sizes = listed.groupBy("group").agg(F.count(F.lit(1)).alias("n_listed"))
    selves = grouped.join(listed.withColumnRenamed("dst", "src"), ["group", "src"]).select("src", F.lit(1).alias("itself"))

    two = e.join(hubs, "dst", "left_anti").join(onward, F.col("dst") == F.col("mid")).select("src", F.col("far").alias("dst"))
    reach = e.unionByName(two).where(F.col("src") != F.col("dst")).distinct()
    others = reach.join(grouped, "src", "left").join(listed, ["group", "dst"], "left_anti") \
        .groupBy("src").agg(F.count(F.lit(1)).alias("n_others"))
    found = r1.join(others, "src", "left").join(grouped, "src", "left").join(sizes, "group", "left").join(selves, "src", "left")
    n = [F.coalesce(F.col(c), F.lit(0)) for c in ("n_others", "n_listed", "itself")]
    return found.select(F.col("src").alias("user_id"), "reach_1", (n[0] + n[1] - n[2]).alias("reach_2"))
