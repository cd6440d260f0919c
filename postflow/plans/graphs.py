"""Reply threads and mention-graph reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.operators import graph as G
from postflow.operators.posts import build_posts
from postflow.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return build_posts(read_table(spark, tables_dir, "feed_topic"), columns=columns)


def reply_thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.thread_roots(_posts(spark, tables_dir, ["reply_to_id"]))


def thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _posts(spark, tables_dir, ["user_id", "reply_to_id"])
    return G.thread_sizes(G.thread_roots(posts), posts)


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.mention_edges(_posts(spark, tables_dir, ["user_id", "mention_ids"]))


def mention_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.component_table(G.connected_components(_edges(spark, tables_dir)))


def mention_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.pagerank(_edges(spark, tables_dir))


def mention_label_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.label_propagation(_edges(spark, tables_dir))


def author_mention_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.two_step_reach(_edges(spark, tables_dir))
