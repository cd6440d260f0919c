"""Keeping the deep table right: duplicates, compaction, deletions, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from postflow import schemas
from postflow.functions.payload import decode_utf8, payload_kind

_DELETE = T.StructType([T.StructField("delete", T.StructType([
    T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))]))])


def duplicate_report(table: DataFrame) -> DataFrame:
    """Ids with two or more rows: ``n_rows`` and ``n_versions`` (distinct rows
    over all columns, nulls equal). Grouping by every column first collapses
    identical copies map-side, so no group holds raw repeats."""
    versions = table.groupBy(*schemas.FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    g = versions.groupBy("id").agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return g.where(F.col("n_rows") >= 2)


def compact(table: DataFrame) -> DataFrame:
    """Each distinct row once; rows of one id that differ all stay."""
    return table.select(*schemas.FLAT_COLUMNS).distinct()


def deleted_id(value):
    """The post id a deletion notice names (``delete.status.id`` as BIGINT)."""
    return F.from_json(value.cast("string"), _DELETE)["delete"]["status"]["id"]


def deletion_ids(topic: DataFrame) -> DataFrame:
    """Distinct post ids named by deletion notices in the topic."""
    doc = decode_utf8(F.col("value"))
    d = topic.select(doc.alias("doc")).where(payload_kind(F.col("doc")) == "delete")
    ids = d.select(F.from_json(F.col("doc"), _DELETE)["delete"]["status"]["id"].alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct()


def scrubbed_authors(topic: DataFrame) -> DataFrame:
    """Per author that geo-scrub notices name, the last post id they cover. A
    notice without a numeric author and post id is ignored."""
    d = topic.select(decode_utf8(F.col("value")).alias("doc")).where(payload_kind(F.col("doc")) == "scrub_geo")
    n = d.select(F.from_json("doc", "scrub_geo STRUCT<user_id: BIGINT, up_to_status_id: BIGINT>")["scrub_geo"].alias("n"))
    n = n.select(F.col("n.user_id").alias("userId"), F.col("n.up_to_status_id").alias("last_id"))
    return n.where("userId IS NOT NULL AND last_id IS NOT NULL").groupBy("userId").agg(F.max("last_id").alias("last_id"))


def scrub_locations(table: DataFrame, scrubbed: DataFrame) -> DataFrame:
    """All rows of ``table``, with no location where a geo-scrub notice covers
    the author's posts up to that id."""
    covered = F.coalesce(F.col("id") <= F.col("last_id"), F.lit(False))
    return table.join(scrubbed, "userId", "left") \
        .withColumn("userLocation", F.when(~covered, F.col("userLocation"))).select(*schemas.FLAT_COLUMNS)


def apply_deletions(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose id no deletion names, with multiplicity."""
    return table.join(ids, "id", "left_anti")


def upsert(table: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` FLAT rows (with ``timestamp``, ``partition`` and
    ``offset`` of their topic record) into ``table`` by id.

    An incoming id takes its latest delivery (broker time, then partition,
    then offset) and replaces every existing row of that id. An id only in the
    table keeps one row: greatest numeric timestamp_ms, then text,
    userLocation, hashtags (nulls lowest).
    """
    cols = schemas.FLAT_COLUMNS
    rest = [c for c in cols if c != "id"]
    latest = incoming.groupBy("id").agg(F.max(F.struct(
        "timestamp", "partition", "offset", *rest)).alias("r"))
    latest = latest.select("id", *[F.col("r")[c].alias(c) for c in rest])
    ts_num = F.col("timestamp_ms").try_cast("decimal(38,6)")
    kept = table.join(latest.select("id"), "id", "left_anti")
    kept = kept.groupBy("id").agg(F.max(F.struct(
        ts_num.alias("__ts"), "text", "userLocation", "hashtags", "timestamp_ms", "userId")).alias("r"))
    kept = kept.select("id", *[F.col("r")[c].alias(c) for c in rest])
    return latest.unionByName(kept).select(*cols)
