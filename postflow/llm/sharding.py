"""Weighted rendezvous sharding.

Every shard draws a score from the record's key, and the record goes to the
shard with the best score. A further shard draws scores of its own, so the
only records that move are those it wins, about its share of the weight.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window as W, functions as F

#: Records that share one numbering block; the number of blocks follows the table.
ROWS_PER_BLOCK = 1_000_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of ``key``. A shard's share of the keys is its
    part of the total weight. Null keys all go to one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    text = key.cast("string")

    def score(i: int) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(i)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return -F.log(draw) / F.lit(float(weights[i]))

    return F.array_min(F.array(*[F.struct(score(i), F.lit(i).alias("shard")) for i in range(len(weights))]))["shard"]


def number_in_shard(records: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... without gaps inside each ``shard``.

    Records are numbered inside blocks of bounded size by a hash of the key,
    and each block starts where the blocks before it end, so no task sorts a
    whole shard. ``order`` (the key first) decides inside a block; rows that
    are equal in all of it may swap slots.
    """
    blocks = max(1, math.ceil(records.count() / ROWS_PER_BLOCK))
    block = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("block")), F.lit(blocks))
    placed = records.withColumn("_block", block)
    before = W.partitionBy("shard").orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n")) \
        .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(W.partitionBy("shard", "_block").orderBy(*order)) - 1
    return placed.withColumn("_inside", inside).join(starts, ["shard", "_block"]) \
        .withColumn("slot", F.col("_start") + F.col("_inside")).drop("_block", "_inside", "_start")


def shard_documents(documents: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Shard and slot of every document by ``doc_id``.

    ``grown_shard`` is the shard once one more, of weight ``added_weight``,
    has joined. ``size`` is the text's UTF-8 length plus 1; a null text
    counts as empty. Repeated ids share a shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, added_weight]).alias("grown_shard"))
    return number_in_shard(placed, "doc_id", ["doc_id", "size", "text_crc32"]) \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
