"""Approximate, mergeable summaries.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): a sketch per
  group is a few KB whatever the data size, and sketches of several groups
  merge with ``hll_union_agg`` into the sketch of their union.
* Quantiles use KLL sketches (``kll_sketch_agg_bigint``), which also merge
  across groups and partitions, or Spark's ``percentile_approx``.
* Heavy hitters use mergeable Misra-Gries summaries: each task keeps at most
  ``k`` counters, summaries merge by adding counters and subtracting the
  (k+1)-th largest, and every estimate is low by at most U/(k+1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from postflow.config import ensure_checkpoint_dir
from postflow.functions.shipping import ship_by_value

ship_by_value(__name__)

HLL_LG_K = 14          # 16384 buckets: about 0.8% relative standard error
KLL_K = 2000           # about 0.2% normalised rank error
PERCENTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, group: list, value: str, name: str) -> DataFrame:
    """Per group, the HLL estimate of distinct ``value``s, plus the sketch
    itself (``sketch``) for later merging."""
    g = df.groupBy(*group).agg(F.hll_sketch_agg(F.col(value), HLL_LG_K).alias("sketch"))
    return g.select(*group, F.hll_sketch_estimate("sketch").cast("double").alias(name), "sketch")


def merged_distinct_estimate(sketches: DataFrame, name: str) -> DataFrame:
    """One estimate over the union of the groups' sketches."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias(name))


def kll_quantiles(df: DataFrame, group: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Per group: exact ``n`` and KLL estimates of the quantiles in ``qs``."""
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                              F.kll_sketch_agg_bigint(F.col(value).cast("long"), KLL_K).alias("sketch"))
    return g.select(group, "n", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(k)
                                  for k, q in qs.items()], "sketch")


def approx_quantiles(df: DataFrame, group: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Per group: exact ``n`` and ``percentile_approx`` quantiles."""
    names = list(qs)
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx(value, [qs[k] for k in names], PERCENTILE_ACCURACY).alias("q"))
    return g.select(group, "n", *[F.col("q")[i].cast("double").alias(k) for i, k in enumerate(names)])


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for b in batches:
            vc = b["item"].value_counts()
            total += int(vc.sum())
            for item, c in vc.items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > 4 * k:
                counts = _shrink(counts, k)
        counts = _shrink(counts, k)
        out = pd.DataFrame({"item": list(counts.keys()), "count": list(counts.values()),
                            "total": [0] * len(counts)})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "total": [total]})],
                        ignore_index=True)
    return summarise


def _shrink(counts: dict, k: int) -> dict:
    """Keep at most k counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {i: c - cut for i, c in counts.items() if c > cut}


def heavy_hitters(items: DataFrame, share: float = 0.01, k: int = 2000, report_share: float = 0.0075) -> DataFrame:
    """Items making up at least ``share`` of all occurrences, with estimated
    counts, from one pass over ``items`` (a column ``item``).

    Each task summarises its rows into at most ``k`` counters; the summaries
    merge by summing per item and cutting at the (k+1)-th largest sum. An
    estimate undercounts by at most U/(k+1) (0.05% of U for k = 2000), so
    reporting items estimated at ``report_share`` of U or more includes every
    item at ``share`` and excludes every item below ``report_share - 1/k``.
    """
    summaries = items.select(F.col("item").cast("string").alias("item")).mapInPandas(
        _misra_gries(k), "item string, count long, total long")
    ensure_checkpoint_dir(items.sparkSession)
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"), F.sum("total").alias("total")) \
        .checkpoint(eager=True)
    u = merged.agg(F.sum("total")).first()[0] or 0
    counters = merged.where(F.col("item").isNotNull())
    # The (k+1)-th largest merged counter, from a distributed top-(k+1).
    top = counters.orderBy(F.col("count").desc()).limit(k + 1).agg(F.min("count").alias("m"),
                                                                    F.count(F.lit(1)).alias("n")).first()
    cut = top["m"] if top["n"] == k + 1 else 0
    est = counters.select("item", (F.col("count") - F.lit(cut)).alias("est"))
    return est.where(F.col("est") >= F.lit(report_share * u)) \
        .select("item", F.col("est").cast("double").alias("approx_uses"))
