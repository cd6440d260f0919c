"""Near duplicates against all-pairs brute force; sentiment cleaning and
classifier quality on held-out labels."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

import brute as B
from helpers import  expect_multiset
from postflow.operators import sentiment as S


def _norm_labels(tables):
    rows = {(r["post_id"], r["label"], r["annotator"], r["labeled_at"]) for r in B.table(tables, "sentiment_labels")}
    out = []
    for p, l, a, t in rows:
        if l is None:
            continue
        l2 = l.strip().lower()
        if l2 in ("negative", "neutral", "positive"):
            out.append((p, l2, a))
    return out


def test_daily_trend_needs_the_day_before(spark):
    day = [dt.date(2026, 3, d) for d in range(1, 6)]
    shares = spark.createDataFrame([(day[0], "a", 9, 0.5, 0.25), (day[1], "a", 8, 0.25, 0.5), (day[2], "a", 7, 0.0, 1.0),
                                    (day[4], "a", 6, 1.0, 0.0), (day[3], "b", 5, 0.0, 1.0)],
                                   "day date, tag string, n_posts bigint, positive_share double, negative_share double")
    expect_multiset(S.daily_trend(shares), [("a", day[1], 8, 0.25, 0.5, -0.25, 0.25, True), ("a", day[2], 7, 0.0, 1.0, -0.25, 0.5, False)])


def plain_share(texts, least):
    sets = [set(B.shingles(t)) for t in texts]
    alike = lambda a, b: len(a & b) >= least * len(a | b)
    return sum(any(i != j and alike(a, b) for j, b in enumerate(sets)) for i, a in enumerate(sets)) / len(sets)


def test_training_texts_are_not_broadcast(spark):
    texts = spark.range(20).select("id", F.lit("text").alias("text"))
    data = S.training_texts(texts, spark.range(10).select(F.col("id").alias("post_id"), F.lit("neutral").alias("label")))
    assert data.count() == 8
    assert "Broadcast" not in data._jdf.queryExecution().executedPlan().toString()
