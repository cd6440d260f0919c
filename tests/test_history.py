"""Periods of author locations against a plain walk over each author's posts."""

import datetime as dt
import itertools
import random

import brute as B
from helpers import expect_multiset
from postflow.operators.history import location_history
from postflow.plans import upkeep as U


def walked(posts):
    """``posts``: (id, user, location, time)."""
    out = []
    timed = sorted((p for p in posts if p[3] is not None), key=lambda p: (p[1], p[3], p[0]))
    for user, of_user in itertools.groupby(timed, key=lambda p: p[1]):
        periods = [list(g) for _, g in itertools.groupby(of_user, key=lambda p: p[2])]
        ends = [p[0][3] for p in periods[1:]] + [None]
        out += [(user, p[0][0], p[0][2], p[0][3], end, len(p)) for p, end in zip(periods, ends)]
    return out


def test_location_history_of_the_feed(spark, tables):
    unified = {r["id"]: r for r in U.unified_posts(spark, tables).collect()}
    stored = {r["id"]: r for r in U.deep_status_upsert(spark, tables).collect()}
    posts = [(r["id"], r["userId"], r["userLocation"], B.post_time(r["timestamp_ms"])) for r in (stored | unified).values()]
    expect_multiset(U.job_author_location_history(spark, tables), walked(posts))


def test_periods_across_days_with_ties_and_missing_locations(spark):
    dice = random.Random(5)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    posts = [(i, dice.randrange(3), dice.choice(["here", "there", None]), start + dt.timedelta(hours=6 * dice.randrange(12)))
             for i in range(200)]
    posts += [(900, 7, "always", start), (901, 7, "always", start + dt.timedelta(days=9)), (902, 7, "never", None)]
    ddl = "id bigint, user_id bigint, location string, post_time timestamp"
    expect_multiset(location_history(spark.createDataFrame(posts, ddl)), walked(posts))
    assert location_history(spark.createDataFrame([], ddl)).count() == 0
