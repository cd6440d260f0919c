"""Comparing DataFrames with expected rows."""

from __future__ import annotations

import collections
import datetime as dt
import math


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def multiset(df, cols=None):
    return collections.Counter(rows(df, cols))


def expect_multiset(df, expected, cols=None):
    got = multiset(df, cols)
    exp = collections.Counter(tuple(norm(x) for x in r) for r in expected)
    missing, extra = exp - got, got - exp
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def expect_keyed(df, keys, values, expected: dict, rel=1e-9):
    got = {}
    for r in df.collect():
        k = tuple(norm(r[c]) for c in keys)
        assert k not in got, f"key {k} twice"
        got[k] = tuple(norm(r[c]) for c in values)
    exp = {tuple(norm(x) for x in k): tuple(norm(x) for x in v) for k, v in expected.items()}
    assert set(got) == set(exp), f"keys differ: only got {list(set(got) - set(exp))[:3]}, only expected {list(set(exp) - set(got))[:3]}"
    for k, v in exp.items():
        g = got[k]
        for a, b in zip(g, v):
            if isinstance(b, float) and a is not None:
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (k, g, v)
            else:
                assert a == b, (k, g, v)


def checkpointed_plans(monkeypatch, run):
    """The plans of all that ``run`` checkpoints, and of the frame it returns."""
    from pyspark.sql.classic.dataframe import DataFrame
    plans, checkpoint = [], DataFrame.checkpoint

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrame, "checkpoint", noted)
        result = run()
    return [*plans, result._jdf.queryExecution().executedPlan().toString()]
