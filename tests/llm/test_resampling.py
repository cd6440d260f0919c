"""Resampling against a plain version that sorts all scores."""

import hashlib
import math
import random
import re
import zlib

import pytest

from postflow.llm.resampling import resample


def plain(documents, target, percent, least_words):
    def buckets(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]

    def counts(texts):
        out = [0] * 10_000
        for t in texts:
            for b in buckets(t):
                out[b] += 1
        return out

    s, t = counts([x for _, x in documents]), counts(target)
    all_s, all_t = sum(s), sum(t)
    rows = []
    for doc_id, text in documents:
        found = buckets(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    return rows, fit[:len(fit) * percent // 100]


def check(spark, documents, target, percent, least_words):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id bigint, text string, rank int, row string").repartition(3)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, least_words).collect()
    rows, drawn = plain(documents, target, percent, least_words)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted([tuple(r)[:4] for r in got], key=key) == sorted(rows, key=key)
    ranked = sorted((r for r in got if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [tuple(r)[:4] for r in ranked] == drawn


@pytest.mark.parametrize("percent", [0, 10, 37, 100])
def test_equals_sorting_all_scores(spark, percent):
    r = random.Random(percent)
    vocabulary = ["".join(r.choices("abcdeé7", k=r.randint(1, 5))) for _ in range(300)]
    text = lambda: r.choice(" -\n\t").join(r.choices(vocabulary, k=r.randint(0, 40))).title()
    check(spark, [(i * 7919, text()) for i in range(400)], [text() for _ in range(9)], percent, 20)


def test_ties_and_odd_rows(spark):
    # Equal ids draw equal noise, so these rows tie and only their number can split them.
    documents = [(5, "one two three")] * 9 + [(None, "One, two"), (None, None), (6, ""), (7, "y " * 50_000), (-3, "--")]
    check(spark, documents, ["two", None, ""], 50, 1)


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(nothing, nothing, 10).count() == 0
    assert resample(documents(["a b c"]), nothing, 100, 1).first()["rank"] == 1
