import random

import pytest
from pyspark.sql import functions as F

from postflow.llm import near_duplicates as nd
from postflow.operators.graph import components


def expected(texts, size):
    """Groups by comparing every pair."""
    sets = {}
    for i, t in texts:
        words = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited_copies(seed, originals=12, copies=12):
    r = random.Random(seed)
    texts = []
    for _ in range(originals):
        words = [f"w{r.randrange(5000)}" for _ in range(r.randint(30, 200))]
        for _ in range(copies):
            changed = words[:]
            for _ in range(r.randint(0, len(words) // 15)):
                changed[r.randrange(len(words))] = f"x{r.randrange(5000)}"
            texts.append(" ".join(changed))
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [nd.BLOCK, 5])
def test_equals_comparing_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    texts = edited_copies(3)
    got = {r[0]: tuple(r)[1:4] for r in nd.near_duplicate_groups(documents(texts), 4).collect()}
    assert got == expected(texts, 4)


def test_unlike_first_texts_do_not_part_near_copies(documents, monkeypatch):
    monkeypatch.setattr(nd, "ROWS", 1)
    words = [f"w{i}" for i in range(40)]
    # Each passage of five words comes first in the bands it gives the two long texts.
    texts = [(i, " ".join(words[i:i + 5])) for i in range(36)] + [(100, " ".join(words)), (101, " ".join(words[:-1]))]
    got = {r[0]: tuple(r)[1:4] for r in nd.near_duplicate_groups(documents(texts)).collect()}
    assert got == expected(texts, 5)
    assert got[101] == (35, 100, False)
    sketches = nd._sketches(documents(texts).select("doc_id", F.lit(0).cast("bigint").alias("text_key"), "text"), 5)
    families = {r.v: r.label for r in components(nd._ties(sketches.withColumnRenamed("doc_id", "node"), 0.8)).collect()}
    assert families[100] == families[101]


def test_a_large_family_has_about_one_tie_for_each_text(documents):
    texts = edited_copies(6, originals=1, copies=400)
    sketches = nd._sketches(documents(texts).select("doc_id", F.lit(0).cast("bigint").alias("text_key"), "text"), 5)
    ties = [tuple(r) for r in nd._ties(sketches.withColumnRenamed("doc_id", "node"), 0.8).collect()]
    assert len({i for t in ties for i in t}) == 400
    assert len(ties) < 1.2 * 400


def test_fewer_ties_connect_the_same_texts(spark):
    r = random.Random(8)
    for n in (30, 60, 200):
        pairs = {tuple(r.sample(range(100), 2)) for _ in range(n)}
        ties = spark.createDataFrame(list(pairs), "src bigint, dst bigint")
        assert set(components(nd.fewer_ties(ties)).collect()) == set(components(ties).collect())


def test_odd_rows(documents, spark):
    texts = [(5, "One two"), (3, "one  two"), (4, "two one"), (7, None), (8, None), (9, " \n"), (10, "w " * 50_000), (11, "w " * 9)]
    got = {r[0]: tuple(r)[1:4] for r in nd.near_duplicate_groups(documents(texts)).collect()}
    assert got == expected(texts, 5)
    assert got[5] == (1, 3, False) and got[8] == (0, 8, True)
    repeated = nd.near_duplicate_groups(documents([(1, "a b c"), (1, "a b c"), (None, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in repeated) == [(0, 1), (1, 1), (1, 1)]
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string, band int")).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(documents):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    texts = [(1, a), (1, b), (2, a + " more"), (3, b + " more"), (3, c), (4, c), (None, a + " again"), (None, c), (1, a)]
    rows = nd.near_duplicate_groups(documents(texts)).collect()
    assert sorted((r.doc_id or 9, r.component_id, r.kept) for r in rows) == [
        (1, 1, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False), (3, 3, True), (4, 3, False), (9, 1, False), (9, 3, False)]
    assert sorted(r.doc_id for r in rows if r.leads) == [1, 1, 1, 3]


def test_long_texts_are_compared_in_more_tasks(documents, monkeypatch):
    monkeypatch.setattr(nd, "TEXT_CHARS", 1)
    texts = edited_copies(4, originals=3, copies=6)
    got = {r[0]: tuple(r)[1:4] for r in nd.near_duplicate_groups(documents(texts)).collect()}
    assert got == expected(texts, 5)


def test_pruning_keeps_what_is_likely():
    assert nd.least_matches(64, 0.8) < 0.8 * 64
    assert nd.least_matches(64, 0.8, 1e-2) > nd.least_matches(64, 0.8, 1e-6)
