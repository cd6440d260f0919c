"""Language labels on made-up languages, and the search against all labellings."""

import itertools
import random

import numpy as np

from postflow.llm import languages

SYLLABLES = {"aa": "ta ko mi ra", "bb": "sch un ber gef", "cc": "ño que cí lla", "dd": "жа ло ви ст"}


def sentence(r, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(n)).capitalize()


def model(spark, r):
    rows = [(i, sentence(r, lang, r.randint(5, 40)), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    return languages.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4))


def test_best_path_equals_trying_all():
    r = np.random.default_rng(3)
    text = np.repeat(np.arange(12), r.integers(1, 7, 12))
    scores = r.standard_normal((len(text), 3)) * 3
    path = languages.best_path(scores, text, 2.0)
    for t in range(12):
        at = np.flatnonzero(text == t)
        value = lambda p: sum(scores[i, k] for i, k in zip(at, p)) - 2 * sum(a != b for a, b in itertools.pairwise(p))
        assert np.isclose(value(path[at]), max(map(value, itertools.product(range(3), repeat=len(at)))))


def test_whole_and_mixed_texts(spark):
    r = random.Random(4)
    learned = model(spark, r)
    rows = [(i, sentence(r, lang, 6), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    found = languages.identify(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), learned).collect()
    assert sum(f.lang == w[2] for f, w in zip(sorted(found), rows)) >= 78

    a, b, c = sentence(r, "aa", 12), sentence(r, "bb", 25), sentence(r, "dd", 8)
    mixed = spark.createDataFrame([(1, f"«{a}», {b}. 7 {c}!", 0.5)], "doc_id bigint, text string, score double")
    row = languages.identify(mixed, learned).first()
    text = mixed.first().text
    assert [(s.lang, text[s.start:s.end]) for s in row.spans] == [("aa", a), ("bb", b), ("dd", c)]
    letters = [len(t.replace(" ", "")) for t in (a, b, c)]
    assert row.lang == "bb" and abs(row.score - letters[1] / sum(letters)) < 1e-9


def test_odd_rows(spark):
    learned = model(spark, random.Random(5))
    odd = spark.createDataFrame([(1, None, None), (1, "", "aa"), (None, "12 -- \n", None), (3, "ta" * 400_000, "x"), (4, "ლ İ", "x"),
                                 (4, "miko", "x"), (4, "miko", "x")], "doc_id bigint, text string, lang string")
    rows = languages.identify(odd, learned).collect()
    assert sorted(r.lang for r in rows if r.score == 0) == ["und"] * 3
    assert all(0 <= r.score <= 1 and r.lang in [*SYLLABLES, "und"] for r in rows)
    assert [r.lang for r in rows if r.doc_id == 3] == ["aa"]
    nothing = languages.train(odd.where("false"))
    assert {(r.lang, r.score, len(r.spans)) for r in languages.identify(odd, nothing).collect()} == {("und", 0.0, 0)}
    assert languages.identify(odd.where("false"), learned, "text").columns == ["doc_id", "text", "lang", "score", "spans"]
