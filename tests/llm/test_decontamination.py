import re

import pytest

from postflow.llm.decontamination import contaminated_words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    ws, hit, named = words(text), set(), set()
    for item, t in items:
        iw = words(t)
        n = min(10, len(iw))
        runs = {tuple(iw[i:i + n]) for i in range(len(iw) - n + 1)} if n else set()
        for i in range(len(ws) - n + 1 if n else 0):
            if tuple(ws[i:i + n]) in runs:
                hit.update(range(i, i + n))
                named.add(str(item))
    return len(ws), len(hit), len(named), sorted(named)


PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards brew strong tea at noon"
ITEMS = [(1, PASSAGE), (2, "Ärger ÜBER alles!"), (3, None), (4, "..."), (5, PASSAGE[4:]), (6, "solo"), (None, "x y"),
         (10, "a a a a a a a a a a a a"), (11, "one two three four five six seven eight nine ten")]
TEXTS = [None, "", "!!", PASSAGE.upper(), "before " + PASSAGE[10:70] + " after " + PASSAGE, "Ärger-über_ALLES", "Ärger ÜBER alles",
         "so solo", "a " * 40, "one two three four five six seven eight nine", "x, one two three four five six seven eight nine ten.",
         " ".join(f"w{i}" for i in range(20_000)) + " " + PASSAGE, "the quick brown fox jumps over the lazy dog while x"]


@pytest.mark.parametrize("items", [ITEMS, ITEMS[:1], []])
def test_equals_a_plain_search(spark, documents, items):
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = contaminated_words(documents([*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[4])]), benchmark).collect()
    assert len(rows) == len(TEXTS) + 2
    named = [x for x in items if x[0] is not None or True]
    for r in rows:
        n_words, n_hit, n_items, ids = expected(TEXTS[4 if r.doc_id is None else r.doc_id], named)
        assert (r.n_words, r.n_hit) == (n_words, n_hit), r
        assert r["items"] == [i for i in ids if i != "None"], r
