import re

from postflow.llm import text_arrays as ta

TEXTS = ["one two  three", "", " \n", "Two\tthree\x0bone", "é\xa0x 日本", "three", "a" * 3000, "x "]


def test_words_match_a_regular_expression():
    found = ta.words(ta.characters(TEXTS))
    expected = [(i, m[0]) for i, t in enumerate(TEXTS) for m in re.finditer(r"[^\x20\x09-\x0D]+", t)]
    joined = "".join(TEXTS)
    assert [(int(t), joined[s:e]) for t, s, e in zip(found.text, found.starts, found.ends)] == expected
    by_hash = {}
    for h, (_, w) in zip(found.hashes.tolist(), expected):
        assert by_hash.setdefault(h, w) == w
    assert len(set(by_hash.values())) == len(by_hash)


def test_hashes_do_not_depend_on_the_run():
    alone = ta.words(ta.characters(["three"])).hashes[0]
    found = ta.words(ta.characters(TEXTS))
    assert (found.hashes == alone).sum() == 3


def test_shingles_of_short_texts_hold_all_words():
    texts = ["a b c d e", "a b", "", "b a", "a b c d", "a b"]
    hashes, text = ta.shingles(ta.words(ta.characters(texts)), 4, len(texts))
    assert text.tolist() == [0, 0, 1, 3, 4, 5]
    assert hashes[0] == hashes[4] and hashes[2] == hashes[5] and len(set(hashes.tolist())) == 4


def test_runs_cover_all_texts():
    parts = list(ta.runs(TEXTS, 10))
    assert [t for _, run in parts for t in run] == TEXTS
    assert [first for first, _ in parts] == sorted({first for first, _ in parts})
    assert list(ta.runs([])) == []
