"""Repeated passages: planted ones are covered, everything else is left alone."""

import random

import numpy as np

from postflow.llm import paragraphs
from postflow.llm import text_arrays as ta
from postflow.llm.paragraphs import repeated_paragraphs


def words(seed, n):
    r = random.Random(seed)
    return [f"w{r.randrange(100_000)}" for _ in range(n)]


def test_covers_passages_inside_other_texts_and_leaves_the_rest(documents):
    """Passages of 60 words, some with line ends, in the middle of other lines."""
    texts, passages = [], []
    for i in range(40):
        passage = words(i, 60)
        if i % 2:
            passage[i] += "\n" + passage[i]
        for k in range(3):
            own = words(1000 + 3 * i + k, 120)
            before, inside = " ".join(own[:30 + k]) + " ", " ".join(w.upper() if k == 2 else w for w in passage)
            texts.append(before + inside + " " + " ".join(own[30 + k:]))
            passages.append((len(before), len(before) + len(inside)))
    texts += [" ".join(words(5000 + i, 150)) for i in range(30)]
    covered, outside = [0] * len(passages), 0
    for r in repeated_paragraphs(documents(texts)).collect():
        assert r.doc_id < len(passages) and r.first_doc_id // 3 == r.doc_id // 3
        start, end = passages[r.doc_id]
        inside = min(end, r.end) - max(start, r.start)
        covered[r.doc_id] += inside * r.removed
        outside += r.end - r.start - inside
    removed = [c / (e - s) for c, (s, e) in zip(covered, passages)]
    assert removed[::3] == [0] * 40
    assert sum(removed) / 80 >= 0.95
    # A similar paragraph may begin or end with a word of its own.
    assert outside <= 0.01 * sum(covered)


def test_whole_lines_and_every_place(documents):
    """Short lines are no paragraphs of their own, but are not lost either."""
    line, short = " ".join(words(1, 12)), " ".join(words(2, 7))
    own = [" ".join(words(10 + i, 15)) for i in range(6)]
    rows = repeated_paragraphs(documents([f"{own[0]}\n{line}\n{own[1]}\n{line}", f"{own[2]}\n{line}\n{own[3]}", short, short])).collect()
    at = len(own[0]) + 1
    assert sorted((r.doc_id, r.start, r.end - r.start, r.removed) for r in rows) == [
        (0, at, len(line), False), (0, at + len(line) + len(own[1]) + 2, len(line), True), (1, len(own[2]) + 1, len(line), True),
        (2, 0, len(short), False), (3, 0, len(short), True)]


def test_similar_lines_as_comparing_all_pairs(documents):
    """Lines with a few changed words belong together as all pairs say."""
    r, lines = random.Random(8), []
    for i in range(60):
        line = words(i, 20)
        for _ in range(3):
            changed = list(line)
            for _ in range(r.randrange(3)):
                changed[r.choice([0, 1, 18, 19])] = f"x{r.randrange(10 ** 6)}"
            lines.append(changed)
    cut = [paragraphs._shingles(" ".join(line)) for line in lines]
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if len(cut[a] & cut[b]) >= 0.8 * len(cut[a] | cut[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: group.index(g) for g in group}
    want = {i: least[g] for i, g in enumerate(group) if group.count(g) > 1}
    got = {r.doc_id: r.first_doc_id for r in repeated_paragraphs(documents([" ".join(line) for line in lines])).collect()
           if r.end - r.start >= 60}
    assert sum(got.get(i) == f for i, f in want.items()) >= 0.98 * len(want)


def test_cuts_join_short_pieces():
    text = "\n".join([" ".join(words(1, 3)), " ".join(words(2, 9)), " ".join(words(3, 2)), " ".join(words(4, 300)), "end"])
    chars = ta.characters([text, "", "one two", text])
    found = ta.words(chars)
    at = paragraphs.cuts(found, chars.codes)
    sizes = np.diff(at, append=len(found.hashes))
    assert sorted(sizes)[0] == 2 and sorted(sizes)[1] >= paragraphs.LEAST_WORDS
    assert at[0] == 0 and sizes.sum() == 2 * 315 + 2


def test_odd_rows(documents, spark):
    text = " ".join(words(1, 80))
    rows = repeated_paragraphs(documents([(1, text), (2, text), (2, text), (None, text), (3, None), (4, ""), (5, "a " * 9000)])).collect()
    assert {r.doc_id for r in rows} == {1, 2}
    assert all(r.removed == (r.doc_id == 2) for r in rows)
    assert repeated_paragraphs(spark.createDataFrame([], "doc_id int, text string, band int")).count() == 0
