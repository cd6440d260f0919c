import random

import pytest

from postflow.llm import queries
from postflow.llm.suffix_index import MATCH, SuffixIndex, remove_repeats


def expected(texts):
    """Bytes, removed bytes, removed runs and what is left, by looking at every string."""
    seen, out = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - MATCH + 1):
            if data[p:p + MATCH] in seen:
                gone[p:p + MATCH] = b"\1" * MATCH
            seen.add(data[p:p + MATCH])
        runs = sum(bool(g) and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def texts():
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdeé ", k=6))
    base = ["".join(word() for _ in range(r.randint(10, 120))) for _ in range(8)]
    rows = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, base[0], base[0]]
    for _ in range(40):
        t = r.choice(base)
        a, b = sorted((r.randrange(len(t)), r.randrange(len(t))))
        rows.append(word() * r.randint(0, 4) + t[a:b] + word() + r.choice(base)[:r.randint(0, 300)])
    return list(enumerate(rows))


@pytest.mark.parametrize("batches", [1, 5])
def test_equals_looking_at_every_string(documents, batches):
    rows = texts()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(rows), batches).collect()}
    assert got == expected(rows)


def test_empty_table_and_missing_ids(documents, spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string, start int")).count() == 0
    kept = remove_repeats(documents([(None, "y" * 300), (1, "short")])).collect()
    assert sorted(len(r.kept) for r in kept) == [5, 300]


@pytest.mark.parametrize("batches", [1, 3])
def test_one_of_several_rows_with_an_id_keeps_its_text(documents, batches):
    r = random.Random(6)
    a, b = ("".join(r.choices("abcdefg ", k=409)) for _ in range(2))
    rows = remove_repeats(documents([(1, a), (1, a), (2, b), (2, "z" + a), (3, b), (None, a)]), batches).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 409), (2, 0), (2, 409), (3, 409)]


def test_the_query_scans_and_merges_levels(documents, spark, tmp_path, monkeypatch):
    ranks, add = [], SuffixIndex.add

    def watched(index, *args, **more):
        ranks.append([rank for rank, _ in index.levels])
        return add(index, *args, **more)

    monkeypatch.setattr(SuffixIndex, "add", watched)
    documents(texts()).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in queries.repeated_bytes(spark, str(tmp_path)).collect()}
    assert got == {i: row[:3] for i, row in expected(texts()).items()}
    assert ranks == [[], [0], [1]]


def test_bytes_are_compared_once_for_all_batches(documents, monkeypatch):
    compared, compare = [], SuffixIndex._compared
    monkeypatch.setattr(SuffixIndex, "_compared", lambda index, entries: compared.append(1) or compare(index, entries))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(texts()), 4).collect()}
    assert got == expected(texts())
    assert len(compared) == 1
