"""All addresses and numbers here are made up for the tests."""

import re

from hypothesis import given, settings, strategies as st

from postflow.llm import personal_data as pd

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab1.@-%2 é", max_size=40))
def test_spans_equal_the_plain_patterns(text):
    found = pd.base_spans(text)
    assert found["email"] == [m.span() for m in EMAIL.finditer(text)]
    assert found["ip"] == [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_numbers_are_checked():
    text = "4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 010-9999, +12 34, 10.0.0.256, 10.0.0.1"
    found = {k: [text[s:e] for s, e in v] for k, v in pd.base_spans(text).items()}
    assert found == {"email": [], "ip": ["10.0.0.1"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}


def test_long_texts_take_no_quadratic_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "@" * 300_000, "1.1" * 100_000, "+1" + " " * 300_000):
        pd.base_spans(text)


def test_disclosing_terms_and_redaction(documents):
    filler = ["alpha beta gamma", "delta beta rho", "gamma rho tau", "tau alpha omega"]
    known = [f"{filler[i % 4]} number {i} wizardry zed@mail.example {filler[(i + 1) % 4]}" for i in range(5)]
    plain = [f"{filler[i % 4]} number {i} beta {filler[(i + 2) % 4]}" for i in range(400)]
    texts = [*known, *plain, "only wizardry here", None, "", known[0]]
    rows = {r.doc_id: r for r in pd.sanitise(documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0].text == "alpha beta gamma number 0 [TERM] [EMAIL] delta beta rho"
    assert rows[405].text == "only [TERM] here"
    assert all(rows[i].text == texts[i] for i in range(5, 405))
    assert rows[406].text == rows[407].text == ""
    assert rows[408].text == rows[0].text
    assert [tuple(s) for s in rows[0].spans["email"]] == [(texts[0].index("zed"), texts[0].index(".example") + 8)]


def test_no_personal_data(documents, spark):
    assert [r.text for r in pd.sanitise(documents(["clean", "clean"])).collect()] == ["clean", "clean"]
    assert pd.sanitise(spark.createDataFrame([], "doc_id bigint, text string, terms string"), "terms").columns == \
        ["doc_id", "terms", "text", "spans"]


def test_a_name_far_from_its_address_is_disclosing(documents):
    filler = ["alpha beta gamma", "delta beta rho", "gamma rho tau", "tau alpha omega"] * 10
    known = [f"wizardry {' '.join(filler[i:i + 30])} zed@mail.example" for i in range(5)]
    rows = {r.doc_id: r.text for r in pd.sanitise(documents([*known, *(" ".join(filler[i % 9:]) for i in range(400))])).collect()}
    assert all(rows[i] == f"[TERM] {' '.join(filler[i:i + 30])} [EMAIL]" for i in range(5))
