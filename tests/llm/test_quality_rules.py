import collections
import re

from hypothesis import HealthCheck, given, settings, strategies as st

from postflow.llm import quality_rules as rules

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    seen = collections.Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(again))


def check(documents, texts):
    got = {r.doc_id: tuple(r)[1:] for r in rules.measure(documents(texts)).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_measurements_of_odd_texts(documents):
    check(documents, [None, "", " \n\t", "a", "a b c a b c", "x x x x x", "a b\n\n a b\na b", "  é| #\x0b$",
                      "one two three four\n" * 50, "w " * 20000, "no-space" * 5000])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab \n#é", max_size=60), min_size=1, max_size=60))
def test_measurements_of_random_texts(documents, texts):
    check(documents, texts)


def test_policies_and_ablation_read_the_ledger_only(documents):
    fine = " ".join(f"word{i}" for i in range(60))
    entries = rules.ledger(documents([fine, "short text", "a b c " * 40, fine + " ####" * 40, None])).drop("text")
    kept = {r.doc_id for r in entries.where(rules.passes(rules.STANDARD)).collect()}
    assert kept == {0}
    assert {r.doc_id for r in entries.where(rules.passes(rules.BASE)).collect()} == {0, 3}
    found = {r.rule: (r.n_failed, r.n_only) for r in rules.ablation(entries, rules.STANDARD).collect()}
    assert found["few_words"] == (2, 2)
    assert found["symbols"] == (1, 1)
    assert set(found) == set(rules.STANDARD.rules)
