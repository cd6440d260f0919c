"""Tracking rules on small rows built here."""

import pytest

from helpers import expect_multiset
from postflow.operators import rules as R
from postflow.operators.rules import match_rules


@pytest.mark.parametrize("few", [R.FEW_KEYS, 0])
def test_many_rules_of_any_length(spark, monkeypatch, few):
    monkeypatch.setattr(R, "FEW_KEYS", few)
    posts = spark.createDataFrame([(1, "Ich MAG Äpfel 🙂🍏", "", "de"), (2, "a", "appleApple", None), (3, "", "x", "en"),
                                   (4, None, None, "de"), (5, "aaaa word19999 aaaa", "word7", "en")],
                                  "id int, text string, hashtags string, lang string")
    odd = [(1, "Keyword ", "ä", True), (2, "keyword", " äPFEL ", True), (3, "keyword", "🙂🍏", True), (4, "keyword", "A", True),
           (5, "hashtag", "Apple", True), (6, "hashtag", "le", True), (7, "lang", "de", True), (8, "lang", "d", True),
           (9, "keyword", " ", True), (10, "keyword", None, True), (11, "keyword", "mag", False), (12, "keyword", "aaa", True),
           (13, "keyword", "aaab", True), (14, None, "a", True), (15, "keyword", "ä", True)]
    many = [(100 + i, "keyword", f"word{i}", True) for i in range(20_000)]
    rules = spark.createDataFrame(odd + many, "rule_id bigint, rule_kind string, pattern string, active boolean")
    expect_multiset(match_rules(posts, rules, ["id"]), [
        (1, 1), (1, 2), (1, 3), (1, 4), (1, 7), (1, 15), (2, 4), (2, 5), (2, 6), (4, 7), (5, 4), (5, 12),
        (5, 101), (5, 119), (5, 299), (5, 2099), (5, 20099)])
