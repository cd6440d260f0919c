"""Rule ledger for text quality.

Every document is measured once and every rule judged once. The ledger keeps
the measurements and one failure bit per rule, so policies (which rules
count) can be changed, compared and ablated later without reading the texts.
All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""

    def covered(windows: Column) -> Column:
        by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(by_hash, lambda s: F.filter(s, lambda x, j: (
            (j > 0) & (F.get(s, j - 1)["h"] == x["h"])) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))))
        at = F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.size(F.array_distinct(at))

    def count(ws: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(ws) - 3),
                              lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)))
        return _let(windows, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), 0).otherwise(covered(hs)))

    return _let(words, lambda ws: F.when(F.size(ws) < 4, 0).otherwise(count(ws)))


def measure(documents: DataFrame) -> DataFrame:
    """Per document: ``n_words`` and ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to an
    earlier line) and ``n_repeat_words``. A null text has none of them."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    parts = documents.select("doc_id", text.alias("text"), _words(text).alias("words"), lines.alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeat_words(F.col("words")),
    }
    return parts.select("doc_id", *[c.cast("bigint").alias(k) for k, c in counts.items()])


#: Failure conditions by name; a rule's place is its bit, so new rules go last.
RULES: dict[str, Column | Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 2 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, name in enumerate(RULES) if name in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", tuple(RULES))


def ledger(documents: DataFrame) -> DataFrame:
    """The measurements of every document and ``failed``, one bit per rule."""
    bits = sum((F.when(rule(), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())),
               F.lit(0)).cast("bigint")
    return measure(documents).withColumn("failed", bits)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it (``n_failed``), and those
    that no other rule of the policy rejects (``n_only``), which dropping the
    rule would bring back. Works on the few distinct bit patterns."""
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")) \
        .agg(F.count(F.lit(1)).alias("n"))
    bits = {name: 1 << i for i, name in enumerate(RULES) if name in policy.rules}
    rule = F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(b).alias("bit")) for k, b in bits.items()]))
    each = patterns.select("bits", "n", rule.alias("r")).select("bits", "n", "r.rule", "r.bit")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only"))
