"""Finding and removing personal data, and terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A term
can also reveal such a value by the company it keeps: if the texts that hold
the term are mostly texts that hold one address, wherever in the text, the term
discloses that address. How much is their pointwise mutual information over
the corpus as a share of the value's own information.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postflow.config import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: A term is disclosing from this share of the value's information on, and if
#: so many different texts hold it and the value.
DISCLOSURE, LEAST_TEXTS = 0.95, 3
#: Up to so many rows of one key and one term are sent to every task.
SMALL_ROWS = 200_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# A match always takes a run of digits whole, so none starts inside a run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(m: re.Match) -> str:
    return re.sub("[^0-9]", "", m[0])


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of every value of each kind, in code points."""
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text)
               if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 13 <= len(d := _digits(m)) <= 19 and _luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m)) <= 15],
    }


def term_spans(text: str, terms: set[str], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where the disclosing ``terms`` stand outside the values ``taken``."""
    found = [m.span() for m in _TERM.finditer(text) if m[0].lower() in terms]
    return [s for s in found if not any(s[0] < e and b < s[1] for b, e in taken)]


def redact(text: str, spans: dict[str, list[tuple[int, int]]]) -> str:
    """Generalise every span to its kind. Overlapping spans become one, named
    for the first."""
    out, free = [], 0
    for start, end, kind in sorted((s, e, k) for k, found in spans.items() for s, e in found):
        if start >= free:
            out += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join(out) + text[free:]


def _terms_outside(text: str, spans: dict[str, list[tuple[int, int]]]) -> set[str]:
    """Terms of a text that stand outside its values."""
    taken = sorted(s for found in spans.values() for s in found)
    parts, free = [], 0
    for start, end in taken:
        parts.append(text[free:max(free, start)])
        free = max(free, end)
    return {m.lower() for m in _TERM.findall(" ".join([*parts, text[free:]]))}


def _small(rows: DataFrame) -> DataFrame:
    """Checkpointed ``rows``, marked for a broadcast join if there are few."""
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``term``: the disclosing terms that each text holds.
    ``texts`` has ``text_key`` and ``text``, one row per document."""
    ensure_checkpoint_dir(texts.sparkSession)

    def found(column: str, of: Callable[[str], set[str]]) -> Callable:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = [(key, x) for key, text in zip(b.column("text_key").to_pylist(), b.column("text").to_pylist()) for x in of(text)]
                keys, values = zip(*rows) if rows else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.string())], ["text_key", column])

        return find

    values = texts.mapInArrow(found("value", lambda t: {t[s:e].lower() for spans in base_spans(t).values() for s, e in spans}),
                              "text_key bigint, value string") \
        .groupBy("text_key", "value").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    repeated = values.groupBy("value").agg(F.sum("copies").alias("with_value"), F.count(F.lit(1)).alias("texts")) \
        .where(F.col("texts") >= LEAST_TEXTS).drop("texts")
    values = values.join(repeated, "value").checkpoint()
    n = F.lit(float(texts.count()))

    def discloses(both: str, with_term: str) -> Column:
        shared = F.log(n * F.col(both) / (F.col("with_value") * F.greatest(with_term, both)))
        return (shared >= F.lit(DISCLOSURE) * F.log(n / F.col("with_value"))) & (shared > 0)

    # Documents with the term and any repeated value are some of those that
    # hold it, so they already rule out every common term.
    holders = values.groupBy("text_key").agg(F.max("copies").alias("copies")).checkpoint()
    beside = texts.join(_small(holders.select("text_key")), "text_key", "left_semi").dropDuplicates(["text_key"]) \
        .mapInArrow(found("term", lambda t: _terms_outside(t, base_spans(t))), "text_key bigint, term string").checkpoint()
    counts = beside.join(_small(holders), "text_key").groupBy("term") \
        .agg(F.sum("copies").alias("near_values"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= LEAST_TEXTS).drop("texts")
    pairs = beside.join(counts, "term").join(values, "text_key") \
        .where(discloses("with_value", "near_values")) \
        .groupBy("value", "term").agg(F.sum("copies").alias("both"), F.count(F.lit(1)).alias("texts"),
                                      F.first("with_value").alias("with_value"), F.first("near_values").alias("near_values")) \
        .where((F.col("texts") >= LEAST_TEXTS) & discloses("both", "near_values")).checkpoint()
    if pairs.isEmpty():
        return beside.where("false")
    terms = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= 3)
    held = texts.select("text_key", F.explode(terms).alias("term")) \
        .join(_small(pairs.select("term").distinct().checkpoint()), "term", "left_semi") \
        .groupBy("text_key", "term").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    counts = held.groupBy("term").agg(F.sum("copies").alias("with_term"))
    telling = pairs.join(counts, "term").where(discloses("both", "with_term")).select("term").distinct()
    return held.join(telling, "term", "left_semi").select("text_key", "term")


def sanitise(documents: DataFrame, *keep: str) -> DataFrame:
    """Every document without its personal data.

    Returns ``doc_id``, the columns ``keep``, ``text`` with each value
    generalised to its kind, and ``spans``, a map from kind (``term`` for
    disclosing terms) to the spans in the text as it was. A null text counts
    as empty.
    """
    source = documents.select("doc_id", *[F.col(c).alias(f"_keep_{c}") for c in keep], F.coalesce("text", F.lit("")).alias("text"),
                              F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    found = disclosing_terms(source.select("text_key", "text")).checkpoint()
    terms = found.groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    terms = F.broadcast(terms) if found.count() <= SMALL_ROWS else terms
    source = source.join(terms, "text_key", "left").drop("text_key")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, spans = [], []
            for text, terms in zip(b.column("text").to_pylist(), b.column("terms").to_pylist()):
                each = base_spans(text)
                taken = [s for found in each.values() for s in found]
                each["term"] = term_spans(text, set(terms), taken) if terms else []
                texts.append(redact(text, each))
                spans.append([(k, [{"start": s, "end": e} for s, e in found]) for k, found in each.items()])
            kind = pa.map_(pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*b.columns[:-2], pa.array(texts), pa.array(spans, kind)],
                                             [*b.schema.names[:-2], "text", "spans"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-2])
    done = source.mapInArrow(clean, f"{kept}, text string, spans map<string, array<struct<start: int, end: int>>>")
    return done.select("doc_id", *[F.col(f"_keep_{c}").alias(c) for c in keep], "text", "spans")
