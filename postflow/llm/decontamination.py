"""Finding benchmark passages in documents by winnowing.

Of every window of ``WINDOW`` consecutive words only the smallest hash of its
``GRAM``-word grams is kept, so texts that share a window share a fingerprint,
and a text has few of them. Documents with a benchmark's fingerprint are then
compared window by window, which gives the exact words that they share. All of
it is built-in column functions and equality joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from postflow.config import ensure_checkpoint_dir

WINDOW, GRAM = 10, 5
#: Up to so many keys of candidate texts are sent to every task.
SMALL_KEYS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and other characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _lowered_words(text: Column) -> Column:
    return words(F.translate(text, _UPPER, _LOWER))


def _from_each(ws: Column, size: int, of: Column | int, body) -> Column:
    """``body`` of the place of every run of ``size`` among ``of`` words."""
    empty = F.array().cast("array<bigint>")
    return F.when(of < size, empty).otherwise(F.transform(F.sequence(F.lit(0), of - size), lambda i: body(ws, i)))


def _gram(size: int):
    return lambda hs, i: F.xxhash64(*[F.get(hs, i + k) for k in range(size)])


def _fingerprints(ws: Column, short: list[int]) -> Column:
    """The winnowed hashes of a text's words, and the hashes of all its runs of
    the ``short`` lengths. Lower-casing is wider here than in the comparison
    that follows: it may only add candidates."""

    def of_hashes(hs: Column) -> Column:
        def winnow(grams: Column) -> Column:
            width = WINDOW - GRAM + 1
            least = lambda gs, i: F.least(*[F.get(gs, i + k) for k in range(width)])
            return _from_each(grams, width, F.size(grams), least)

        grams = F.array(_from_each(hs, GRAM, F.size(hs), _gram(GRAM)))
        found = [F.transform(grams, winnow)[0], *[_from_each(hs, m, F.size(hs), _gram(m)) for m in short]]
        return F.array_distinct(F.concat(*found))

    hashes = F.transform(ws, lambda w: F.xxhash64(F.lower(w)))
    return F.transform(F.array(hashes), of_hashes)[0]


def _windows(ws: Column, sizes: list[int]) -> Column:
    """Every run of each size as (start, size, run)."""

    def of(size: int) -> Column:
        cut = F.transform(F.sequence(F.lit(0), F.size(ws) - size), lambda i: F.struct(
            i.alias("start"), F.lit(size).alias("size"), F.array_join(F.slice(ws, i + 1, F.lit(size)), " ").alias("run")))
        return F.when(F.size(ws) < size, F.array().cast("array<struct<start:int,size:int,run:string>>")).otherwise(cut)

    return F.concat(*map(of, sizes))


def contaminated_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a run of ``WINDOW``
    words that a benchmark item also has), ``n_items`` and ``items`` (the items
    with such runs, sorted as strings). An item of fewer words is one run;
    null and empty items match nothing, null texts have no words. Rows with
    the same id and text get the same result."""
    ensure_checkpoint_dir(documents.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _lowered_words(F.col("text")).alias("ws")) \
        .where(F.size("ws") > 0)
    short = sorted(r[0] for r in items.where(F.size("ws") < WINDOW).select(F.size("ws")).distinct().collect())
    own = lambda m: F.when((F.size("ws") == m) if m < WINDOW else (F.size("ws") >= m), F.col("ws")) \
        .otherwise(F.array().cast("array<string>"))
    runs = F.concat(*[_windows(own(m), [m]) for m in [*short, WINDOW]])
    item_runs = items.select("item_id", F.explode(runs).alias("r")).select("item_id", "r.size", "r.run").distinct() \
        .checkpoint()
    marks = items.select(F.explode(F.concat(
        _fingerprints(own(WINDOW), []), *[_fingerprints(own(m), [m]) for m in short])).alias("mark")).distinct()

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select("doc_id", "text_key", words(F.col("text")).alias("ws"))
    candidates = split.select("text_key", F.explode(_fingerprints(F.col("ws"), short)).alias("mark")) \
        .join(marks, "mark", "left_semi").select("text_key").distinct().checkpoint()
    if candidates.count() <= SMALL_KEYS:  # spares a shuffle of all texts
        candidates = F.broadcast(candidates)
    close = texts.join(candidates, "text_key", "left_semi").select("doc_id", "text_key", _lowered_words(F.col("text")).alias("ws"))
    found = close.select("doc_id", "text_key", F.explode(_windows(F.col("ws"), [*short, WINDOW])).alias("r")) \
        .select("doc_id", "text_key", "r.*").join(item_runs, ["size", "run"]) \
        .select("doc_id", "text_key", "start", (F.col("start") + F.col("size")).alias("end"), "item_id").checkpoint()

    before = W.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = found.select("doc_id", "text_key", "start", "end").distinct().withColumn("new", covered) \
        .groupBy("doc_id", "text_key").agg(F.sum("new").alias("n_hit"))
    named = found.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    per_text = hits.alias("h").join(named.alias("n"), _same("h", "n")).select("h.*", "n.items")
    return split.select("doc_id", "text_key", F.size("ws").cast("bigint").alias("n_words")).alias("d") \
        .join(per_text.alias("p"), _same("d", "p"), "left").select(
            "d.doc_id", "d.n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _same(a: str, b: str) -> Column:
    return (F.col(f"{a}.text_key") == F.col(f"{b}.text_key")) & F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
