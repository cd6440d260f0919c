"""Quality scores learned from preferences (Bradley-Terry).

A pair says that one document is better than another. The chance of that is
the logistic function of the difference of their scores, so a logistic
regression on feature differences learns the score. Documents below a
quantile of the scores are of low quality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window as W, functions as F

from postflow.config import ensure_checkpoint_dir
from postflow.llm import text_arrays as ta

#: Few labelled texts are paired several times, to give about so many pairs.
PAIRS = 40_000

FEATURES = ("repeated_words", "same_word_again", "repeated_triples", "repeated_lines", "capitals", "digits", "symbols",
            "bars", "punctuation", "exclamations", "marked_words", "word_length", "long_words", "few_words")


@dataclass(frozen=True)
class Ranking:
    """Weights of the features and the score that divides good from poor."""

    weights: np.ndarray
    threshold: float


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _repeats(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Per text, how many of its keys are equal to an earlier one."""
    order = np.lexsort((keys, text))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][same], minlength=n)


def features(texts: list[str]) -> np.ndarray:
    """One row per text of the measures ``FEATURES``, each from 0 to 1."""
    n, chars = len(texts), ta.characters(texts)
    codes, bounds = chars
    found = ta.words(ta.Characters(ta.lower_ascii(codes), bounds))
    n_words, sizes = np.bincount(found.text, minlength=n), found.ends - found.starts
    out = np.zeros((n, len(FEATURES)))

    def per_text(mark: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mark)])
        return total[bounds[1:]] - total[bounds[:-1]]

    triples, of = ta.shingles(found, 3, n)
    again = np.zeros(len(found.hashes), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.text[1:] == found.text[:-1])
    lines = [[x for x in t.split("\n") if x.strip()] for t in texts]
    letters = per_text(((codes | 32) >= 97) & ((codes | 32) <= 122) | (codes >= 192))
    ends = codes[found.ends - 1] if len(found.ends) else codes[:0]
    out[:, 0] = _share(_repeats(found.hashes, found.text, n), n_words)
    out[:, 1] = _share(np.bincount(found.text, again, n), n_words)
    out[:, 2] = _share(_repeats(triples, of, n), n_words)
    out[:, 3] = [1 - len(set(x)) / len(x) if x else 0 for x in lines]
    out[:, 4] = _share(per_text((codes >= 65) & (codes <= 90)), letters)
    out[:, 5] = _share(per_text((codes >= 48) & (codes <= 57)), np.diff(bounds))
    out[:, 6] = _share(per_text(np.isin(codes, [35, 36, 37, 38, 42, 60, 62, 64, 94, 126])), n_words)
    out[:, 7] = _share(per_text(codes == 124), n_words)
    out[:, 8] = _share(per_text(np.isin(codes, [44, 46, 58, 59, 63])), n_words)
    out[:, 9] = _share(per_text(codes == 33), n_words)
    out[:, 10] = _share(np.bincount(found.text, np.isin(ends, [33, 35, 36, 37, 38, 42]), n), n_words)
    out[:, 11] = _share(np.bincount(found.text, sizes, n), n_words) / 20
    out[:, 12] = _share(np.bincount(found.text, sizes > 20, n), n_words)
    out[:, 13] = 1 / (1 + n_words / 20)
    return np.minimum(out, 1)


def with_features(documents: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the whole text's ``features``.
    Rows of ``measured`` have theirs already."""
    if "text" not in documents.columns:
        return documents.select("doc_id", *keep, "features")
    source = documents.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [features(run) for _, run in ta.runs(b.column("_text").to_pylist())]
            values = np.concatenate([np.zeros((0, len(FEATURES))), *rows])
            lists = pa.ListArray.from_arrays(np.arange(b.num_rows + 1, dtype=np.int32) * len(FEATURES), values.ravel())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], lists], [*b.schema.names[:-1], "features"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(measure, f"{kept}, features array<double>")


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``features``, stored. ``train`` and ``score`` take these
    rows in place of texts, which are then read once and never joined."""
    ensure_checkpoint_dir(documents.sparkSession)
    return with_features(documents).checkpoint()


def _numbered(rows: DataFrame) -> DataFrame:
    """``features`` of stored rows with ``n``, which counts from 0 over all of
    them. Partitions are counted apart, so no task has to see every row."""
    numbered = rows.select("features", F.monotonically_increasing_id().alias("at"))
    part = F.shiftright("at", 33)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(W.orderBy("part")) - F.col("size")).alias("before"))
    return numbered.withColumn("part", part).join(F.broadcast(before), "part") \
        .select("features", (F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("n"))


def preferences(rated: DataFrame, pairs: int = PAIRS) -> DataFrame:
    """Feature differences of good and poor documents. Every document is paired
    with one drawn from the other kind, and more than once if that gives fewer
    than ``pairs``. ``label`` is 1 where the good one comes first; half do.
    ``rated`` must be stored, so that its rows keep their places."""
    good, poor = (_numbered(rated.where(F.col("quality") == q)) for q in (1, 0))
    n_good, n_poor = good.count(), poor.count()
    if not n_good or not n_poor:
        return rated.sparkSession.createDataFrame([], "label double, difference array<double>")
    times = math.ceil(pairs / (n_good + n_poor))

    def drawn(own: DataFrame, others: DataFrame, n_others: int, sign: int) -> DataFrame:
        turns = own.select("features", "n", F.explode(F.sequence(F.lit(1), F.lit(times))).alias("turn"))
        partner = F.pmod(F.xxhash64("n", "turn", F.lit(sign)), F.lit(n_others))
        first = F.pmod(F.col("n") + F.col("turn"), F.lit(2))
        return turns.select("features", first.alias("first"), partner.alias("n")) \
            .join(others.select("n", F.col("features").alias("other")), "n") \
            .select(F.col("first").cast("double").alias("label"),
                    F.zip_with("features", "other", lambda a, b: (a - b) * (2 * F.col("first") - 1) * sign).alias("difference"))

    return drawn(good, poor, n_poor, 1).unionByName(drawn(poor, good, n_good, -1))


def _score(weights: np.ndarray):
    return F.aggregate(F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0),
                       lambda total, x: total + x)


def train(labelled: DataFrame) -> Ranking:
    """Learn the ranking from ``text`` (or ``features``) and ``quality`` (1
    good, 0 poor) of all rows. The threshold is the quantile of their scores that the poor ones'
    share gives. Without both labels every document ranks the same."""
    ensure_checkpoint_dir(labelled.sparkSession)
    usable = labelled.where(F.col("quality").isin(0, 1))
    rated = with_features(usable, "quality").sortWithinPartitions("doc_id").checkpoint()
    data = preferences(rated).select("label", array_to_vector("difference").alias("features")).checkpoint()
    if data.isEmpty():
        return Ranking(np.zeros(len(FEATURES)), 0.0)
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=100).fit(data)
    weights = fitted.coefficients.toArray()
    scored = rated.select("quality", _score(weights).alias("score"))
    poor = scored.agg(F.avg(1 - F.col("quality"))).first()[0]
    threshold = scored.agg(F.percentile_approx("score", float(poor), 10_000)).first()[0]
    return Ranking(weights, float(threshold))


def score(documents: DataFrame, ranking: Ranking, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``score``: the chance that the
    document beats one at the threshold. A null text counts as empty."""
    above = _score(ranking.weights) - F.lit(ranking.threshold)
    return with_features(documents, *keep).select("doc_id", *keep, (1 / (1 + F.exp(-above))).alias("score"))
