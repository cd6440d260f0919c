"""Toxicity classifier on character n-grams.

Each n-gram has a naive Bayes log-count ratio: how much more often texts of
one label hold it than texts of the other. A text's features are the ratios of
the n-grams it holds, and a logistic regression over them is the classifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, functions as F

from postflow.config import ensure_checkpoint_dir
from postflow.llm import text_arrays as ta

SIZES = (4, 5, 6)
#: Bounds of the training: labelled texts, and n-grams in the model.
TRAINING_ROWS = 20_000
FEATURES = 4_000
#: An n-gram counts from so many texts and so large a log-count ratio.
LEAST_TEXTS, LEAST_RATIO = 8, 1.0

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Model:
    """Hashes of the n-grams, in order, their weights, and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float


def ngrams(chars: ta.Characters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the n-grams of each size, and where they start. White space
    and punctuation count as blanks, which only begin or end an n-gram."""
    codes = chars.codes
    blank = (codes < 48) | ((codes > 57) & (codes < 65)) | ((codes > 90) & (codes < 97)) | ((codes > 122) & (codes < 128))
    values = np.where(blank, np.uint32(32), codes).astype(np.uint64) * _STEP
    edge = np.zeros(len(codes) + 1, np.int32)
    np.cumsum(blank, out=edge[1:])
    last = chars.bounds[1:]
    joined = np.zeros(len(codes), np.uint64)
    for size in range(1, max(SIZES) + 1):
        n = len(codes) - size + 1
        if n <= 0:
            return
        joined = joined[:n] * ta._C + values[size - 1:]
        if size in SIZES:
            starts = np.flatnonzero(edge[size - 1:size - 1 + n] == edge[1:n + 1])
            text_end = last[np.searchsorted(last, starts, "right")]
            starts = starts[starts + size <= text_end]
            yield ta.mixed(joined[starts] + np.uint64(size)), starts


def _held(texts: list[str], wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run: its first text's place, and the distinct pairs of n-gram
    and text; of the sorted ``wanted`` n-grams only their places there."""
    if wanted is not None:
        maybe = np.zeros(1 << 20, bool)
        maybe[wanted >> np.uint64(44)] = True
    for first, run in ta.runs(texts):
        chars = ta.characters(run)
        grams, text = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for hashes, starts in ngrams(chars):
            if wanted is not None:
                near = np.flatnonzero(maybe[hashes >> np.uint64(44)])
                at = np.minimum(np.searchsorted(wanted, hashes[near]), len(wanted) - 1)
                hit = wanted[at] == hashes[near]
                hashes, starts = at[hit].astype(np.uint64), starts[near[hit]]
            grams.append(hashes)
            text.append(np.searchsorted(chars.bounds, starts, "right") - 1)
        g, t = np.concatenate(grams), np.concatenate(text)
        order = np.lexsort((g, t))
        g, t = g[order], t[order]
        new = np.ones(len(g), bool)
        new[1:] = (g[1:] != g[:-1]) | (t[1:] != t[:-1])
        yield first, g[new], t[new]


def _counts(labelled: DataFrame) -> DataFrame:
    """Per n-gram, the toxic and the other texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            toxic = np.array(b.column("toxic").to_pylist(), np.int64)
            for first, grams, text in _held(b.column("text").to_pylist()):
                each, at = np.unique(grams, return_inverse=True)
                n = np.bincount(at, toxic[first + text], len(each)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(each.view(np.int64)), pa.array(n), pa.array(np.bincount(at, minlength=len(each)) - n)],
                    ["ngram", "toxic", "other"])

    return labelled.mapInArrow(count, "ngram bigint, toxic bigint, other bigint") \
        .groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _tokens(labelled: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per text, the places in ``wanted`` of the n-grams that it holds."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: list[list[str]] = [[] for _ in range(b.num_rows)]
            for first, grams, text in _held(b.column("text").to_pylist(), wanted):
                for g, t in zip(grams.tolist(), text.tolist()):
                    found[first + t].append(str(g))
            yield pa.RecordBatch.from_arrays([b.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["label", "held"])

    return labelled.mapInArrow(tokens, "label double, held array<string>")


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on ``text`` and ``toxic`` (0 or 1) of about ``rows`` rows at most,
    taken by a hash of ``doc_id``. Rows without a label are left out. With
    one label only, every text gets that label's share as its score."""
    ensure_checkpoint_dir(labelled.sparkSession)
    usable = labelled.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"), F.col("toxic").cast("double").alias("toxic"))
    share = min(1.0, rows / max(1, usable.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 20))
    sample = usable.where(draw < F.lit(int(share * (1 << 20)))).drop("doc_id").checkpoint()
    n, toxic = sample.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    prior = float(np.log((toxic + 0.5) / (n - toxic + 0.5)))
    nothing = Model(np.zeros(0, np.uint64), np.zeros(0), prior)
    if not 0 < toxic < n:
        return nothing
    ratio = F.log((F.col("toxic") + 1) / (F.lit(toxic) + 2)) - F.log((F.col("other") + 1) / (F.lit(n - toxic) + 2))
    telling = _counts(sample).withColumn("ratio", ratio).where(
        (F.col("toxic") + F.col("other") >= LEAST_TEXTS) & (F.abs("ratio") >= LEAST_RATIO))
    # The most telling first: a large ratio over many texts.
    weight = F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("other"))
    best = telling.orderBy(weight.desc(), "ngram").limit(FEATURES).select("ngram", "ratio").collect()
    if not best:
        return nothing
    grams = np.array([r.ngram for r in best], np.int64).view(np.uint64)
    order = np.argsort(grams)
    grams, ratios = grams[order], np.array([r.ratio for r in best])[order]
    spark = labelled.sparkSession
    held = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(grams))], "held", "binary")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="binary", outputCol="features")
    data = scaled.transform(held.setBinary(True).transform(_tokens(sample, grams))).select("label", "features")
    fitted = LogisticRegression(regParam=1e-4, elasticNetParam=0.5, maxIter=60, standardization=False).fit(data)
    return Model(grams, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def score(documents: DataFrame, model: Model, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``score``: how likely (0 to 1) the
    whole text is toxic. Null and empty texts get the score of no evidence."""
    used = np.flatnonzero(model.weights)
    wanted, weights, intercept = model.ngrams[used], model.weights[used], model.intercept
    source = documents.select("doc_id", *keep, F.lower(F.coalesce("text", F.lit(""))).alias("_text"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total = np.full(b.num_rows, intercept)
            if len(wanted):
                for first, grams, text in _held(b.column("_text").to_pylist(), wanted):
                    np.add.at(total, first + text, weights[grams.astype(np.int64)])
            likely = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(likely)], [*b.schema.names[:-1], "score"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(scores, f"{kept}, score double")
