"""Drawing documents like those of a target table.

Words are hashed into buckets. A bucket's gain tells how much more common it is
in the target than among the documents, and a document's weight is the mean
gain of its words. A fixed draw of Gumbel noise per document turns the highest
sums of weight and noise into a sample without replacement, in which a
document's chance follows its weight.

The threshold of the sample is searched for as a number: each job counts the
scores up to several marks between the bounds known so far, so no job sorts the
table. Only the rows drawn are range-partitioned and numbered.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from postflow.config import run_dir
from postflow.llm.decontamination import words

BUCKETS = 10_000
#: Gains and noise are whole numbers of this many parts of 1.
UNITS = 1000
#: Marks that one counting job looks at.
MARKS = 15
ROWS_PER_RANGE = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ORDER = ("falling", "id", "row")


def hashed_words(text: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of every word, repeats included."""
    return F.transform(words(F.translate(text, _UPPER, _LOWER)), lambda w: (F.crc32(w) % buckets).cast("int"))


def _counts(hashed: DataFrame, buckets: int) -> list[int]:
    """How many words each bucket has: ``buckets`` numbers, whatever the table's size."""
    found = hashed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    counts = [0] * buckets
    for r in found:
        counts[r["bucket"]] = r["count"]
    return counts


def gains(source: Sequence[int], target: Sequence[int]) -> list[int]:
    """Per bucket, the logarithm of its share in ``target`` over that in
    ``source``, with one word added to each bucket of both, floored."""
    all_source, all_target, n = sum(source), sum(target), len(source)
    return [math.floor(UNITS * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
            for s, t in zip(source, target)]


def _noise(key: Column, seed: str) -> Column:
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-UNITS * F.log(-F.log((draw.cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0))))


def _least_reaching(rows: DataFrame, column: str, wanted: int) -> tuple[int, int, int]:
    """The least value that ``wanted`` rows have or lie below, and the exact
    numbers of rows below it and up to it."""
    low, high, upto = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    below = 0
    while low < high:
        marks = sorted({low + (high - low) * i // (MARKS + 1) for i in range(1, MARKS + 1)})
        for mark, n in zip(marks, rows.agg(*[F.count_if(F.col(column) <= F.lit(m)) for m in marks]).first()):
            if n >= wanted:
                high, upto = mark, n
                break
            low, below = mark + 1, n
    return low, below, upto


def drawn_rows(rows: DataFrame, wanted: int) -> Column:
    """Which of the stored ``rows`` are the first ``wanted`` by the columns of
    ``_ORDER``. Ties of one column are split by the next."""
    if wanted <= 0:
        return F.lit(False)
    steps = []
    for column in _ORDER:
        value, below, upto = _least_reaching(rows, column, wanted)
        steps.append((column, value))
        if upto == wanted:
            break
        rows, wanted = rows.where(F.col(column) == F.lit(value)), wanted - below
    column, value = steps.pop()
    drawn = F.col(column) <= F.lit(value)
    for column, value in reversed(steps):
        drawn = (F.col(column) < F.lit(value)) | ((F.col(column) == F.lit(value)) & drawn)
    return drawn


def _ranked(drawn: DataFrame, n: int, path: str) -> DataFrame:
    """Add ``rank``. Rows are stored in ranges of the order, with their place
    in the range, and each range starts where the ones before it end."""
    ranges = max(1, math.ceil(n / ROWS_PER_RANGE))
    drawn.repartitionByRange(ranges, *_ORDER).sortWithinPartitions(*_ORDER) \
        .withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    stored = drawn.sparkSession.read.parquet(path).withColumn("range", F.shiftright("place", 33))
    before = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = stored.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return stored.join(F.broadcast(starts), "range") \
        .withColumn("rank", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)


def resample(documents: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: str = "2024",
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more.

    Returns ``doc_id``, ``n_features`` (words), ``weight``, ``score`` and
    ``rank`` (1, 2, ... by falling score, then by ``doc_id``; null if not
    drawn) of every row. Null and empty texts have no words and the weight 0.
    Rows that share an id count one by one and may tie; a null id comes after
    the others. ``doc_id`` must be a whole number. Other columns are ignored.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "resample")
    hashed, scored, ranked = (os.path.join(folder, name) for name in ("words", "scores", "ranks"))
    documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), hashed_words(F.col("text"), buckets).alias("buckets"),
                     F.monotonically_increasing_id().alias("row")).write.parquet(hashed)
    source = spark.read.parquet(hashed)
    gain = gains(_counts(source, buckets), _counts(target.select(hashed_words(F.col("text"), buckets).alias("buckets")), buckets))
    # One literal array, which every task holds once.
    table = F.split(F.lit(",".join(map(str, gain))), ",").cast("array<bigint>")
    total = F.aggregate("buckets", F.lit(0).cast("bigint"), lambda sum_, b: sum_ + F.get(table, b))
    n = F.size("buckets").cast("bigint")
    source.select("doc_id", "row", n.alias("n_features"), F.when(n > 0, F.floor(total / n)).otherwise(0).alias("weight")) \
        .withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)) \
        .withColumn("falling", -F.col("score")) \
        .withColumn("id", F.coalesce("doc_id", F.lit((1 << 63) - 1))).write.parquet(scored)
    rows = spark.read.parquet(scored)
    long_enough = F.col("n_features") >= least_words
    eligible = rows.where(long_enough)
    wanted = eligible.count() * percent // 100
    drawn = long_enough & drawn_rows(eligible, wanted)
    out = ["doc_id", "n_features", "weight", "score"]
    return rows.where(~drawn).select(*out, F.lit(None).cast("bigint").alias("rank")) \
        .unionByName(_ranked(rows.where(drawn), wanted, ranked).select(*out, "rank"))
