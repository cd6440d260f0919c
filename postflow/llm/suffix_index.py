"""Removing repeated byte strings with a family of suffix arrays.

Every window of ``MATCH`` bytes has an anchor: the start of its least
``GRAM``-byte gram. Equal windows have equal anchors, so only suffixes that
begin at anchors are indexed, about one in forty. Consecutive windows with one
anchor are one entry. A new batch gets its array of such suffixes, ordered by
key, which is scanned together with the levels that the index has. Entries
that are equal over their whole length are copies. The same pass makes the batch
a level of its own, and merges two levels of equal rank into one of the next.
Where only the anchor is equal, the bytes are compared window by window, once
for all batches when the last one is in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from postflow.config import ensure_checkpoint_dir, run_dir
from postflow.llm import text_arrays as ta

MATCH, GRAM = 100, 20
#: Entries compared byte by byte in one task.
ENTRIES_PER_TASK = 20_000
#: How many times as many texts the index knows after each further batch.
GROWTH = 4

_ENTRY = "suffix bigint, run bigint, doc_id bigint, first int, last int"
_BYTES = ta.mixed(np.arange(256, dtype=np.uint64))


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * ta._powers(ta._BASE, len(data)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings between ``starts`` and ``ends``."""
    return ta.mixed((sums[ends] - sums[starts]) * ta._powers(ta._BASE_INVERSE, len(sums))[starts])


def anchored_runs(data: np.ndarray, bounds: np.ndarray):
    """Runs of windows with one anchor: anchor key, hash of all their bytes,
    and the first and last window's start. No window crosses ``bounds``."""
    none = np.zeros(0, np.int64)
    if len(data) < MATCH:
        return none, none, none, none
    sums = _prefix_sums(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = _hashes(sums, places, places + GRAM)
    # The least gram, the left one of equals, over twice as many each time.
    least, at, width = grams, places, 1
    wanted = MATCH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        right = least[step:] < least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        width += step
    windows = np.arange(len(at))
    inside = windows + MATCH <= bounds[np.searchsorted(bounds, windows, "right")]
    windows, at = windows[inside], at[inside]
    if not len(windows):
        return none, none, none, none
    begins = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)]))
    first, last, anchor = windows[begins], windows[np.append(begins[1:], len(windows)) - 1], at[begins]
    whole = ta.mixed(_hashes(sums, first, last + MATCH) + (anchor - first).astype(np.uint64))
    return grams[anchor].view(np.int64), whole.view(np.int64), first, last


def suffix_array(documents: DataFrame) -> DataFrame:
    """The anchored suffixes of the documents' texts."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("doc_id").to_numpy()
            for start, run in ta.runs(b.column("text").to_pylist()):
                texts = [t.encode() for t in run]
                bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
                suffix, whole, first, last = anchored_runs(np.frombuffer(b"".join(texts), np.uint8), bounds)
                text = np.searchsorted(bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(suffix, pa.int64()), pa.array(whole, pa.int64()), pa.array(ids[start + text], pa.int64()),
                     pa.array(first - bounds[text], pa.int32()), pa.array(last - bounds[text], pa.int32())],
                    ["suffix", "run", "doc_id", "first", "last"])

    return documents.mapInArrow(entries, _ENTRY)


def _repeated_windows(f: pd.DataFrame) -> pd.DataFrame:
    """Bytes of windows that also start earlier, from entries with equal anchors."""
    f = f.sort_values(["doc_id", "first"])
    pieces = f["piece"].tolist()
    sums = _prefix_sums(np.frombuffer(b"".join(pieces), np.uint8))
    sizes = np.array([len(p) for p in pieces])
    windows = sizes - MATCH + 1
    entry = np.repeat(np.arange(len(f)), windows)
    offset = np.arange(len(entry)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(np.cumsum(sizes) - sizes, windows) + offset
    _, earliest = np.unique(_hashes(sums, starts, starts + MATCH), return_index=True)
    again = np.ones(len(entry), bool)
    again[earliest] = False
    begin = np.flatnonzero(again & ~np.concatenate([[False], again[:-1] & (entry[1:] == entry[:-1])]))
    end = np.flatnonzero(again & ~np.concatenate([again[1:] & (entry[1:] == entry[:-1]), [False]]))
    first = f["first"].to_numpy()
    return pd.DataFrame({"doc_id": f["doc_id"].to_numpy()[entry[begin]], "start": first[entry[begin]] + offset[begin],
                         "end": first[entry[end]] + offset[end] + MATCH})


class SuffixIndex:
    """The levels of an index of texts seen so far, under a folder of their own."""

    def __init__(self, spark):
        ensure_checkpoint_dir(spark)
        self.spark, self.folder, self.saved = spark, run_dir(spark, "suffixes"), 0
        self.levels: list[tuple[int, DataFrame]] = []
        self.texts: DataFrame | None = None

    def _save(self, rows: DataFrame) -> DataFrame:
        self.saved += 1
        path = f"{self.folder}/{self.saved}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def add(self, documents: DataFrame, more: bool = True) -> DataFrame:
        """``doc_id``, ``start`` and ``end`` of byte strings that also start
        earlier, here or in a document of an earlier batch.

        Ids are distinct and above those of earlier batches. While ``more``
        batches are to come, these are the copies in ``documents``. The last
        batch is not kept as a level; with it come the strings of all batches
        that only a comparison of bytes finds.
        """
        texts = documents.select("doc_id", "text")
        self.texts = texts if self.texts is None else self.texts.unionByName(texts)
        merged = 0  # Levels that the batch is merged with: those of rank 0, 1, ... at the end
        while more and merged < len(self.levels) and self.levels[-1 - merged][0] == merged:
            merged += 1
        both = suffix_array(texts).withColumn("age", F.lit(0))
        for age, (_, level) in enumerate(reversed(self.levels), 1):
            both = both.unionByName(level.withColumn("age", F.lit(age)))
        one_suffix = W.partitionBy("suffix")
        scanned = both.repartition("suffix") \
            .withColumn("copy", F.row_number().over(W.partitionBy("suffix", "run").orderBy("doc_id", "first")) > 1)
        if more:
            found = self._save(scanned.where(F.col("copy") | (F.col("age") <= merged)).drop("age"))
        else:
            partly = F.min("run").over(one_suffix) != F.max("run").over(one_suffix)
            found = self._save(scanned.withColumn("partly", partly).where("copy OR partly").drop("run", "age"))
        copies = found.where("copy").select("doc_id", F.col("first").alias("start"), (F.col("last") + MATCH).alias("end"))
        if not more:
            return copies.unionByName(self._compared(found.where("NOT copy")))
        # Whatever equals a copy equals the first one too, so copies aren't kept.
        self.levels[len(self.levels) - merged:] = [(merged, found.where("NOT copy").drop("copy"))]
        return copies

    def _compared(self, entries: DataFrame) -> DataFrame:
        """Repeated windows among entries that share an anchor."""
        n = entries.count()
        wanted = entries.groupBy("doc_id").agg(F.collect_list(F.struct("suffix", "first", "last")).alias("entries"))
        held = self.texts.join(wanted, "doc_id")
        data = F.encode("text", "UTF-8")
        pieces = held.select("doc_id", data.alias("data"), F.explode("entries").alias("e")).select(
            "doc_id", "e.suffix", "e.first", F.expr(f"substring(data, e.first + 1, e.last - e.first + {MATCH})").alias("piece"))
        tasks = max(1, math.ceil(n / ENTRIES_PER_TASK))
        return pieces.groupBy(F.pmod(F.xxhash64("suffix"), F.lit(tasks)).alias("task")) \
            .applyInPandas(_repeated_windows, "doc_id bigint, start int, end int")


def _with_own_ids(texts: DataFrame) -> DataFrame:
    """``texts`` with ``row``: a number of its own for each, in the order of
    ``doc_id``. That is the id itself unless some are repeated."""
    if texts.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts.withColumn("row", F.col("doc_id"))
    path = run_dir(texts.sparkSession, "numbered-texts")
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("row", F.monotonically_increasing_id()) \
        .write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def remove_repeats(documents: DataFrame, batches: int = 1) -> DataFrame:
    """Every document without the bytes of ``MATCH``-byte strings that also
    start earlier: in a document of smaller id, or earlier in the same one.

    Strings are judged on the texts as they were given. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed runs) and
    ``kept``, the remaining bytes. Null texts are empty. Of rows with the same
    id, one counts as the earlier; rows without an id are compared with
    nothing. More ``batches`` build the index in steps, by ranges of ids, with
    the same result. With each, ``GROWTH`` times as many texts are known as
    before, so that little is read and written again.
    """
    spark = documents.sparkSession
    texts = _with_own_ids(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    known = texts.where("doc_id IS NOT NULL").select(F.col("row").alias("doc_id"), "text")
    edges = known.agg(F.percentile_approx("doc_id", [GROWTH ** -i for i in range(batches - 1, 0, -1)], 10_000)).first()[0] if batches > 1 else []
    edges, index, spans = [None, *(edges or []), None], SuffixIndex(spark), None
    for low, high in zip(edges, edges[1:]):
        part = known if low is None else known.where(F.col("doc_id") > low)
        found = index.add(part if high is None else part.where(F.col("doc_id") <= high), more=high is not None)
        spans = found if spans is None else spans.unionByName(found)
    spans = index._save(spans.groupBy(F.col("doc_id").alias("row")).agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, found in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
                data, kept, free, runs, removed = text.encode(), [], 0, 0, 0
                for s in sorted(found or [], key=lambda s: s["start"]):
                    if s["start"] > free or not runs:
                        kept.append(data[free:s["start"]])
                        runs, free = runs + 1, s["start"]
                    removed += max(0, s["end"] - free)
                    free = max(free, s["end"])
                rows.append((len(data), removed, runs, b"".join([*kept, data[free:]])))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "row", "left").select("doc_id", "text", "spans") \
        .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

