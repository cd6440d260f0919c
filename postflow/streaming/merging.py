"""A streamed table whose small files are merged while the stream writes.

Every micro-batch has a folder of its own. ``merge`` rewrites runs of
neighbouring batches as larger parts and then publishes a list of the parts
that make up the table. A list covers all batches up to some number; readers
take the newest list and the batches after it, so they see each batch once at
any moment. Nothing is rewritten in place or deleted: superseded folders can be
expired once no reader uses them.

Batches lie in groups of folders and lists are numbered without gaps, so
neither readers nor the stream ever look through all folders.
"""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.sources.sinks import folder_names, folder_size, folders_with, path_exists
from postflow.streaming.jobs import start_query

#: Batches in one group.
GROUP = 100
#: Bytes that a merged file should have.
FILE_BYTES = 1 << 27
#: Micro-batches between two merges by the stream itself.
MERGE_EVERY = 20


def _last_number(spark: SparkSession, folder: str) -> int:
    """The greatest number of the sub-folders 0, 1, 2, ... of ``folder``, found
    by doubling and halving; -1 if there are none."""
    there = lambda n: path_exists(spark, os.path.join(folder, str(n)))
    low, high = -1, 0
    while there(high):
        low, high = high, 2 * high + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if there(middle) else (low, middle)
    return low


class MergingTable:
    """A Parquet table that takes micro-batches and merges their files.

    Each streaming query has batches and lists of its own. One merge should
    run at a time; of two, one is wasted.
    """

    def __init__(self, path: str):
        self.path = path

    def _group(self, query: str, number: int) -> str:
        return os.path.join(self.path, query, "batches", str(number // GROUP))

    def write(self, df: DataFrame, batch_id: int, query: str) -> None:
        """Add a micro-batch, unless it is there already."""
        folder = os.path.join(self._group(query, batch_id), str(batch_id))
        if not folders_with(df.sparkSession, os.path.join(folder, "*", "_SUCCESS")):
            df.write.parquet(os.path.join(folder, f"attempt-{uuid.uuid4().hex[:12]}"))

    def _listed(self, spark: SparkSession, query: str) -> tuple[int, int, list[tuple[str, int]]]:
        """The next list's number, and of the newest list the first batch that
        it leaves out and the parts with their sizes."""
        lists = os.path.join(self.path, query, "lists")
        last = _last_number(spark, lists)
        for number in range(last, -1, -1):
            done = folders_with(spark, os.path.join(lists, str(number), "*", "_SUCCESS"))
            if done:
                rows = spark.read.schema("place int, folder string, bytes bigint, next_batch bigint").json(done[0]).orderBy("place").collect()
                return last + 1, rows[0]["next_batch"], [(r["folder"], r["bytes"]) for r in rows]
        return last + 1, 0, []

    def _after(self, spark: SparkSession, query: str, first: int) -> dict[int, str]:
        """The folders of all finished batches from ``first`` on."""
        found, number = {}, first
        while path_exists(spark, self._group(query, number)):
            for folder in folders_with(spark, os.path.join(self._group(query, number), "*", "*", "_SUCCESS")):
                found[int(os.path.basename(os.path.dirname(folder)))] = folder
            number += GROUP
        return {n: found[n] for n in sorted(found) if n >= first}

    def parts(self, spark: SparkSession) -> list[str]:
        """The folders that make up the table now."""
        found = []
        for query in folder_names(spark, self.path):
            _, first, parts = self._listed(spark, query)
            found += [folder for folder, _ in parts] + list(self._after(spark, query, first).values())
        return found

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every row of all finished batches, once each."""
        parts = self.parts(spark)
        return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

    def merge(self, spark: SparkSession) -> bool:
        """Merge the new batches, and the parts before them that are not much
        larger, so a row is rewritten only as often as the table doubles.
        False if there was nothing new."""
        any_new = False
        for query in folder_names(spark, self.path):
            number, first, parts = self._listed(spark, query)
            new = [f for i, (n, f) in enumerate(self._after(spark, query, first).items()) if n == first + i]
            if not new:
                continue
            any_new = True
            parts += [(f, folder_size(spark, f)) for f in new]
            start = len(parts) - len(new)
            size = sum(b for _, b in parts[start:])
            while start and parts[start - 1][1] < max(size, FILE_BYTES):
                start -= 1
                size += parts[start][1]
            if len(parts) - start > 1:
                merged = os.path.join(self.path, query, "merged", uuid.uuid4().hex)
                spark.read.parquet(*[f for f, _ in parts[start:]]).coalesce(math.ceil(size / FILE_BYTES)).write.parquet(merged)
                parts[start:] = [(merged, folder_size(spark, merged))]
            rows = [(i, f, b, first + len(new)) for i, (f, b) in enumerate(parts)]
            spark.createDataFrame(rows, "place int, folder string, bytes bigint, next_batch bigint").coalesce(1) \
                .write.json(os.path.join(self.path, query, "lists", str(number), uuid.uuid4().hex))
        return any_new


def merging_stream(rows: DataFrame, table: MergingTable, checkpoint: str, available_now: bool = False,
                   merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Append the stream ``rows`` to ``table`` and merge its files every so
    many micro-batches. Another process may call ``table.merge`` instead."""
    def run(batch: DataFrame, batch_id: int, query: str) -> None:
        table.write(batch, batch_id, query)
        if (batch_id + 1) % merge_every == 0:
            table.merge(batch.sparkSession)

    return start_query(rows, run, checkpoint, "merging_stream", available_now)
