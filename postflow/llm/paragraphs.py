"""Repeated paragraphs across documents.

1. Texts are cut at line ends, and long lines where their own words say so (at
   the least hash of every stretch of words), so a passage pasted into another
   text is cut in the same places there. Short pieces join a neighbour.
2. Equal paragraphs form a class. Different ones that share a MinHash band are
   compared by exact Jaccard similarity, and components of what is similar
   have one first paragraph, which stays.
3. Each repeat is extended over the words around it that are the same around
   the first one, and what touches becomes one passage.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from postflow.config import ensure_checkpoint_dir, run_dir
from postflow.llm import text_arrays as ta
from postflow.llm.near_duplicates import meetings
from postflow.operators.graph import components

#: Words of a line between possible cuts, and the words whose hash decides.
STRETCH, CUT_WORDS = 20, 4
#: Shorter pieces join the one before them, or the next at the start of a text.
LEAST_WORDS = 8
SHINGLE, PERCENT = 5, 80
#: MinHash values in a band, and the part of similar pairs that share a band.
ROWS, RECALL = 2, 0.99
#: Extensions are looked for in steps of so many words, and so many steps.
STEP, STEPS = 3, 10
#: Bits of the filter that tells which paragraphs are worth a second look.
FILTER_BITS, ROWS_PER_FILTER = 1 << 26, 1 << 21

BANDS = math.ceil(math.log(1 - RECALL) / math.log(1 - (PERCENT / 100) ** ROWS))
_DRAWS = ta.mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def cuts(found: ta.Words, codes: np.ndarray) -> np.ndarray:
    """Places of the words that begin a paragraph."""
    n = len(found.hashes)
    if not n:
        return np.zeros(0, np.int64)
    begins_text = np.diff(found.text, prepend=-1) > 0
    lines = np.concatenate([[0], np.cumsum(codes == 10)])
    begins_line = begins_text | (np.diff(lines[found.starts], prepend=-1) > 0)
    chosen = begins_line.copy()
    if n >= CUT_WORDS + STRETCH:
        grams = np.zeros(n - CUT_WORDS + 1, np.uint64)
        for k in range(CUT_WORDS):
            grams = ta.mixed(grams + found.hashes[k:k + len(grams)])
        stretches = np.lib.stride_tricks.sliding_window_view(grams, STRETCH)
        line = np.cumsum(begins_line)
        whole = np.flatnonzero(line[:len(stretches)] == line[STRETCH + CUT_WORDS - 2:][:len(stretches)])
        chosen[whole + stretches[whole].argmin(axis=1)] = True
    at = np.flatnonzero(chosen)
    short = np.diff(at, append=n) < LEAST_WORDS
    after = np.append(begins_text[at[1:]], True)
    first = begins_text[at]
    # A short piece loses its own cut; at the start of a text, the next piece does.
    gone = (short & ~first) | np.append(False, (short & first & ~after)[:-1])
    return at[~gone]


def _range_hashes(found: ta.Words):
    """A function for the hash of the words between two places."""
    powers = ta._powers(ta._BASE, len(found.hashes))
    sums = np.zeros(len(found.hashes) + 1, np.uint64)
    np.cumsum(found.hashes * powers, out=sums[1:])
    inverse = ta._powers(ta._BASE_INVERSE, len(sums))
    return lambda a, b: ta.mixed((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))


def _edges(found: ta.Words, starts: np.ndarray, ends: np.ndarray, hashes) -> np.ndarray:
    """For ``STEPS`` growing stretches after and before each paragraph: a hash
    of the words (0 beyond the text) and their length in characters."""
    text_first = np.searchsorted(found.text, found.text[starts])
    text_last = np.searchsorted(found.text, found.text[starts], "right")
    columns = []
    for k in range(1, STEPS + 1):
        far = np.minimum(ends + k * STEP, text_last)
        columns.append((np.where(far == ends + k * STEP, hashes(ends, far) | np.uint64(1), 0), found.ends[far - 1] - found.ends[ends - 1]))
    for k in range(1, STEPS + 1):
        far = np.maximum(starts - k * STEP, text_first)
        columns.append((np.where(far == starts - k * STEP, hashes(far, starts) | np.uint64(1), 0), found.starts[starts] - found.starts[far]))
    return np.stack([np.stack([h & np.uint64(0xFFFFFFFF), c.astype(np.uint64)]) for h, c in columns]).astype(np.uint32).transpose(2, 1, 0)


def _paragraphs(documents: DataFrame, output: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Every paragraph's ``whole`` (the hash of its words) with, by ``output``,
    its "places", its "bands", or its places and "edges". With ``wanted``, only
    paragraphs that this filter lets through."""
    schema = {"places": "whole bigint, doc_id bigint, start int, end int", "bands": "whole bigint, band bigint",
              "edges": "whole bigint, doc_id bigint, start int, end int, edges binary"}[output]
    names = [column.split()[0] for column in schema.split(", ")]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("doc_id").to_numpy()
            for first, run in ta.runs(b.column("text").to_pylist()):
                chars = ta.characters(run)
                found = ta.words(ta.Characters(ta.lower_ascii(chars.codes), chars.bounds))
                starts = cuts(found, chars.codes)
                if not len(starts):
                    continue
                ends, hashes = np.append(starts[1:], len(found.hashes)), _range_hashes(found)
                whole = hashes(starts, ends)
                if output == "bands":
                    of = np.repeat(np.arange(len(starts)), ends - starts)
                    shingles, paragraph = ta.shingles(found._replace(text=of), SHINGLE, len(starts))
                    begin = np.searchsorted(paragraph, np.arange(len(starts)))
                    least = [np.minimum.reduceat(shingles * draw, begin) for draw in _DRAWS]
                    bands = [np.full(len(starts), i, np.uint64) for i in range(BANDS)]
                    for i in range(BANDS * ROWS):
                        bands[i // ROWS] = ta.mixed(bands[i // ROWS] + least[i])
                    yield pa.RecordBatch.from_arrays([pa.array(np.tile(whole, BANDS).view(np.int64)),
                                                      pa.array(np.concatenate(bands).view(np.int64))], names)
                    continue
                if wanted is not None:
                    bit = whole % np.uint64(FILTER_BITS)
                    held = (wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    starts, ends, whole = starts[held], ends[held], whole[held]
                text = found.text[starts]
                columns = [pa.array(whole.view(np.int64)), pa.array(ids[first + text], pa.int64()),
                           pa.array(found.starts[starts] - chars.bounds[text], pa.int32()),
                           pa.array(found.ends[ends - 1] - chars.bounds[text], pa.int32())]
                if output == "edges":
                    columns.append(pa.array([e.tobytes() for e in _edges(found, starts, ends, hashes)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.mapInArrow(split, schema)


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written out, which takes less room than a checkpoint."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shingles(text: str) -> set[tuple[str, ...]]:
    ws = re.findall(r"[^\t-\r ]+", "".join(c.lower() if c.isascii() else c for c in text))
    return {tuple(ws[i:i + SHINGLE]) for i in range(max(1, len(ws) - SHINGLE + 1))}


def linked(sets: list[set]) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect the sets as all such pairs do."""
    group, links = list(range(len(sets))), []
    for y in range(1, len(sets)):
        for x in range(y):
            if group[x] != group[y] and 100 * min(len(sets[x]), len(sets[y])) >= PERCENT * max(len(sets[x]), len(sets[y])):
                common = len(sets[x] & sets[y])
                if 100 * common >= PERCENT * (len(sets[x]) + len(sets[y]) - common):
                    old, new = group[y], group[x]
                    group = [new if g == old else g for g in group]
                    links.append((x, y))
    return links


def _similar(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between classes of paragraphs that share a band and
    are similar enough."""
    rows = _paragraphs(documents, "bands").repartition("band")
    bands = rows.groupBy("band").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low < high").select("band")
    shared = _saved(rows.join(bands, "band").distinct(), "paragraph-bands")
    wanted = classes.join(shared.select("whole"), "whole", "left_semi") \
        .groupBy("first.doc_id").agg(F.collect_list(F.struct("whole", "first")).alias("ps"))
    texts = documents.join(wanted, "doc_id").select("text", F.explode("ps").alias("p")) \
        .select("p.whole", F.expr("substring(text, p.first.start + 1, p.first.end - p.first.start)").alias("words")).dropDuplicates(["whole"])

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        sets = {whole: _shingles(words) for whole, words in dict(zip(f["whole"], f["words"])).items()}
        groups, found = defaultdict(list), set()
        for band, i, j, whole in zip(f["band"], f["i"], f["j"], f["whole"]):
            groups[band, i, j].append(whole)
        for ids in groups.values():
            found.update((ids[x], ids[y]) for x, y in linked([sets[i] for i in ids]))
        return pd.DataFrame(list(found), columns=["a", "b"], dtype=np.int64)

    return meetings(shared.join(texts, "whole"), "band", "whole").groupBy("task").applyInPandas(compare, "a bigint, b bigint").distinct()


def _filter(classes: DataFrame, n: int) -> np.ndarray:
    """One bit for each ``whole`` of the ``n`` ``classes``; others may share it."""
    def bits(rows: Iterator) -> Iterator[np.ndarray]:
        out = np.zeros(FILTER_BITS // 8, np.uint8)
        places = np.fromiter((r[0] % FILTER_BITS for r in rows), np.int64)
        np.bitwise_or.at(out, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))
        yield out

    # Few bit fields at a time, in every task and on the driver.
    rows = classes.select("whole").coalesce(math.ceil(n / ROWS_PER_FILTER))
    return rows.rdd.mapPartitions(bits).treeReduce(np.bitwise_or, depth=5)


def _extended(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places with the words around them that are the same around the first one."""
    for f in frames:
        own, other = (np.frombuffer(b"".join(f[c]), np.uint32).reshape(-1, 2, 2, STEPS) for c in ("edges", "first_edges"))
        same = np.minimum.accumulate((own[:, 0] == other[:, 0]) & (own[:, 0] > 0), axis=2).sum(axis=2)
        more = np.where(same > 0, np.take_along_axis(own[:, 1], np.maximum(same - 1, 0)[:, :, None], 2)[:, :, 0], 0)
        more[~f["removed"].to_numpy()] = 0
        yield f.assign(start=f["start"] - more[:, 1], end=f["end"] + more[:, 0]).astype({"start": np.int32, "end": np.int32}) \
            [["doc_id", "start", "end", "first_doc_id", "first_start", "removed"]]


def repeated_paragraphs(documents: DataFrame) -> DataFrame:
    """Passages that more than one document holds, or nearly so.

    One row each: ``doc_id``, ``start`` and ``end`` (code points), the place of
    the first paragraph like it (``first_doc_id``, ``first_start``), and
    ``removed``, false where the passage is that first one. What rows with
    ``removed`` cover can go; a passage without may overlap them, if it is the
    first of some and repeats others. A text that has a repeated paragraph
    several times has a row for each. Rows with one id are one document. Null
    and empty texts, and rows without an id, have none.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    classes = _saved(_paragraphs(texts, "places").groupBy("whole").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.max("doc_id").alias("last")), "paragraph-classes")
    links = _similar(classes, texts).checkpoint()
    node = lambda side: classes.select(F.col("whole").alias(side), F.struct("first.doc_id", "first.start", "whole").alias(f"{side}_node"))
    joined = components(links.join(node("a"), "a").join(node("b"), "b").select(F.col("a_node").alias("src"), F.col("b_node").alias("dst"))) \
        .select("v.whole", F.col("label.whole").alias("head"))
    several = classes.join(joined, "whole", "left").where("head IS NOT NULL OR first.doc_id < last") \
        .select("whole", F.coalesce("head", "whole").alias("head"), "first.doc_id", "last").checkpoint()
    across = several.groupBy("head").agg(F.min("doc_id").alias("doc_id"), F.max("last").alias("last")).where("doc_id < last")
    repeated = several.join(across, "head", "left_semi").select("whole", "head").checkpoint()
    n = repeated.count()
    if not n:
        return texts.sparkSession.createDataFrame([], "doc_id bigint, start int, end int, first_doc_id bigint, first_start int, removed boolean")
    places = _saved(_paragraphs(texts, "edges", _filter(repeated, n)).join(repeated, "whole"), "paragraph-places")
    heads = places.where("whole = head").groupBy("head").agg(F.min(F.struct("doc_id", "start", "edges")).alias("first"))
    spans = places.join(heads, "head").select(
        "doc_id", "start", "end", "edges", F.col("first.edges").alias("first_edges"), F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start")) \
        .withColumn("removed", F.expr("doc_id != first_doc_id OR start != first_start")) \
        .mapInPandas(_extended, "doc_id bigint, start int, end int, first_doc_id bigint, first_start int, removed boolean")
    # Spans of one text that touch, with white space between them at most, are one passage.
    before = W.partitionBy("doc_id", "removed").orderBy("start", "end")
    apart = F.col("start") > F.coalesce(F.max("end").over(before.rowsBetween(W.unboundedPreceding, -1)), F.lit(-2)) + 1
    return spans.withColumn("passage", F.sum(apart.cast("int")).over(before)) \
        .groupBy("doc_id", "removed", "passage").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("first_doc_id", "first_start")).alias("first")) \
        .select("doc_id", "start", "end", "first.first_doc_id", "first.first_start", "removed")
