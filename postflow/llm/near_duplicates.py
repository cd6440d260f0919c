"""Near-duplicate documents by MinHash with Bayesian verification.

1. Texts with the same words in the same order form one class, and one of
   them stands for it.
2. Each text gets a MinHash signature, cut into bands. Texts that share a band
   are candidates; each is tied to the first text of its band, so a band of n
   texts gives n - 1 ties, not n squared pairs.
3. Ties that the signatures make very unlikely fall away. Where one does, all
   texts of the band are compared by signature and tied among themselves. What
   hangs together is a family, and links between texts lie within families.
4. Inside a family, pairs not yet connected are compared: the signatures batch
   by batch, and a pair is pruned once the posterior chance of a link is
   below ``MISS``; what is left is verified on the full word sets. Large
   families are compared block against block, in tasks of bounded size.
5. Components of the verified links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postflow.config import ensure_checkpoint_dir
from postflow.llm import text_arrays as ta
from postflow.operators.graph import components

#: Two texts that just reach the similarity miss all bands with a chance of 6e-7.
BANDS, ROWS = 20, 3
HASHES, BATCH = 64, 16
#: Accepted chance to prune a pair that is a link.
MISS = 1e-6
#: Ties above this similarity keep a family together.
FAMILY = 0.5
#: Texts compared in one task. A long text counts as one for every
#: ``TEXT_CHARS`` characters.
BLOCK, TEXT_CHARS = 2_000, 10_000
#: Stands for a missing id, so that such rows come last in their group.
NO_ID = (1 << 63) - 1

_DRAWS = ta.mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(n: int, similarity: float, miss: float = MISS) -> int:
    """The fewest equal hashes of ``n`` that leave a chance above ``miss``
    that the similarity is reached (uniform prior)."""
    chance = 0.0
    for m in range(n + 1):
        chance += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        if chance > miss:
            return m
    return n


def _sketches(documents: DataFrame, size: int) -> DataFrame:
    """Per row of ``doc_id``, ``text_key`` and ``text``: hashes of its word
    sequence, the number of distinct shingles, the bands, the signature (the
    low 16 bits of each minimum) and how many texts it counts for."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, run in ta.runs(b.column("text").to_pylist()):
                n, chars = len(run), ta.characters(run)
                found = ta.words(ta.Characters(ta.lower_ascii(chars.codes), chars.bounds))
                shingles, text = ta.shingles(found, size, n)
                there, starts = np.unique(text, return_index=True)
                least = np.zeros((n, HASHES), np.uint64)
                if len(there):
                    for k, draw in enumerate(_DRAWS):
                        least[there, k] = np.minimum.reduceat(shingles * draw, starts)
                counts = np.zeros(n, np.int64)
                for t, part in zip(there, np.split(shingles, starts[1:])):
                    counts[t] = len(np.unique(part))
                # Two independent sums over word and place stand for the sequence.
                place = np.arange(len(found.text), dtype=np.uint64) - np.searchsorted(found.text, found.text).astype(np.uint64)
                keys = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                for i, key in enumerate(keys):
                    np.add.at(key, found.text, ta.mixed(found.hashes + ta.mixed(place + np.uint64(i << 40))))
                bands = np.zeros((n, BANDS), np.uint64)
                for band in range(BANDS):
                    for k in range(ROWS):
                        bands[:, band] = ta.mixed(bands[:, band] + least[:, band * ROWS + k] + np.uint64(band))
                lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel())
                short = np.ascontiguousarray((least >> np.uint64(20)).astype(np.uint16))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(first, n), b.column("text_key").slice(first, n), *(pa.array(k.view(np.int64)) for k in keys), pa.array(counts), lists,
                     pa.array([row.tobytes() for row in short], pa.binary()), pa.array([1 + len(t) // TEXT_CHARS for t in run], pa.int64())],
                    ["doc_id", "text_key", "key_a", "key_b", "n_shingles", "bands", "signature", "weight"])

    return documents.mapInArrow(
        sketch, "doc_id bigint, text_key bigint, key_a bigint, key_b bigint, n_shingles bigint, bands array<bigint>, signature binary, weight bigint")


def tied_pairs(signatures: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Pairs with ``least`` equal hashes that connect the texts as all such pairs do."""
    group, ties = np.arange(len(signatures)), []
    for x in range(len(signatures) - 1):
        others = np.flatnonzero(group[x + 1:] != group[x]) + x + 1
        near = others[(signatures[others] == signatures[x]).sum(axis=1) >= least]
        if len(near):
            joined, at = np.unique(group[near], return_index=True)
            ties += [(x, int(y)) for y in near[at]]
            group[np.isin(group, joined)] = group[x]
    return ties


def fewer_ties(ties: DataFrame) -> DataFrame:
    """Ties that connect the same texts, about one for each. In a large family a
    text is tied to several others, mostly the same ones as its neighbours are.
    It keeps the tie to the smallest, to which the others are tied in its place."""
    below = ties.groupBy(F.greatest("src", "dst").alias("node")).agg(F.collect_set(F.least("src", "dst")).alias("others"))
    return below.select(F.explode(F.array_union(F.array("node"), "others")).alias("src"), F.array_min("others").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct()


def _ties(texts: DataFrame, similarity: float) -> DataFrame:
    """Ties that connect all texts of a band whose signatures don't speak
    against ``FAMILY`` similarity."""
    rows = texts.select("node", F.explode("bands").alias("band"))
    firsts = rows.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = rows.join(firsts, "band").select("band", "node", "first", "n").checkpoint()
    pairs = shared.where(F.col("node") != F.col("first")).select("node", "first").distinct()
    signed = texts.select(F.col("node").alias("first"), F.col("signature").alias("first_signature"))
    least = least_matches(HASHES, min(FAMILY, similarity))

    def likely(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            a, b = (np.frombuffer(b"".join(f[c]), np.uint16).reshape(-1, HASHES) for c in ("signature", "first_signature"))
            yield f[["first", "node"]].assign(tied=(a == b).sum(axis=1) >= least)

    def tie(f: pd.DataFrame) -> pd.DataFrame:
        found = set()
        for _, g in f.sort_values("node").groupby(["band", "i", "j"], sort=False):
            ids = g["node"].tolist()
            signatures = np.frombuffer(b"".join(g["signature"]), np.uint16).reshape(-1, HASHES)
            found.update((ids[x], ids[y]) for x, y in tied_pairs(signatures, least))
        return pd.DataFrame(list(found), columns=["src", "dst"], dtype=np.int64)

    compared = pairs.join(texts.select("node", "signature"), "node").join(signed, "first") \
        .select("first", "node", "signature", "first_signature").mapInPandas(likely, "first bigint, node bigint, tied boolean").checkpoint()
    # A band of two has no other pair.
    split = shared.where("n > 2").join(compared.where("NOT tied"), ["first", "node"], "left_semi").select("band").distinct()
    members = shared.join(split, "band", "left_semi").select("band", "node").checkpoint()
    regrouped = meetings(members, "band", "node").join(texts.select("node", "signature"), "node") \
        .groupBy("task").applyInPandas(tie, "src bigint, dst bigint")
    return fewer_ties(compared.where("tied").select(F.col("first").alias("src"), F.col("node").alias("dst")).unionByName(regrouped))


def linked_pairs(texts: list[str], signatures: np.ndarray, block: np.ndarray, size: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect the texts as all their links do. With two values in
    ``block``, only pairs across them are compared."""
    shingles, text = [], []
    for first, run in ta.runs(texts):
        chars = ta.characters(run)
        found, of = ta.shingles(ta.words(ta.Characters(ta.lower_ascii(chars.codes), chars.bounds)), size, len(run))
        shingles.append(found)
        text.append(of + first)
    known, ids = np.unique(np.concatenate(shingles), return_inverse=True)
    both = np.unique(np.concatenate(text) * len(known) + ids)
    ids, text = both % len(known), both // len(known)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    sizes = np.diff(bounds)
    group, links, across = np.arange(len(texts)), [], len(np.unique(block)) > 1
    needed = {n: least_matches(n, percent / 100) for n in range(BATCH, HASHES + 1, BATCH)}
    held = np.zeros(len(known), bool)
    for x in range(len(texts) - 1):
        open_ = (group[x + 1:] != group[x]) & (100 * np.minimum(sizes[x + 1:], sizes[x]) >= percent * np.maximum(sizes[x + 1:], sizes[x]))
        if across:
            open_ &= block[x + 1:] != block[x]
        others, same = np.flatnonzero(open_) + x + 1, 0
        for n, least in needed.items():
            if not len(others):
                break
            same = same + (signatures[others, n - BATCH:n] == signatures[x, n - BATCH:n]).sum(axis=1)
            others, same = others[same >= least], same[same >= least]
        if not len(others):
            continue
        held[ids[bounds[x]:bounds[x + 1]]] = True
        common = np.array([np.count_nonzero(held[ids[bounds[y]:bounds[y + 1]]]) for y in others])
        held[ids[bounds[x]:bounds[x + 1]]] = False
        for y in others[100 * common >= percent * (sizes[x] + sizes[others] - common)]:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                links.append((x, int(y)))
    return links


def meetings(members: DataFrame, group: str, member: str) -> DataFrame:
    """``members`` with the ``task`` that compares them with the others of
    their ``group``. Small groups share a task. A large one is cut into blocks,
    and block ``i`` meets every block ``j`` in a task of its own. A member
    counts as many times as its ``weight`` says, if there is that column."""
    n = F.sum("weight") if "weight" in members.columns else F.count(F.lit(1))
    sizes = members.groupBy(group).agg(n.alias("n")).checkpoint()
    tasks = math.ceil((sizes.agg(F.sum("n")).first()[0] or 1) / BLOCK)
    # The pair's smaller number goes first.
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    return members.join(sizes.select(group, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), group).withColumn("block", own) \
        .withColumn("meeting", F.explode(meets)) \
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), F.lit(tasks))).otherwise(F.xxhash64(group, "meeting"))) \
        .select("task", "block", F.col("meeting.i").alias("i"), F.col("meeting.j").alias("j"), *members.columns)


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Verified links inside families. ``members`` has ``family``, ``node``,
    ``text``, ``signature`` and ``weight``."""
    def compare(f: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, g in f.sort_values("node").groupby(["family", "i", "j"], sort=False):
            signatures = np.frombuffer(b"".join(g["signature"]), np.uint16).reshape(-1, HASHES)
            ids = g["node"].to_numpy()
            found += [(ids[x], ids[y]) for x, y in linked_pairs(g["text"].tolist(), signatures, g["block"].to_numpy(), size, percent)]
        return pd.DataFrame(found, columns=["src", "dst"], dtype=np.int64)

    return meetings(members, "family", "node").groupBy("task").applyInPandas(compare, "src bigint, dst bigint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (ASCII lower case) share ``percent`` of their union. A text of fewer words
    is one shingle; one without words, or null, is linked with nothing.

    Returns, per row, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to), ``kept`` (whether that is the row's own),
    ``text_key`` (a hash of the text) and ``leads``: true for one text of every
    group, so that the others can go. Rows that share an id but not the text
    are documents of their own; a missing id counts as the largest.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    sketches = _sketches(texts, shingle_words).checkpoint()
    same = ["key_a", "key_b", "n_shingles"]
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy(*same).agg(F.min("doc_id").alias("doc_id")).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    stand_in = full.join(classes, [*same, "doc_id"]).dropDuplicates(["node"]).checkpoint()
    families = components(_ties(stand_in, percent / 100)).select(F.col("v").alias("node"), F.col("label").alias("family"))
    members = families.join(stand_in.select("node", "doc_id", "text_key", "signature", "weight"), "node") \
        .join(texts, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key", "node"]).drop("doc_id", "text_key")
    groups = components(fewer_ties(_links(members, shingle_words, percent))).select(F.col("v").alias("node"), "label")
    firsts = groups.join(stand_in.select("node", "doc_id", "text_key"), "node") \
        .groupBy("label").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    found = stand_in.join(groups.join(firsts, "label"), "node", "left") \
        .select(*same, F.coalesce("first", F.struct("doc_id", "text_key")).alias("first"))
    first = F.coalesce("first", F.struct("doc_id", "text_key"))
    known = lambda doc_id: F.nullif(doc_id, F.lit(NO_ID))
    return sketches.select("doc_id", "text_key", *same).join(found, same, "left").withColumn("first", first).select(
        known(F.col("doc_id")).alias("doc_id"), "n_shingles", known(F.col("first.doc_id")).alias("component_id"),
        (F.col("doc_id") == F.col("first.doc_id")).alias("kept"), "text_key", (first == F.struct("doc_id", "text_key")).alias("leads"))
