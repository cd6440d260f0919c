"""Languages of texts, word by word.

A word's script narrows the languages it can be in. Each of them scores the
word by its n-grams of letters, and a Viterbi search finds the labels of all words
whose scores are highest together when every change of language costs
``SWITCH``. A text's language is the one that most of its letters are in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postflow.llm import text_arrays as ta

#: Lengths of n-grams, and the buckets they are hashed into.
SIZES, BUCKETS = (1, 2, 3), 1 << 16
#: Texts of one language that the training reads, about.
TRAINING_ROWS = 20_000
#: Logarithm of how much less likely the next word is in another language.
SWITCH = 12.0
#: A language uses a script that so large a part of its letters is in.
SCRIPT_SHARE = 0.01
#: Characters whose words are labelled together.
SEARCH_CHARS = 1 << 22

#: Where the ranges of the main scripts begin, in order.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0700: "other", 0x0750: "Arabic", 0x0780: "other", 0x08A0: "Arabic", 0x0900: "Devanagari", 0x0980: "Bengali",
    0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Oriya", 0x0B80: "Tamil", 0x0C00: "Telugu", 0x0C80: "Kannada",
    0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao", 0x0F00: "Tibetan", 0x1000: "Myanmar",
    0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "other", 0x1780: "Khmer", 0x1800: "other",
    0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x2C60: "Latin", 0x2C80: "other", 0x3040: "Kana",
    0x3100: "other", 0x3130: "Hangul", 0x3190: "other", 0x3400: "Han", 0xA000: "other", 0xA720: "Latin",
    0xA800: "other", 0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "Latin", 0xFB13: "other",
    0xFB1D: "Hebrew", 0xFB50: "Arabic", 0xFE00: "other", 0xFE70: "Arabic", 0xFF00: "Latin", 0xFF66: "Kana",
    0xFFA0: "Hangul", 0xFFE0: "other", 0x20000: "Han", 0x323B0: "other"}


@dataclass(frozen=True)
class Model:
    """The languages, log-probabilities of n-gram buckets (a column per
    language), and which languages use a script (a row per script)."""

    languages: list[str]
    ngrams: np.ndarray
    scripts: np.ndarray


SCRIPTS = sorted(set(SCRIPT_STARTS.values()))


def _spelled(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' lower-case characters with a blank around each text and for
    all that is no letter, the script of each (-1 for blanks), and where each
    text starts."""
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le"), np.uint32)
    used = np.flatnonzero(np.bincount(codes))
    lower, scripts = np.full(used[-1] + 1, 32, np.uint32), np.full(used[-1] + 1, -1, np.int8)
    ranges = np.searchsorted(list(SCRIPT_STARTS), used, "right") - 1
    for code, script in zip(used.tolist(), np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])[ranges]):
        character = chr(code)
        if character.isalpha():
            small = character.lower()
            lower[code], scripts[code] = ord(small) if len(small) == 1 else code, script
    return lower[codes], scripts[codes], np.cumsum([1, *[len(t) + 1 for t in texts]])


def _ngrams(codes: np.ndarray, letter: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each size: the bucket of every n-gram of a word and the blanks
    around it, and where it starts."""
    joined = np.zeros(len(codes), np.uint64)
    for size in range(1, max(SIZES) + 1):
        n = len(codes) - size + 1
        if n <= 0:
            return
        joined = joined[:n] * ta._C + codes[size - 1:]
        if size in SIZES:
            inside = letter[:n] | letter[size - 1:] if size < 3 else np.ones(n, bool)
            for k in range(1, size - 1):
                inside &= letter[k:k + n]
            starts = np.flatnonzero(inside)
            yield (ta.mixed(joined[starts] + np.uint64(size)) % np.uint64(BUCKETS)).astype(np.int64), starts


def _training_counts(sample: DataFrame) -> DataFrame:
    """Per language, the letters of each script and how often each bucket
    occurs, numbered in this order as ``place``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            languages = np.array(b.column("lang").to_pylist(), object)
            texts = b.column("text").to_pylist()
            for language in set(languages):
                total = np.zeros(len(SCRIPTS) + BUCKETS, np.int64)
                for _, run in ta.runs([texts[i] for i in np.flatnonzero(languages == language)]):
                    codes, scripts, _ = _spelled(run)
                    total[:len(SCRIPTS)] += np.bincount(scripts[scripts >= 0], minlength=len(SCRIPTS))
                    for buckets, _ in _ngrams(codes, scripts >= 0):
                        total[len(SCRIPTS):] += np.bincount(buckets, minlength=BUCKETS)
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "place", "n"])

    return sample.mapInArrow(count, "lang string, place bigint, n bigint").groupBy("lang", "place").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``text`` and ``lang`` of about ``rows`` texts of each
    language at most, taken by a hash of ``doc_id``. Rows without a language or
    text are left out. The model's size is ``BUCKETS`` times the languages."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20))
    limits = [F.when(F.col("lang") == k, int(rows / n * (1 << 20))) for k, n in sizes.items() if n > rows]
    counts = _training_counts(usable.where(draw < F.coalesce(*limits, F.lit(1 << 20))).select("lang", "text")).toArrow()
    column = np.searchsorted(languages, counts.column("lang").to_pylist()) if counts.num_rows else np.zeros(0, int)
    table = np.zeros((len(SCRIPTS) + BUCKETS, len(languages)))
    table[counts.column("place").to_numpy(), column] = counts.column("n").to_numpy()
    scripts, ngrams = table[:len(SCRIPTS)], table[len(SCRIPTS):] + 0.5
    return Model(languages, np.log(ngrams / ngrams.sum(axis=0)).astype(np.float32),
                 scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def _word_scores(texts: list[str], model: Model) -> tuple[np.ndarray, ...]:
    """Per word: its score in each language, its text, and its first and last
    place there."""
    codes, scripts, text_starts = _spelled(texts)
    letter = scripts >= 0
    begins = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    if not len(begins):
        none = np.zeros(0, np.int64)
        return np.zeros((0, len(model.languages)), np.float32), none, none, none
    at = np.zeros((len(codes), len(model.languages)), np.float32)
    for buckets, starts in _ngrams(codes, letter):
        at[starts] += model.ngrams[buckets]
    # An n-gram belongs to the word that it starts in or just before.
    scores = np.add.reduceat(at, np.stack([begins - 1, ends], 1).ravel())[::2]
    fitting = model.scripts[scripts[begins]]
    fitting |= ~fitting.any(axis=1, keepdims=True)
    scores[~fitting] -= 1e5
    text = np.searchsorted(text_starts, begins, "right") - 1
    return scores, text, begins - text_starts[text], ends - text_starts[text]


def best_path(scores: np.ndarray, text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The column of each row (a word) whose scores have the highest sum in its
    text, when each change of column between neighbours costs ``switch``. All
    texts take their next word at once."""
    path = np.zeros(len(scores), np.int64)
    if not len(scores):
        return path
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    length = np.diff(np.append(first, len(scores)))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    stay = np.ones(scores.shape, bool)
    leader = np.zeros(len(scores), np.int64)
    state = scores[first].astype(float)
    for t in range(1, length[0]):
        n = active[t]
        before, at = state[:n], first[:n] + t
        best = before.argmax(axis=1)
        changed = before[np.arange(n), best] - switch
        stay[at] = kept = before >= changed[:, None]
        leader[at] = best
        state[:n] = np.where(kept, before, changed[:, None]) + scores[at]
    now = state.argmax(axis=1)
    for t in range(length[0] - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        path[at] = now[:n]
        if t:
            now[:n] = np.where(stay[at, now[:n]], now[:n], leader[at])
    return path


def identify(documents: DataFrame, model: Model, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``lang``, ``score`` and ``spans`` of
    every row.

    ``spans`` has the runs of words in one language: ``start`` and ``end`` in
    characters, and ``lang``. ``lang`` is the language of most letters in them, the first
    by name of equals, and ``score`` its share of the letters (0 to 1). Texts
    that are null or have no letter get ``und``, the score 0 and no spans, and
    so do all texts if the model has no language.
    """
    source = documents.select("doc_id", *keep, F.col("text").alias("_text"))
    languages = np.array([*model.languages, "und"], object)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t or "" for t in b.column("_text").to_pylist()] if model.languages else [""] * b.num_rows
            found, share, spans = [], [], []
            for _, group in ta.runs(texts, SEARCH_CHARS):
                parts = [(p[0], p[1] + first, *p[2:]) for first, run in ta.runs(group)
                         for p in [_word_scores(run, model)]]
                scores, text, start, end = map(np.concatenate, zip(*parts))
                path = best_path(scores, text)
                letters = np.zeros((len(group), len(languages)))
                np.add.at(letters, (text, path), end - start)
                total = letters.sum(axis=1)
                best = np.where(total > 0, letters.argmax(axis=1), len(languages) - 1)
                found += languages[best].tolist()
                share.append(np.where(best < len(languages) - 1, letters.max(axis=1) / np.maximum(total, 1), 0.0))
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (path[1:] != path[:-1])])[:len(text)])
                last = np.append(new[1:], len(text))[:len(new)] - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(start[new], pa.int32()), pa.array(end[last], pa.int32()), pa.array(languages[path[new]], pa.string())],
                    fields=list(span))
                spans.append(pa.ListArray.from_arrays(np.searchsorted(text[new], np.arange(len(group) + 1)).astype(np.int32), runs))
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(found, pa.string()), pa.array(np.concatenate([[], *share])),
                 pa.concat_arrays([pa.array([], pa.list_(span)), *spans])], [*b.schema.names[:-1], "lang", "score", "spans"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(labels, f"{kept}, lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
