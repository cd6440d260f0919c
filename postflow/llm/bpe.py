"""BPE encoding and decoding of texts of any length.

White space never lies inside a token of the word BPE files, so a text is
encoded piece by piece between white space. Pieces seen before are not encoded
again. A new one of letters, with or without punctuation behind, goes straight to
the library's model; others go through the whole tokenizer, many at a time.

Long texts are cut into leaves of a set size, wherever that falls, and every
leaf is encoded in a task of its own. What a leaf has between its first and last
white space is final. The pieces that a cut runs through, which can be longer
than a leaf, are joined from their parts as a tree: a window around the join is
encoded again and grows until its tokens agree with the left side's where it
begins and with the right side's where it ends. A sequence in which all
neighbouring tokens stand as in a valid encoding is the encoding of its text, so
the rest of both sides stays.
"""

from __future__ import annotations

import hashlib
import os
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Code points in a leaf; longer texts are encoded by several tasks.
LEAF_CHARS = 32_768
#: Code points that the first window takes from each side of a join.
WINDOW_CHARS = 128
#: Consecutive tokens that must be the same for two encodings to agree.
AGREEING = 3
#: Pieces of text whose ids a task remembers before it forgets all but those in use.
REMEMBERED = 150_000
#: New pieces that are encoded as one text, and the character that stands between them.
TOGETHER, MARK = 50, "\x01"
DOCUMENTS_AT_ONCE = 512


class Letters(dict):
    """How a tokenizer hands each letter to its model, for ``str.translate``. A
    character that it doesn't keep in one word with other letters becomes ``MARK``."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        words = split_words(self.tokenizer, f"a{chr(code)}a")
        whole = len(words) == 1 and len(words[0]) > 2 and words[0][0] == words[0][-1] == "a"
        self[code] = words[0][1:-1] if whole else MARK
        return self[code]


def split_words(tokenizer, text: str) -> list[str]:
    """The words that the model gets for ``text``."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    return [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer is not None else [text]


class Tokens(NamedTuple):
    """The ids of several texts in one array, and where each text's ids begin and end."""

    ids: np.ndarray
    bounds: np.ndarray


class Codec:
    """Encodes and decodes as the tokenizer file at ``path`` does, without
    special tokens, truncation or padding. The file's tokens must not span
    white space; a file that keeps white space is refused."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids(["a a"])[0] != self._ids(["a"])[0] * 2 or self._ids([" \n "])[0]:
            raise ValueError(f"{path}: its tokens hold white space")
        mark = self._ids([MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        #: The ids of each piece as 32-bit integers.
        self.known: dict[str, bytes] = {}
        tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.tokens = pa.array([f" {tokens.get(i, '')}" for i in range(max(tokens) + 1)])
        self.decimals = pa.array([f" {i}" for i in range(len(self.tokens))])
        self.model, self.letters, self.ends = self.tokenizer.model, Letters(self.tokenizer), {}
        # An added token that looks like a word is found by the whole tokenizer only.
        added = [t.content.rstrip(string.punctuation) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = not any(not t or t.isalpha() for t in added)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _end(self, end: str) -> list[int] | None:
        """The ids of the punctuation in ``end``, which starts with a letter, if
        it makes a word of its own there."""
        if end not in self.ends:
            words = split_words(self.tokenizer, end)
            apart = words == split_words(self.tokenizer, end[0]) + [end[1:]]
            self.ends[end] = [t.id for t in self.model.tokenize(end[1:])] if apart else None
        return self.ends[end]

    def _word(self, piece: str) -> list[int] | None:
        """The ids of letters with punctuation behind, None for other pieces."""
        word, end = piece, []
        if not piece.isalpha():
            word = piece.rstrip(string.punctuation)
            if not word.isalpha() or (end := self._end(piece[len(word) - 1:])) is None:
                return None
        if not word.isascii() and not unicodedata.is_normalized("NFC", word):
            return None
        spelled = word.translate(self.letters)
        return None if MARK in spelled else [t.id for t in self.model.tokenize(spelled)] + end

    def _remember(self, pieces: list[str]) -> None:
        others = []
        for piece in pieces:
            ids = self._word(piece) if self.by_word else None
            if ids is None:
                others.append(piece)
            else:
                self.known[piece] = array("i", ids).tobytes()
        groups = [others[i:i + TOGETHER] for i in range(0, len(others), TOGETHER)]
        for group, ids in zip(groups, self._ids([f" {MARK} ".join(g) for g in groups])):
            if ids.count(self.mark) != len(group) - 1:  # a piece holds the mark itself
                self.known.update((p, array("i", i).tobytes()) for p, i in zip(group, self._ids(group)))
                continue
            start = 0
            for piece in group[:-1]:
                end = ids.index(self.mark, start)
                self.known[piece] = array("i", ids[start:end]).tobytes()
                start = end + 1
            self.known[group[-1]] = array("i", ids[start:]).tobytes()

    def encode_column(self, texts: pa.Array) -> Tokens:
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        places = pieces.flatten().dictionary_encode()
        used = places.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known = {p: self.known[p] for p in used if p in self.known}
        self._remember([p for p in used if p not in self.known])
        ids = [self.known[p] for p in used]
        bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
        found = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.int32)).take(places.indices)
        return Tokens(found.flatten().to_numpy(), found.offsets.to_numpy()[pieces.offsets.to_numpy()])

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        found = self.encode_column(pa.array(texts, pa.string()))
        for start, end in zip(found.bounds, found.bounds[1:]):
            yield found.ids[start:end].tolist()

    def decode(self, found: Tokens) -> Iterator[bytes]:
        """The text of each text's ids in UTF-8, special tokens included."""
        if self.tokenizer.decoder is None:
            return spaced(self.tokens, found)
        return (self.tokenizer.decode(found.ids[start:end].tolist(), skip_special_tokens=False).encode()
                for start, end in zip(found.bounds, found.bounds[1:]))


def spaced(names: pa.Array, found: Tokens) -> Iterator[memoryview]:
    """Per text, the names of its ids with a space between, from ``names`` with one before each."""
    named = names.take(pa.array(found.ids))
    _, ends, data = named.buffers()
    at, data = np.frombuffer(ends, np.int32)[found.bounds], memoryview(data or b"")
    return (data[start + 1:end] for start, end in zip(at, at[1:]))


def codec_of(path: str) -> Callable[[], Codec]:
    """Gives the codec of ``path``, which each task opens at its first call."""
    opened: list[Codec] = []

    def codec() -> Codec:
        if not opened:
            opened.append(Codec(path))
        return opened[0]

    return codec


class Encoded(NamedTuple):
    """A text with its ids and the place in it where each token starts."""

    text: str
    ids: np.ndarray
    starts: np.ndarray


def encode_leaf(text: str, to: Codec) -> Encoded:
    found = to.tokenizer.encode(text, add_special_tokens=False)
    return Encoded(text, np.array(found.ids, np.int32), np.array([s for s, _ in found.offsets], np.int32))


def agreement(a: Encoded, b: Encoded, last: bool) -> tuple[int, int] | None:
    """The first or last places in ``a`` and ``b`` from which on ``AGREEING``
    tokens are the same and start at the same places."""
    _, i, j = np.intersect1d(a.starts, b.starts, return_indices=True)
    inside = (i + AGREEING <= len(a.ids)) & (j + AGREEING <= len(b.ids))
    i, j = i[inside], j[inside]
    same = np.ones(len(i), bool)
    for k in range(AGREEING):
        same &= (a.ids[i + k] == b.ids[j + k]) & (a.starts[i + k] == b.starts[j + k])
    found = np.flatnonzero(same)
    if not len(found):
        return None
    at = found[-1 if last else 0]
    return int(i[at]), int(j[at])


def join(left: Encoded, right: Encoded, to: Codec) -> Encoded:
    """Two neighbours as one, with only a window around the join encoded again."""
    text, middle, reach = left.text + right.text, len(left.text), WINDOW_CHARS
    right = right._replace(starts=right.starts + np.int32(middle))
    while True:
        low, high = max(0, middle - reach), min(len(text), middle + reach)
        window = encode_leaf(text[low:high], to)
        window = window._replace(starts=window.starts + np.int32(low))
        begin = agreement(left, window, last=False) if low else (0, 0)
        end = agreement(window, right, last=True) if high < len(text) else (len(window.ids), len(right.ids))
        if begin and end:
            return Encoded(text, *(np.concatenate([x[:begin[0]], w[begin[1]:end[0]], y[end[1]:]]) for x, w, y in (
                (left.ids, window.ids, right.ids), (left.starts, window.starts, right.starts))))
        reach *= 2


def join_tree(leaves: list[Encoded], to: Codec) -> list[int]:
    """The ids of the whole text whose leaves these are, in order."""
    while len(leaves) > 1:
        leaves = [join(*leaves[i:i + 2], to) if i + 1 < len(leaves) else leaves[i] for i in range(0, len(leaves), 2)]
    return leaves[0].ids.tolist()


def encode_cut(text: str, to: Codec) -> tuple[str, str | None, np.ndarray, np.ndarray]:
    """A leaf as what stands before its first and after its last white space,
    and the ids between. Without white space it is all in the first part, with
    ids and where they start, and the second is None."""
    text = text.replace("\n", " ")
    first, last = text.find(" "), text.rfind(" ")
    if first < 0:
        return text, None, *encode_leaf(text, to)[1:]
    return text[:first], text[last + 1:], np.array(next(to.encode([text[first:last]])), np.int32), np.zeros(0, np.int32)


def join_cuts(leaves: Iterable[tuple[str, str | None, np.ndarray, np.ndarray]], to: Codec) -> list[int]:
    """The ids of the whole text from those of its leaves, in order."""
    ids, parts = [], []
    for before, after, own, starts in leaves:
        if after is None:
            parts.append(Encoded(before, own, starts))
        else:
            ids += join_tree([*parts, encode_leaf(before, to)], to)
            ids += own.tolist()
            parts = [encode_leaf(after, to)]
    return ids + join_tree(parts, to) if parts else ids


def _digests(found: Tokens, to: Codec) -> list[pa.Array]:
    """Per text, the number of its ids and the digests of them and of the decoded text."""
    return [pa.array(np.diff(found.bounds), pa.int64()),
            *(pa.array([hashlib.sha256(t).hexdigest() for t in texts]) for texts in (spaced(to.decimals, found), to.decode(found)))]


def encode(documents: DataFrame, tokenizer: str, leaf_chars: int = LEAF_CHARS, with_ids: bool = True) -> DataFrame:
    """Encode every ``text`` and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids with
    one space between), ``decoded_sha256`` and, if ``with_ids``, ``ids``. A
    null text is encoded as an empty one. Rows with equal ids are kept apart.
    """
    source = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = source.schema["doc_id"].dataType.simpleString()
    digests = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in digests.split(", ")]
    codec = codec_of(tokenizer)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = Codec(tokenizer)  # goes with the task, and what it remembers too
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                found = to.encode_column(part.column(1))
                ids = [pa.ListArray.from_arrays(found.bounds, found.ids)] if with_ids else []
                yield pa.RecordBatch.from_arrays([part.column(0), *_digests(found, to), *ids], ["doc_id", *names])

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to = Codec(tokenizer)
        for f in frames:
            done = pd.DataFrame([encode_cut(t, to) for t in f["text"]], f.index, ["before", "after", "ids", "starts"])
            yield f.drop(columns="text").join(done)

    def joined(f: pd.DataFrame) -> pd.DataFrame:
        to, f = codec(), f.sort_values("leaf")
        ids = join_cuts(zip(f["before"], f["after"], f["ids"], f["starts"]), to)
        digests = (c[0].as_py() for c in _digests(Tokens(np.array(ids, np.int32), np.array([0, len(ids)])), to))
        return pd.DataFrame([(f["doc_id"].iloc[0], *digests, *([ids] if with_ids else []))], columns=["doc_id", *names])

    short = source.where(F.length("text") <= leaf_chars)
    long = source.where(F.length("text") > leaf_chars).withColumn("row", F.monotonically_increasing_id())
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(leaf_chars))
    cut = long.select("doc_id", "row", "text", F.posexplode(starts).alias("leaf", "start")) \
        .select("doc_id", "row", "leaf", F.expr(f"substring(text, start, {leaf_chars})").alias("text"))
    parts = "before string, after string, ids array<int>, starts array<int>"
    encoded = cut.repartition("doc_id", "leaf").mapInPandas(leaves, f"doc_id {key}, row bigint, leaf int, {parts}")
    return short.mapInArrow(whole, f"doc_id {key}, {digests}").unionByName(
        encoded.groupBy("row").applyInPandas(joined, f"doc_id {key}, {digests}"))
