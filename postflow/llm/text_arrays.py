"""Texts as numpy arrays, for tasks that look at every character or word.

A run of texts is laid end to end in one array of code points, so that each
step is one pass over the run and not a Python loop over words. Runs are of
bounded length, unless a single text is longer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

RUN_CHARS = 1 << 19
SPACES = (9, 10, 11, 12, 13, 32)

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE, _BASE_INVERSE = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 1 << 64)


class Characters(NamedTuple):
    """Code points of several texts; text i is ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in order: a 64-bit hash, the span in characters, and the text's place."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def runs(texts: Sequence[str], chars: int = RUN_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``chars`` characters together, with the place of the first."""
    first = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > chars:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield first, texts[first:]


def characters(texts: Sequence[str]) -> Characters:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return Characters(codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits, one to one."""
    x = x + _A
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 ** 64."""
    if len(kept.get(base, ())) < n:
        out = np.full(max(n, 2 * RUN_CHARS), base, np.uint64)
        out[0] = 1
        kept[base] = np.multiply.accumulate(out)
    return kept[base][:n]


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    return np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)


def words(chars: Characters) -> Words:
    """The words between ASCII white space. Equal words have equal hashes in
    every run and every process."""
    codes, bounds = chars
    inside = np.ones(len(codes) + 1, bool)
    inside[:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    inside[-1] = False
    begins, ends = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = np.unique(bounds[1:-1])
    edges = edges[(edges > 0) & (edges < len(codes))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    values = (codes.astype(np.uint64) + _A) * _B
    values ^= values >> np.uint64(29)
    values *= _powers(_BASE, len(codes))
    values *= inside[:-1]
    sums = np.add.reduceat(values, starts) * _powers(_BASE_INVERSE, len(codes))[starts]
    return Words(mixed(sums), starts, stops, np.searchsorted(bounds, starts, "right") - 1)


def shingles(found: Words, size: int, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size`` consecutive words of a text, and the text's
    place. A text of fewer words, but not none, gives all its words as one."""
    hashes, text = found.hashes, found.text
    count = np.bincount(text, minlength=n_texts)
    n = max(0, len(hashes) - size + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = joined * _C + hashes[k:k + n]
    whole = text[:n] == text[size - 1:size - 1 + n] if n else np.zeros(0, bool)
    out, of = mixed(joined[whole]), text[:n][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        first = np.searchsorted(text, short)
        extra = []
        for at, k in zip(first, count[short]):
            value = 0
            for h in hashes[at:at + k].tolist():
                value = (value * int(_C) + h) % (1 << 64)
            extra.append((value + int(k)) % (1 << 64))
        out = np.concatenate([out, mixed(np.array(extra, np.uint64))])
        of = np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        out, of = out[order], of[order]
    return out, of
