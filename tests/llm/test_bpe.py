import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from postflow.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [None, "", "  \n ", "Hello, World's END", "<|endoftext|>x<|startoftext|> y", "ΟΔΟΣ Σ. İstanbul é ́a",
         "a\tb c d\x1ce\x85f", "日本語の文章です。" * 3, "no-white-space" * 900, ("long text, it's " * 700) + "end",
         "\n" + "x" * 4000 + " " + "y" * 4000, "1234 5678\r\n\r\n'll 've"]


@pytest.mark.parametrize("leaf_chars", [7, 1000, bpe.LEAF_CHARS])
def test_equals_the_library_on_whole_texts(documents, path, leaf_chars):
    whole = Tokenizer.from_file(path)
    whole.no_truncation()
    whole.no_padding()
    texts = [t for t in TEXTS if leaf_chars > 7 or len(t or "") < 300]
    rows = bpe.encode(documents(texts), path, leaf_chars).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert list(r.ids) == ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(whole.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_repeated_ids_stay_apart_and_white_space_tokens_are_refused(documents, path):
    rows = bpe.encode(documents([(1, "one two three"), (1, "four five six"), (None, "x")]), path, 5).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3, 3]
    with pytest.raises(ValueError, match="white space"):
        bpe.Codec(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "etaoinshr", "ab", "st'!-re", "日本語の文章é1", "e\u0301a ", "<|endoftext|>"])
def test_joined_leaves_without_white_space_equal_the_whole(path, monkeypatch, letters):
    monkeypatch.setattr(bpe, "WINDOW_CHARS", 4)
    to, r = bpe.Codec(path), random.Random(5)
    for size in (1, 3, 10, 64):
        for _ in range(60):
            text = "".join(r.choice([r.choice(letters), letters]) for _ in range(r.randint(1, 120)))
            leaves = [bpe.encode_leaf(text[i:i + size], to) for i in range(0, len(text), size)]
            assert bpe.join_tree(leaves, to) == to.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_million_characters_without_white_space(documents, path):
    r = random.Random(2)
    text = "".join(r.choices("etaoinshrdlu", k=1_000_000))
    ids = bpe.Codec(path).tokenizer.encode(text, add_special_tokens=False).ids
    assert list(bpe.encode(documents([text]), path).first().ids) == ids


def test_a_join_encodes_only_its_surroundings(path, monkeypatch):
    to, r = bpe.Codec(path), random.Random(3)
    halves = [bpe.encode_leaf("".join(r.choices("etaoinshrdlu", k=50_000)), to) for _ in range(2)]
    seen, encode_leaf = [], bpe.encode_leaf
    monkeypatch.setattr(bpe, "encode_leaf", lambda text, to: seen.append(len(text)) or encode_leaf(text, to))
    bpe.join(*halves, to)
    assert sum(seen) < 2_000


def test_new_pieces_are_encoded_together_and_old_ones_forgotten(path, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 300)
    r, given, ids = random.Random(4), [], bpe.Codec._ids
    to = bpe.Codec(path)
    monkeypatch.setattr(bpe.Codec, "_ids", lambda self, texts: given.extend(texts) or ids(self, texts))
    for letters in ("etaoinshr'.", "etaoin\x01"):
        for _ in range(5):
            given.clear()
            texts = [" ".join("".join(r.choices(letters, k=r.randint(0, 7))) for _ in range(40)) for _ in range(10)]
            assert list(to.encode(texts)) == [e.ids for e in to.tokenizer.encode_batch(texts, add_special_tokens=False)]
            assert len(to.known) <= 300 + 400
            assert len(given) < 20 or "\x01" in letters


@pytest.mark.parametrize("letters", ["etaoin SHR", "éèçß ñÉÀ", "abc .,!", "ΟΣ ς.σ", "日本 語章。", "İı ŉǅ", "\u1100\u1161 \u11a8", "e\u0301 a.", "x' s.|<>", "1a ²."])
def test_words_by_the_model_equal_the_whole_tokenizer(path, monkeypatch, letters):
    to, r, whole = bpe.Codec(path), random.Random(6), []
    texts = ["".join(r.choices(letters, k=60)) for _ in range(100)] + ["", "<|endoftext|>.", "endoftext|>"]
    expected = [e.ids for e in to.tokenizer.encode_batch(texts, add_special_tokens=False)]
    ids = bpe.Codec._ids
    monkeypatch.setattr(bpe.Codec, "_ids", lambda self, texts: whole.extend(texts) or ids(self, texts))
    assert list(to.encode(texts)) == expected
    if letters in ("etaoin SHR", "éèçß ñÉÀ"):
        assert len(whole) == 1  # the empty text and the special tokens


@pytest.mark.parametrize("letters", ["abc  ", "etaoin shr\n", "st'!-re \n\t", "日本語 章é1", "ΟΣ ς'"])
def test_leaves_are_cut_anywhere(path, letters):
    to, r = bpe.Codec(path), random.Random(9)
    for size in (1, 3, 10, 64):
        for _ in range(40):
            text = "".join(r.choices(letters, k=r.randint(1, 150)))
            leaves = [bpe.encode_cut(text[i:i + size], to) for i in range(0, len(text), size)]
            assert bpe.join_cuts(leaves, to) == to.tokenizer.encode(text, add_special_tokens=False).ids
