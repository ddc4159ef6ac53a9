"""Tokens against a plain BPE, and exact round trips, on small made-up texts."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

from intakeops.llm import byte_bpe
from intakeops.llm.byte_bpe import byte_characters, decode_tokens, encode_texts, read_tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def plain(ranks_path):
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    rng = random.Random(1)
    atoms = ["a", "er", "re", "n", "-", "--", "=", ".", " ", "  ", "\n", "\t", "'s", "'", "é", "ого", "1", "0", "日本", "😀", "́", "\x00", "\x1c"]
    texts = ["".join(rng.choices(atoms, k=rng.randint(1, 60))) for _ in range(2000)]
    return [*texts, "<|endoftext|>", " ", "\n\n \n", "I'm he'll'd", "a" * 3000, "=" * 999, "﻿x y z"]


def test_every_byte_has_its_own_character():
    assert len(set(byte_characters())) == 256 and byte_characters()[ord("A")] == "A" and byte_characters()[32] == "Ġ"


def test_ids_places_and_round_trip(spark, ranks_path, plain, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_KNOWN", 7)
    texts = [*odd_texts(), None, "", "same", "same"]
    docs = spark.createDataFrame([(k, t, "old", k) for k, t in enumerate(texts)], "doc_id int, text string, ids string, tokens int")
    tokenizer = read_tokenizer(ranks_path)
    rows = encode_texts(docs, tokenizer)
    assert rows.columns == ["doc_id", "text", "tokens", "ids", "starts", "ends"]
    for r in decode_tokens(rows, tokenizer, text="again").collect():
        text = r.text or ""
        assert r.ids == plain.encode_ordinary(text) and r.again == text
        assert all(a < b for a, b in zip(r.starts, r.ends)) and [*r.starts, 0][0] == 0 and [0, *r.ends][-1] == len(text)
        for i, a, b in zip(r.ids, r.starts, r.ends):
            assert plain.decode_single_token_bytes(i) in text[a:b].encode()
    assert encode_texts(docs.limit(0), tokenizer).count() == 0


def test_split_characters_and_unknown_ids(spark, ranks_path, plain):
    ids = plain.encode_ordinary("ab 😀")
    assert len(plain.encode_ordinary("😀")) > 1
    rows = [(ids,), (ids[:-1],), (None,), ([],), ([None, -5, 10**6, *ids],)]
    tokenizer = read_tokenizer(ranks_path)
    got = [r.text for r in decode_tokens(spark.createDataFrame(rows, "ids array<int>").coalesce(1), tokenizer).collect()]
    assert got == ["ab 😀", "ab �", "", "", "ab 😀"]


def test_long_texts(spark, ranks_path, plain):
    rng = random.Random(2)
    text = "".join(rng.choices(["word", " ", "  ", "\n", "'s", "é", "12", "!"], k=400_000))
    docs = spark.createDataFrame([(text,)], "text string")
    assert encode_texts(docs, read_tokenizer(ranks_path), places=False).first().ids == plain.encode_ordinary(text)
