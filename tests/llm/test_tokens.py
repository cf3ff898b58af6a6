"""Token ids against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.texts import documents, odd_rows, prose
from tidemark.llm import token_tables
from tidemark.llm.byte_pairs import PATTERN, decode_documents, decode_stream, encode_documents, read_ranks, text_encoder
from tidemark.session import fresh_location

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as file:
        return read_ranks(file.read())


def test_transducer_equals_merging(ranks):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = text_encoder(ranks), random.Random(3)
    letters = ["abcdefghijklmnop", "the ing tion er ", "éèñÑ漢字🙂 \n\t", "0123 ", "!?.,-_=*'s ", " \n\r\x1c\x85\xa0 a"]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choices(rng.choice(letters), k=30)) for _ in range(3000)] + ["ab" * 9000, " " * 5000 + "x", "-" * 9001]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == known.encode_ordinary(text)


def test_decoding_across_block_ends(ranks):
    text = "é漢🙂 x" * 50
    ids = np.frombuffer(text_encoder(ranks).encode(text), "<u4").tolist()
    tokens = {rank: token for token, rank in ranks.items()}
    for size in (1, 2, 7):
        assert "".join(decode_stream((ids[i:i + size] for i in range(0, len(ids), size)), tokens)) == text


def test_round_trip_of_odd_rows(spark):
    rows = odd_rows()
    found = decode_documents(encode_documents(documents(spark, rows), RANKS), RANKS).collect()
    assert sorted((r.doc_id or -1, r.text) for r in found) == sorted((i or -1, t or "") for i, t, _ in rows)


@pytest.mark.parametrize("bits", [False, True])
def test_planes(bits):
    for count in (0, 1, 9, 1000):
        ids = np.random.default_rng(count).integers(0, 1 << 32, count, dtype=np.uint64).astype("<u4")
        assert (token_tables.from_planes(token_tables.to_planes(ids, bits), count, bits) == ids).all()


def test_token_table_equals_library(spark):
    rows = [r for r in odd_rows() if r[0] not in (None, 3)] + [(40 + i, prose(i, 9000), "s") for i in range(8)]
    rows += [(60, "a special token's name <|endoftext|> in a text", "s"), (61, "\x00\x7f\xad ÿĀ", "s")]  # made up for the test
    location = fresh_location(spark, "tokens")
    token_tables.write_token_table(documents(spark, rows), location, MODEL)
    found = {r.doc_id: r for r in token_tables.read_token_table(spark, location).collect()}
    tokenizer, start = Tokenizer.from_file(MODEL), 0
    assert len(found) == len(rows)
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)
