"""Ids in tables and files against the tokenizer libraries themselves."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelcraft.llm.range_coder import decode_blocks, encode_blocks, frequencies
from reelcraft.llm.token_files import (WordTokenizer, pack_segment, segments, unpack_segment,
                                       word_tokenizer)


@pytest.mark.parametrize("blocks, steps", [(1, 1), (3, 700), (40, 90)])
def test_range_coder_round_trip(blocks, steps):
    rng = np.random.default_rng(blocks)
    ids = np.minimum(rng.zipf(1.3, (blocks, steps)), 40_000) - 1
    ids[:, steps // 2:] = ids[:, :steps - steps // 2]  # repeats, for the higher orders
    shares = frequencies(np.bincount(ids.ravel(), minlength=49_408))
    assert (decode_blocks(encode_blocks(ids, shares), steps, shares) == ids).all()


def word_config() -> dict:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return json.load(file)


def test_forms_of_a_word_are_tokenized_once():
    config = json.dumps(word_config())
    tokenizer = WordTokenizer(config)
    tokenizer.encode(pa.array(["Über, über. ÜBER\nüber?!"]))
    assert set(tokenizer.table) == {"über", ",", ".", "?!", ""}
    assert word_tokenizer(config) is word_tokenizer(config)


@pytest.mark.parametrize("lower_case", [True, False])
def test_odd_words_have_the_ids_of_the_library(lower_case):
    config = word_config()
    if not lower_case:
        config["normalizer"]["normalizers"].pop()
    # Made up for the test: letters that change with their neighbours or in lower case, and special tokens.
    texts = ["", " ", "\n\n", "Then, THEN' don't. It'S 'tis x's' a1, 1a. A_b", "H\u0331. E\u0301, \u0130. \u212a! \u0958.",
             "<|endoftext|>. <|ENDOFTEXT|> a<|endoftext|>b", "ÀÉß×÷ÿ, ªº. µ; Σας ΑΣ. \ufb01n \u1e9e.", "a\tb\u00a0C,\x0bd \u3000 日本。 🙂!"]
    texts += ["".join((chr(c), mark)) for c in range(1, 0x250) for mark in (".", "'s", " ")]
    library = Tokenizer.from_str(json.dumps(config))
    got = WordTokenizer(json.dumps(config)).encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [
        library.encode(text, add_special_tokens=False).ids for text in texts]


def test_damaged_block_is_noticed():
    data = bytearray(pack_segment([1], [np.arange(5000, dtype="<u2").tobytes()], 49_408))
    data[-2000] ^= 255
    count, _, _, shares, (coded, sums), steps = next(segments(bytes(data) + b"\n"))
    with pytest.raises(ValueError, match="damaged"):
        unpack_segment(count, shares, coded, sums, steps)
