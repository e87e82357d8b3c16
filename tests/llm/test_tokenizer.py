"""Test that long texts without spaces are encoded in small chunks without changing token IDs."""

import os
import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from hourlake.llm import tokenizer
from tests.llm.test_token_store import encode_texts

ALPHABETS = {
    "chinese": "的一是不了人我在有他。，",
    "hexadecimal": "0123456789abcdef",
    "mixed": [
        *"aé²Ⅷ7٣_'{\u0301\u3000\t😀\U00031350\U0002ebf0",
        "'s",
        "'ll",
        "<|endoftext|>",
    ],
}


@pytest.fixture
def encoder():
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_FILE)
    return tokenizer._Encoder(tokenizer_path.read_text(encoding="utf-8"))


@pytest.mark.parametrize("run_characters", [1, 4096])
@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_chunking_long_runs_preserves_token_ids(
    encoder, monkeypatch, alphabet, run_characters
):
    monkeypatch.setattr(tokenizer, "_RUN_CHARACTERS", run_characters)
    encoder._library = tokenizer_spy = Mock(wraps=encoder._library)
    text = "".join(random.Random(0).choices(ALPHABETS[alphabet], k=100_000))
    token_ids, lengths = encoder.encode(pa.array(["", text]))
    assert [token_ids.tolist()] == encode_texts([text])
    assert lengths.tolist() == [0, len(token_ids)]
    batch_texts = [
        "".join(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
    ]
    assert max(len(batch_text.encode()) for batch_text in batch_texts) < 70_000


def test_single_long_word_is_not_split(encoder):
    text = "ab" * 40_000
    assert [encoder.encode(pa.array([text]))[0].tolist()] == encode_texts([text])


@pytest.mark.parametrize("slots", [7, 2**20])
def test_cache_slot_collisions_do_not_change_token_ids(encoder, monkeypatch, slots):
    monkeypatch.setattr(tokenizer, "_SLOTS", slots)
    texts = [char * count for char in "a\x00😀的" for count in range(30)]
    texts += [f"{'a' * count}{suffix}" for count in range(20, 26) for suffix in "xy"]
    for batch in (texts, texts[::-1], texts[:5], [""], []):
        token_ids, lengths = encoder.encode(pa.array(batch, pa.string()))
        expected = encode_texts(batch)
        assert (token_ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )
