"""Tokenize texts inside Spark tasks using a tokenizer file from the ``tokenizers`` library.

Byte-level BPE never merges across words, and most words in a corpus are duplicates. So texts are
split at guaranteed pre-tokenizer boundaries, the library encodes each distinct segment once, and
Arrow reassembles the ids. The result matches encoding the whole text, at a fraction of the cost.
Long runs without whitespace, as in Chinese or minified code, are also split at word boundaries,
since the library needs hundreds of bytes of memory per input byte. Other tokenizer types receive
whole texts. No truncation, padding or special tokens are applied.
"""

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession

from hourlake.llm.tasks import slice_by_size, splitmix64

DEFAULT_FILE = "byte_bpe_50k.json"
# Target bytes of text per ``encode`` call.
CHUNK_BYTES = 2**21

# Encoded segments are stored in a fixed-size, direct-mapped cache (48 MiB with 16-bit ids). A
# collision evicts the existing entry. Segments too large for a slot are not cached.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 2**20, 24, 12
_BYTES_PER_CALL, _RUN_CHARACTERS = 2**15, 2**12
_LIKELY_WORD_END = re.compile(r"\w\W|\d\D")
_SPACE, _LINE_FEED = b" \n"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Tokenizer:
    """A tokenizer whose definition is read once and broadcast, so executors need no local file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load the tokenizer at ``path``, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        )
        self.largest_id = max(
            tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts for non-null ``texts``."""
        return _get_encoder(self._definition.value).encode(texts)


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._begins_word = _build_word_start_mask(json.loads(definition))
        self._added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        id_type = (
            np.uint16 if max(self._library.get_vocab().values()) < 2**16 else np.uint32
        )
        self._slot_pieces = np.zeros((_SLOTS, _SLOT_BYTES // 8), np.uint64)
        self._slot_ids = np.zeros((_SLOTS, _SLOT_IDS), id_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _flatten_binary(texts.cast(pa.large_binary()), np.uint8)
        split_offsets = self._cuts(data, text_offsets)
        segments = _to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._ids_of(segments.dictionary)
        ids, token_offsets = _flatten_binary(encoded.take(segments.indices), np.uint32)
        return ids, np.diff(token_offsets[np.searchsorted(split_offsets, text_offsets)])

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split ``data``.

        Splits fall between texts, before the whitespace preceding a word, and before a comma or
        period that follows a letter.
        """
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._begins_word is not None:
            current, following = data[:-1], data[1:]
            word_follows = self._begins_word[following] & ~is_split[1:-1]
            newline_split = (current == _LINE_FEED) & word_follows
            is_letter = (current | 0x20) - ord("a") < 26
            is_split[:-2] |= newline_split | (current == _SPACE) & word_follows
            is_split[1:-1] |= newline_split | is_letter & (
                (following == ord(",")) | (following == ord("."))
            )
            is_split[list(self._cuts_in_long_runs(data, np.flatnonzero(is_split)))] = (
                True
            )
        return np.flatnonzero(is_split)

    def _cuts_in_long_runs(
        self, data: np.ndarray, split_offsets: np.ndarray
    ) -> Iterator[int]:
        for run in np.flatnonzero(np.diff(split_offsets) > _BYTES_PER_CALL):
            byte_offset, char_offset = split_offsets[run], 0
            text = data[byte_offset : split_offsets[run + 1]].tobytes().decode()
            while end := self._next_word_end(text, char_offset + _RUN_CHARACTERS):
                byte_offset = byte_offset + len(text[char_offset:end].encode())
                char_offset = end
                yield byte_offset

    def _next_word_end(self, text: str, start: int) -> int | None:
        for match in _LIKELY_WORD_END.finditer(text, start):
            if _is_word_end(match[0]) and not any(
                match[0] in token for token in self._added
            ):
                return match.start() + 1
        return None

    def _ids_of(self, segments: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        padded_bytes = _to_padded_rows(
            *_flatten_binary(segments, np.uint8), _SLOT_BYTES
        )
        keys = padded_bytes.view(np.uint64)
        slots = reduce(lambda acc, part: splitmix64(acc ^ part), keys.T, 0) % _SLOTS
        is_cached = (self._slot_pieces[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        cached_ids = _from_padded_rows(self._slot_ids[slots[hits]].astype(np.uint32))
        new_ids = pa.array(
            list(self._ask_library(segments.take(misses))), pa.large_binary()
        )

        padded_ids = _to_padded_rows(*_flatten_binary(new_ids, np.uint32), _SLOT_IDS)
        cacheable = np.flatnonzero(
            (padded_bytes[misses, -1] < _SLOT_BYTES) & (padded_ids[:, -1] < _SLOT_IDS)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._slot_pieces[target_slots] = keys[misses[cacheable[first_indices]]]
        self._slot_ids[target_slots] = padded_ids[cacheable[first_indices]]
        order = np.argsort(np.append(hits, misses), kind="stable")
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _ask_library(self, segments: pa.LargeBinaryArray) -> Iterator[bytes]:
        for chunk in slice_by_size(
            pc.binary_length(segments).to_numpy(), _BYTES_PER_CALL
        ):
            texts = segments[chunk].cast(pa.large_string()).to_pylist()
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


# Each Python worker reuses its encoder and segment cache across tasks.
_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _build_word_start_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of byte values guaranteed to start a word, or None if splitting is unsafe."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    splits_on_words = (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.search(r"[\s,.]", token["content"]) for token in added_tokens)
    )
    if not splits_on_words:
        return None
    is_word_start = np.arange(256) > _SPACE
    is_word_start[
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return is_word_start


def _is_word_end(pair: str) -> bool:
    """Return whether a run of letters or of digits ends between two characters.

    The library has its own Unicode tables, so only characters whose category is unchanged since
    Unicode 3.2 are trusted.
    """
    left, right = categories = [unicodedata.category(character) for character in pair]
    is_stable = categories == [
        unicodedata.ucd_3_2_0.category(character) for character in pair
    ]
    return is_stable and right != "Cn" and left[0] in "LN" and right[0] != left[0]


def _flatten_binary(
    values: pa.LargeBinaryArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of ``values`` as a flat ``dtype`` array, and the value offsets into it."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def _to_binary_array(
    flat_values: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from flat values and offsets; the inverse of ``_flatten_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets * flat_values.itemsize),
        pa.py_buffer(flat_values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_padded_rows(
    flat_values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return one zero-padded row per value, ending in its length, or in ``width`` on overflow."""
    lengths = np.diff(offsets)
    rows = sliding_window_view(np.pad(flat_values, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width) < lengths[:, None]
    rows[:, -1] = np.minimum(lengths, width)
    return rows


def _from_padded_rows(rows: np.ndarray) -> pa.LargeBinaryArray:
    lengths = rows[:, -1].astype(np.int64)
    flat_values = rows[np.arange(rows.shape[1]) < lengths[:, None]]
    return _to_binary_array(flat_values, np.append(0, np.cumsum(lengths)))
