"""Test that stored token IDs match the tokenizer and key lookups return the correct document."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from hourlake.llm import perfect_hash
from hourlake.llm.tasks import splitmix64
from hourlake.llm.token_store import TokenStore, token_store_query, write_token_store
from hourlake.llm.tokenizer import DEFAULT_FILE, Tokenizer
from tests.compare import assert_same_rows
from tests.faults import losing_shuffle_output
from tests.llm.corpus import documents, make_edge_case_rows, make_text


def get_tokenizer_path(tokenizer_file=DEFAULT_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))


def encode_texts(texts, tokenizer_file=DEFAULT_FILE):
    hf_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(4)
    fragments = [*"   \n\n\t\r,.'sa7é<\xa0 　\x85\x1c😀", "the", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]
    token_ids, lengths = Tokenizer(spark, get_tokenizer_path(name)).encode(
        pa.array(["skipped", *texts])[1:]
    )
    sequences = np.split(token_ids, np.cumsum(lengths)[:-1])
    assert [sequence.tolist() for sequence in sequences] == encode_texts(texts, name)


@pytest.mark.parametrize("keys", [1, 2, 3, 10, 1000, 250_000])
def test_hash_is_minimal_and_perfect(keys):
    fingerprints = splitmix64(np.arange(keys, dtype=np.uint64))
    pilots = perfect_hash.find_pilots(fingerprints)[
        perfect_hash.compute_groups(fingerprints, keys)
    ]
    assert np.array_equal(
        np.sort(perfect_hash.compute_slots(fingerprints, pilots, keys)), range(keys)
    )


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_rows_round_trip_via_scan_key_lookup_and_shard_files(
    spark, tmp_path, end_id, id_type
):
    rows = [(3 * n, make_text(n, n % 20)) for n in range(300)] + make_edge_case_rows()
    path = str(tmp_path / "a store")
    with losing_shuffle_output(spark):
        write_token_store(
            documents(spark, rows), path, Tokenizer(spark), ["doc_id"], end_id, 40
        )
    store = TokenStore.open(path)

    scanned_rows = store.scan(spark).orderBy("start").collect()
    stored_rows = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in scanned_rows
    ]
    encoded_texts = encode_texts(row[1] for row in rows)
    assert_same_rows(
        stored_rows, [(row[0], [*ids, end_id]) for row, ids in zip(rows, encoded_texts)]
    )
    assert [row.doc_id for row in scanned_rows[2:]] == sorted(
        r[0] for r in rows if r[0] is not None
    )
    shard_bytes = b"".join(
        file.read_bytes() for file in sorted(Path(path, "shards").glob("*.ids"))
    )
    assert np.frombuffer(shard_bytes, id_type).tolist() == [
        token for _, ids in stored_rows for token in ids
    ]

    first_row_by_id = {row.doc_id: row for row in reversed(scanned_rows[2:])}
    keys_df = documents(spark, [*rows, (1,), (-7,)])
    assert_same_rows(store.fetch(keys_df).collect(), first_row_by_id.values())
    assert all(
        store.get(doc_id).tobytes() == row.ids
        for doc_id, row in first_row_by_id.items()
    )
    assert all(store.get(3 * n + 1) is None for n in range(300))


def test_empty_store_is_valid_and_not_overwritten(spark, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path), Tokenizer(spark))
    assert store.get(1) is None and store.scan(spark).isEmpty()
    assert store.fetch(documents(spark, [(1,)])).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), Tokenizer(spark))


def test_query_returns_offsets_and_checksums_in_doc_id_order(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    token_ids = [np.array([*tokens, 2], "<u4") for tokens in encode_texts(docs["text"])]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        docs["doc_id"], offsets, map(len, token_ids), map(zlib.crc32, token_ids)
    )
    assert_same_rows(token_store_query(spark, sample_dir).collect(), expected)
