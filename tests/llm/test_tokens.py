"""Tests that per-word encoding matches full-text encoding and that token IDs round-trip through the token store."""

import os
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratiform.llm import tokens
from stratiform.llm.perfect_hash import PerfectHash
from stratiform.llm.token_store import TokenStore, stored_tokens, write_token_store
from stratiform.llm.tokens import (
    Encoder,
    Vocabulary,
    encoder_of,
    get_word_bpe_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

TOKENIZER = Tokenizer.from_file(get_word_bpe_vocabulary().path)

_EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "<|endoftext|>",
    "12",
    "word",
]


def ids_of(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(encoder_of(get_word_bpe_vocabulary()), texts) == list(
        map(ids_of, texts)
    )


@given(
    st.lists(
        st.text(
            st.characters(max_codepoint=0x600, categories=["L"])
            | st.sampled_from(".,;:!?"),
            max_size=5,
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_plain_words_match_reference_tokenizer(words):
    assert encode_texts(encoder_of(get_word_bpe_vocabulary()), [" ".join(words)]) == [
        ids_of(" ".join(words))
    ]


def test_characters_match_reference_tokenizer_at_any_position_in_a_word():
    text = " ".join(
        f"{char} {char}b. A{char}b, Ab{char} {char * 2}"
        for char in map(chr, range(0x600))
    )
    assert encode_texts(encoder_of(get_word_bpe_vocabulary()), [text]) == [ids_of(text)]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 3000)
    encoder = Encoder(get_word_bpe_vocabulary())
    for seed in range(8):
        assert encode_texts(encoder, [generate_text(seed, 150)]) == [
            ids_of(generate_text(seed, 150))
        ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    expected = (
        Tokenizer.from_file(vocabulary.path)
        .encode("two  words\n", add_special_tokens=False)
        .ids
    )
    assert encode_texts(Encoder(vocabulary), ["two  words\n", ""]) == [
        [*expected, 50256],
        [50256],
    ]
    with pytest.raises(ValueError, match="word by word"):
        Encoder(replace(vocabulary, by_word=True))


@pytest.mark.parametrize("size", [0, 1, 2, 100_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.stack(np.divmod(np.arange(size, dtype=np.uint64), np.uint64(3)), axis=1)
    serialized = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(size))
    assert len(serialized) <= 64 + size * 3.5 / 8


def test_store_round_trips_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [
        *make_document_rows(60),
        *EDGE_CASE_ROWS,
        *[(77, generate_text(seed, 3)) for seed in range(40)],
    ]
    store = write_token_store(
        documents(spark, rows),
        str(tmp_path / "a store"),
        get_word_bpe_vocabulary(),
        index_keys=2,
    )
    stored_rows = sorted(
        store.read(store.keys(spark)).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]

    assert sorted(zip((row.doc_id for row in stored_rows), ids), key=repr) == sorted(
        ((row[0], ids_of(row[1])) for row in rows), key=repr
    )
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row.doc_id is None, row.doc_id or 0, row.copy)
    )
    assert [row.copy for row in stored_rows if row.doc_id == 77] == list(range(40))
    payload = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "a store").glob("shard-*"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token for token_ids in ids for token in token_ids
    ]

    reopened = TokenStore.open(str(tmp_path / "a store"))
    assert all(
        reopened.get(row.doc_id, row.copy).tolist() == token_ids
        for row, token_ids in zip(stored_rows, ids)
    )
    assert all(reopened.get(missing_id) is None for missing_id in range(1000, 1300))
    assert reopened.get(3, copy=1) is None
    assert [
        row.doc_id
        for row in reopened.read(spark.range(59, 70).toDF("doc_id")).collect()
    ] == [59]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), get_word_bpe_vocabulary()
    )
    assert store.read(store.keys(spark)).count() == 0
    assert store.get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, make_document_rows(1)),
            str(tmp_path / "store"),
            get_word_bpe_vocabulary(),
        )


def test_query_returns_offsets_and_checksums_of_stored_tokens(spark, data_root):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, stored_tokens(spark, f"{data_root}/sf0.001").collect()))
        == expected
    )
