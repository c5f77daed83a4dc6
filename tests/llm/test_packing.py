"""Tests that sequence packing is lossless and groups related documents together."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stratiform.llm.packing import Bm25Index, pack, packed_pieces, explode_pieces
from stratiform.llm.tokens import get_word_bpe_vocabulary
from stratiform.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    make_document_rows,
    generate_text,
)
from tests.llm.test_tokens import ids_of


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_index_scores_match_bm25_formula():
    texts = [generate_text(seed, 20 + 9 * seed).split() for seed in range(12)]
    index = Bm25Index(
        TokenizedTexts.of(pa.array([" ".join(text) for text in texts])),
        query_terms=1000,
    )
    mean_length = np.mean([len(text) for text in texts])

    def bm25_weight(word, text):
        doc_freq = sum(word in other for other in texts)
        term_freq = text.count(word)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(text) / mean_length))
        )

    expected = [
        sum(bm25_weight(word, text) for word in set(texts[0])) for text in texts[1:]
    ]
    assert index.scores(0)[1:] == pytest.approx(expected)


@pytest.mark.parametrize(("window", "shard_bytes"), [(2048, 4 << 20), (64, 9000)])
def test_every_document_can_be_reconstructed_from_pieces(spark, window, shard_bytes):
    rows = [
        *make_document_rows(80),
        *EDGE_CASE_ROWS,
        *[(77, generate_text("often", 100), "en", "web")] * 50,
    ]
    sequences = pack(
        documents(spark, rows),
        get_word_bpe_vocabulary(),
        window,
        ("lang", "source"),
        shard_bytes,
    ).checkpoint()
    pieces = sorted(
        explode_pieces(sequences).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )
    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert sorted(reconstructed, key=repr) == sorted(
        ((row[0], len(ids := ids_of(row[1])), ids) for row in rows), key=repr
    )

    lengths = sequence_lengths(pieces)
    assert {
        (row.sequence_id, row.n_tokens, len(row.ids)) for row in sequences.collect()
    } == {(sequence_id, length, 4 * window) for sequence_id, length in lengths.items()}
    assert (
        max(
            Counter(
                sequence_id >> 32
                for sequence_id, length in lengths.items()
                if length != window
            ).values()
        )
        == 1
    )


def test_groups_related_documents_and_separates_duplicates(spark):
    topics = [
        "rain cloud storm wind",
        "bread cheese wine salt",
        "train road bridge car",
    ]
    rows = [(i, f"the {topics[i % 3]} and {chr(ord('a') + i)}") for i in range(12)]
    sequences = pack(
        documents(spark, rows), get_word_bpe_vocabulary(), window=32
    ).collect()
    assert sorted([piece.doc_id % 3 for piece in row.pieces] for row in sequences) == [
        [0] * 4,
        [1] * 4,
        [2] * 4,
    ]
    sequences = pack(
        documents(spark, rows * 2), get_word_bpe_vocabulary(), window=32
    ).collect()
    assert [len({piece.doc_id for piece in row.pieces}) for row in sequences] == [4] * 6


def test_packing_is_independent_of_input_order(spark):
    rows = make_document_rows(40)
    inputs = documents(spark, rows, 1), documents(spark, rows[::-1], 5)
    first, second = (
        pack(docs, get_word_bpe_vocabulary(), window=256, shard_bytes=9000)
        for docs in inputs
    )
    assert row_counts(explode_pieces(first)) == row_counts(explode_pieces(second))


def test_empty_input_and_empty_texts(spark):
    assert pack(documents(spark, []), get_word_bpe_vocabulary()).count() == 0
    assert [
        row.n_tokens
        for row in pack(
            documents(spark, [(1, None), (2, "")]), get_word_bpe_vocabulary()
        ).collect()
    ] == [2]


def test_query_packs_each_token_once_with_minimal_padding(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    ids_by_doc = {row.doc_id: ids_of(row.text) for row in rows}
    pieces = packed_pieces(spark, f"{data_root}/sf0.001").collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]],
                "<u4",
            )
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(sequence_lengths(pieces)) == math.ceil(packed_counts.total() / 2048)
