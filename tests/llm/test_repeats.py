"""Tests for repeated spans against a brute-force sliding window, and for the BWT merge against a naive suffix sort."""

import hashlib
import os
import re
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratiform.llm import bwt, repeats
from stratiform.llm.repeats import (
    MERGE_BYTES,
    repeated_passages,
    find_repeated_spans,
    remove_repeated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)


def brute_force_repeated_spans(rows, min_bytes=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_by_window.setdefault(data[start : start + min_bytes], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"\x01" * min_bytes
        spans = tuple(
            (match.start(), len(match[0]))
            for match in re.finditer(b"\x01+", removal_mask)
        )
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_spans(df):
    rows = [
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in df.collect()
    ]
    return sorted(rows, key=repr)


@given(
    st.lists(st.lists(st.integers(1, 3), max_size=14), min_size=1, max_size=12),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_merging_shards_returns_suffix_and_lcp_arrays(strings, depth):
    text = np.array([symbol for string in strings for symbol in [*string, 0]], np.uint8)
    suffix_array, lcp = bwt.merge(bwt.build_shard_transforms(text, 20), depth)
    prefixes = [
        text[start:].tobytes().partition(b"\0")[0][:depth] for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


def make_repeated_text_rows():
    base = generate_text("base", 300)
    boilerplate = generate_text("notice", 60)
    min_span = generate_text("fifty", 20)[:50]
    rows = [(100 + i, replace_random_words(base, i, i % 5)) for i in range(40)]
    rows += [
        (200 + i, f"{generate_text(-i, 9)} {boilerplate} {generate_text(i + 0.5, 9)}")
        for i in range(60)
    ]
    rows += [
        (300, f"<{min_span}>"),
        (301, f"[{min_span}]"),
        (302, f"({min_span[:49]})"),
        (303, min_span),
        (304, min_span + min_span),
    ]
    # A passage that is split across two adjacent documents and appears whole in a later one.
    rows += [
        (310, "a" * 20 + generate_text("seam", 20)[:30]),
        (311, generate_text("seam", 20)[30:60]),
        (312, generate_text("seam", 20)[:60]),
    ]
    rows += [
        (9500, "x" * 30_000),
        (9501, "again and " * 2000),
        (9502, generate_text("long", 30_000)[5000:60_000]),
    ]
    return [*make_document_rows(30), *rows, *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 5000, "merge_bytes": 6000},
        {"min_bytes": 13, "block_bytes": 50_000},
    ],
    ids=str,
)
def test_spans_match_brute_force(spark, options):
    rows = make_repeated_text_rows()
    expected = sorted(
        brute_force_repeated_spans(rows, options.get("min_bytes", 50)), key=repr
    )
    assert (
        collect_spans(find_repeated_spans(documents(spark, rows), **options))
        == expected
    )


@pytest.mark.parametrize(
    ("merge_bytes", "compared_directly"), [(MERGE_BYTES, False), (12_000, True)]
)
def test_passage_shared_by_all_documents_needs_multiple_merge_rounds(
    spark, monkeypatch, merge_bytes, compared_directly
):
    boilerplate = generate_text("notice", 80)
    rows = [
        (
            i * 7 % 1200,
            f"{generate_text(-i, 4)} {boilerplate} {generate_text(i + 0.5, 4)}",
        )
        for i in range(1200)
    ]
    for func_name in ("_merge_round", "_repeats_among"):
        monkeypatch.setattr(repeats, func_name, Mock(wraps=getattr(repeats, func_name)))
    spans_df = find_repeated_spans(
        documents(spark, rows), block_bytes=50_000, merge_bytes=merge_bytes
    )
    assert collect_spans(spans_df) == sorted(brute_force_repeated_spans(rows), key=repr)
    assert repeats._merge_round.call_count > 1
    assert repeats._repeats_among.called == compared_directly


def test_finds_repeated_spans_in_binary_data(spark):
    # Synthetic data that is deliberately invalid UTF-8.
    data = bytes(range(256))
    df = spark.createDataFrame(
        [(1, data), (2, b"ab" + data[200:])], "doc_id long, text binary"
    )
    assert collect_spans(find_repeated_spans(df)) == [
        (1, (), data),
        (2, ((2, 56),), b"ab"),
    ]


def test_removal_respects_character_boundaries_and_preserves_columns(spark):
    passage = generate_text("passage", 30)
    rows = [(1, f"é{passage}é"), (2, f"start ©{passage}è end"), (3, f" {passage}\n")]
    rows += [(4, None), (5, ""), (None, passage)]
    docs = documents(spark, rows)
    result = remove_repeated_spans(docs)
    assert result.columns == docs.columns
    assert row_counts(result) == row_counts(
        documents(spark, [rows[0], (2, "start  end"), *rows[3:]])
    )


def test_empty_input_and_no_repeats(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
    assert collect_spans(
        find_repeated_spans(documents(spark, [(1, None), (2, "short")]))
    ) == [(1, (), b""), (2, (), b"short")]


def test_query_returns_span_statistics_and_checksums(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    expected = []
    for doc_id, spans, kept_bytes in brute_force_repeated_spans(rows):
        n_removed = sum(length for _, length in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, repeated_passages(spark, f"{data_root}/sf0.001").collect())
    ) == sorted(expected)
