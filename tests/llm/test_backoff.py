"""Test backoff scores against a recursive, pure-Python reference implementation."""

import math
from collections import Counter

import pytest

from stratiform.llm.backoff import backoff_scores, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
    split_words,
)


def count_ngrams(text, order):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[end - n : end])
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force_scores(rows, training, order):
    counts = Counter()
    for _, text, *_ in rows if training is None else training:
        counts.update(count_ngrams(text, order))
    for doc_id, text, *_ in rows:
        held_out = count_ngrams(text, order) if training is None else Counter()
        words = split_words((text or "").lower())
        ngrams = [
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]
        n_matched = sum(
            len(ngram) == order and counts[ngram] > held_out[ngram] for ngram in ngrams
        )
        yield doc_id, len(words), n_matched, sum(
            math.log10(score(ngram, counts, held_out)) for ngram in ngrams
        )


def score(ngram, counts, held_out):
    ngram_count = counts[ngram] - held_out[ngram]
    context_count = counts[ngram[:-1]] - held_out[ngram[:-1]]
    if ngram_count:
        return ngram_count / context_count
    return 0.4 * (
        score(ngram[1:], counts, held_out)
        if len(ngram) > 1
        else 1 / max(context_count, 1)
    )


def assert_same_scores(result, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (repr(tuple(row[:3])), row[3]))

    for actual_row, expected_row in zip(
        sort_rows(result.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row.log_score == pytest.approx(expected_row[3])
        assert actual_row.perplexity == (
            pytest.approx(10 ** (-expected_row[3] / expected_row[1]))
            if expected_row[1]
            else None
        )


def test_score_matches_hand_computed_value(spark):
    training_df = documents(spark, [(1, "a b c"), (2, "A b d"), (3, "c a")])
    (row,) = score_documents(
        documents(spark, [(7, "a b c a z")]), training_df
    ).collect()
    assert row.log_score == pytest.approx(
        math.log10(3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 8))
    )
    assert (row.n_words, row.n_matched) == (5, 1)


@pytest.mark.parametrize(
    ("order", "training"),
    [(3, None), (4, make_document_rows(70)[40:]), (1, [])],
    ids=["rest", "other", "none"],
)
def test_scores_match_brute_force(spark, order, training):
    rows = [
        *make_document_rows(50),
        *(
            (100 + i, replace_random_words(generate_text("base", 90), i, 9))
            for i in range(20)
        ),
        *EDGE_CASE_ROWS,
    ]
    training_df = None if training is None else documents(spark, training)
    result = score_documents(
        documents(spark, rows), training_df, order, block_bytes=8000
    )
    assert_same_scores(result, brute_force_scores(rows, training, order))


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_corpus(spark, rows):
    assert_same_scores(
        score_documents(documents(spark, rows)), brute_force_scores(rows, None, 3)
    )


def test_query_matches_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    assert_same_scores(
        backoff_scores(spark, f"{data_root}/sf0.001"), brute_force_scores(rows, None, 3)
    )
