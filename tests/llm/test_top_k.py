"""Tests for the pruned top-k search against brute-force inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratiform.llm.top_k import nearest_embeddings, quantize, top_inner_products
from stratiform.llm.top_k_sql import NEAREST_EMBEDDINGS
from tests.llm.corpus import (
    assert_matches_sql,
    with_conflicting_columns,
    write_sample_with_extra_rows,
)


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def search(spark, queries, candidates, k, **options):
    top_k_df = top_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, candidates),
        k,
        **options
    )
    return sorted(map(tuple, top_k_df.collect()))


@pytest.mark.parametrize(("width", "spread"), [(3, 1), (37, 100), (20, 10**8)])
def test_search_matches_brute_force(spark, width, spread):
    matrix = np.random.default_rng(width).integers(-spread, spread + 1, (600, width))
    matrix[200:400] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    expected = []
    for query_id, _ in rows[::20]:
        ranked = sorted(
            (-int(matrix[query_id] @ matrix[vec_id]), vec_id)
            for vec_id, _ in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert search(spark, rows[::20], rows, 7, block_values=800) == expected


def test_edge_case_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None])]
    large_row = (7, [2**62, 2**62])
    assert search(
        spark,
        [valid_rows[0], valid_rows[0], *invalid_rows, large_row],
        [*valid_rows, *invalid_rows, large_row],
        9,
    ) == [
        (1, 1, 2, 3),
        (1, 2, 2, 3),
        (1, 3, 3, 0),
        (1, 4, 4, -3),
        (7, 1, 3, 0),
        (7, 2, 4, -(2**63)),
    ]
    for queries, candidates in [
        ([], valid_rows),
        (valid_rows, []),
        (valid_rows[:1], valid_rows[:1]),
    ]:
        assert search(spark, queries, candidates, 5) == []


def test_drops_only_pairs_whose_score_overflows(spark):
    rows = [(1, [2**50, 1]), (2, [2**20, 0]), (3, [3, 1]), (4, [3, 0]), (5, [-1, 7])]
    assert search(spark, rows[:1], rows, 2) == [
        (1, 1, 3, 3 * 2**50 + 1),
        (1, 2, 4, 3 * 2**50),
    ]


def test_large_values_match_arbitrary_precision_brute_force(spark):
    components = [0, 1, -1, 5, 2**31, -(2**31), 2**40, -(2**40), 2**63 - 1, -(2**63)]
    rows = list(
        enumerate(np.random.default_rng(8).choice(components, (300, 3)).tolist())
    )
    expected = []
    for query_id, query_vector in rows[::5]:
        neg_scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (neg_score, vec_id)
            for neg_score, vec_id in neg_scores
            if -(2**63) <= -neg_score < 2**63
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert search(spark, rows[::5], rows, 5, block_values=800) == expected


def test_quantize_returns_null_on_int64_overflow(spark):
    embeddings = spark.createDataFrame(
        [([-0.001, 2.0**54],), ([0.5, 2.0**55],)], "embedding array<float>"
    )
    assert [
        row[0] for row in embeddings.select(quantize(F.col("embedding"))).collect()
    ] == [[-1, 2**62], None]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_vectors = [
        None,
        [None] * 64,
        [float("nan")] * 64,
        [float("-inf")] * 64,
        [0.0] * 64,
        [0.5] * 64,
        [0.5] * 64,
    ]
    rows = [
        {"vec_id": 5000 + 50 * i, "embedding": vector}
        for i, vector in enumerate(edge_case_vectors)
    ]
    data_dir = write_sample_with_extra_rows(tmp_path, sample_dir, "embeddings", rows)
    assert_matches_sql(
        nearest_embeddings(spark, data_dir), NEAREST_EMBEDDINGS, data_dir, "embeddings"
    )
