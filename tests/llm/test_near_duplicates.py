"""Tests for near-duplicate clustering against exact all-pairs similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stratiform.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    near_duplicate_classes,
    remove_near_duplicates,
)
from stratiform.llm.weighted_sets import compute_weighted_minhash, weighted_jaccard
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
    split_words,
)


def jaccard_similarity(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return (
        intersection / (sum(left.values()) + sum(right.values()) - intersection)
        if left or right
        else 1
    )


def brute_force_near_duplicates(rows):
    shingle_counts = []
    for _, text, *_ in rows:
        words = split_words((text or "").lower())
        shingle_counts.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            )
        )
    doc_frequency = Counter(shingle for counts in shingle_counts for shingle in counts)
    vectors = [
        {
            key: n * (2 - math.log(doc_frequency[key], len(rows)))
            for key, n in counts.items()
        }
        for counts in shingle_counts
    ]
    labels = list(range(len(rows)))
    for left, right in combinations(labels, 2):
        if (
            labels[left] != labels[right]
            and jaccard_similarity(vectors[left], vectors[right]) >= 0.8
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    expected = Counter()
    for label in set(labels):
        ids = sorted(
            (row[0] for row, row_label in zip(rows, labels) if row_label == label),
            key=lambda id: (id is None, id or 0),
        )
        expected.update((doc_id, ids[0], rank == 0) for rank, doc_id in enumerate(ids))
    return expected


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_minhash_collision_rate_approximates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size, np.uint64)
    left, right = rng.uniform(0.2, 6, (2, size)).astype(np.float32)
    collision_rate = np.mean(
        compute_weighted_minhash(keys, left, 4000)
        == compute_weighted_minhash(keys[1:], right[1:], 4000)
    )
    assert collision_rate == pytest.approx(
        jaccard_similarity(dict(zip(keys, left)), dict(zip(keys[1:], right[1:]))),
        abs=0.03,
    )


def test_weighted_jaccard_returns_pairwise_similarity_matrix():
    rng = np.random.default_rng(1)
    sets = [
        {key: float(rng.integers(1, 5)) for key in rng.choice(3000, 1500, False)}
        for _ in range(6)
    ]
    keys = np.array([key for weighted_set in sets for key in weighted_set], np.uint64)
    weights = np.array(
        [weight for weighted_set in sets for weight in weighted_set.values()],
        np.float32,
    )
    actual = weighted_jaccard(
        keys,
        weights,
        np.arange(7) * 1500,
        np.array([sum(weighted_set.values()) for weighted_set in sets]),
    )
    assert actual == pytest.approx(
        np.array([[jaccard_similarity(left, right) for right in sets] for left in sets])
    )


def make_near_duplicate_rows():
    base, boilerplate, chain_text = (
        generate_text("base", 200),
        generate_text("notice", 60),
        generate_text("chain", 200),
    )
    # Many variants of one text, with similarities on both sides of the threshold and pairs that only match each other.
    rows = [(100 + i, replace_random_words(base, i, i % 9)) for i in range(70)]
    rows += [
        (200 + i, replace_random_words(replace_random_words(base, i // 2, 7), -i, 1))
        for i in range(20)
    ]
    rows += [
        (300 + i, chain_text := replace_random_words(chain_text, i, 3))
        for i in range(12)
    ]
    rows += [(400 + i, f"{boilerplate} {generate_text(-i, 60)}") for i in range(20)]
    rows += [(500 + i, generate_text("copy", 40)) for i in range(60)]
    rows += [
        (600, generate_text("copy", 40).upper().replace(" ", "\n")),
        (601, "ONE"),
        (602, "again and " * 2700),
    ]
    return [
        *make_document_rows(20),
        *rows,
        (603, "again and " * 1000),
        (604, replace_random_words(generate_text("long", 30_000), 1, 90)),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"similarity": SimilarityConfig(slice_nodes=6), "block_bytes": 9000}],
    ids=["whole", "split"],
)
def test_clusters_match_brute_force(spark, options):
    rows = make_near_duplicate_rows()
    assert row_counts(
        cluster_near_duplicates(documents(spark, rows), **options)
    ) == brute_force_near_duplicates(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("text", 200)
    expected_rows = [
        (1, text, "en", "web"),
        (4, None, None, None),
        (None, "alone", "en", "web"),
    ]
    docs = documents(
        spark,
        [
            *expected_rows,
            expected_rows[0],
            (2, replace_random_words(text, 0, 1)),
            (None, text),
            (5, ""),
        ],
    )
    result = remove_near_duplicates(docs)
    assert result.columns == docs.columns
    assert row_counts(result) == row_counts(documents(spark, expected_rows))


def test_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    assert row_counts(
        near_duplicate_classes(spark, f"{data_root}/sf0.001")
    ) == brute_force_near_duplicates(rows)
