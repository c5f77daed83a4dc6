"""Tests that source mixing meets hand-computed targets, favours high-quality documents and is deterministic."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratiform.llm.mixing import mix, plan_mix, source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    make_document_rows,
    generate_text,
    split_words,
)


def assert_near_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    for rows in by_source.values():
        epochs = {row.epochs for row in rows}
        assert max(epochs) <= 3 and max(epochs) - min(epochs) <= 1
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert (
            abs(sum(row.size * row.epochs for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # The weights are 1, 2, 3, 1, 2. The first pass caps "é" and "😀"; "a" is only capped in the second.
    sizes = {"Z": 600, "a": 100, "é": 10, "😀": 0, None: 290}
    rows = [
        (i, generate_text(i, 10), "en", source)
        for source, size in sizes.items()
        for i in range(size // 10)
    ]
    plan = plan_mix(documents(spark, [*rows, (1, None, "en", "😀")])).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"Z": 670 / 3, "a": 300, "é": 30, "😀": 0, None: 1340 / 3}
    )
    assert_near_targets(plan)


def test_high_quality_documents_are_sampled_more_often(spark):
    docs = documents(spark, [(i, f"word {i}", "en", "web") for i in range(4000)])
    plan = plan_mix(
        docs, quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0), budget=0.1
    )
    sample_counts = Counter(
        row.doc_id % 2 for row in plan.filter("epochs = 1").collect()
    )
    assert sample_counts.total() == 400
    assert sample_counts[0] == pytest.approx(316, abs=25)


def test_mix_matches_plan_for_edge_cases_regardless_of_input_order(spark):
    rows = [*make_document_rows(150, ("web", "web", "books", "news")), *EDGE_CASE_ROWS]
    plan = plan_mix(documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert_near_targets(plan)

    docs = documents(spark, rows[::-1], 5)
    mixed_df = mix(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    ) == Counter((row.doc_id, row.size) for row in plan for _ in range(row.epochs))


def test_empty_input(spark):
    assert mix(documents(spark, [])).count() == 0


def test_query_meets_targets_within_tolerance(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    assert_near_targets(plan)
    assert all(row.taken == row.size * row.epochs for row in plan)


def test_budget_cutoff_can_fall_between_duplicate_rows(spark):
    # Of the 3,000-word budget, "a" (2,100 words available) gets one third and "b" (900 available) gets two thirds.
    rows = [(None, generate_text("a", 10), "en", "a")] * 210 + [
        (7, generate_text("b", 10), "en", "b")
    ] * 90
    docs = documents(spark, rows)
    assert row_counts(plan_mix(docs).select("source", "epochs")) == {
        ("a", 1): 100,
        ("a", 0): 110,
        ("b", 3): 20,
        ("b", 2): 70,
    }
    assert row_counts(mix(docs).select("source")) == {("a",): 100, ("b",): 200}
