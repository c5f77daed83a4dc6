"""Tests for quality rules against hand-computed metrics, the reference SQL and labelled documents."""

import re

import numpy as np
from pyspark.sql import functions as F

from stratiform.llm.quality import Threshold, assess_quality, quality_verdicts
from stratiform.llm.quality_sql import QUALITY_VERDICTS
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    generate_text,
    write_sample_with_extra_rows,
)


def compute_quality_metrics(spark, texts, **options):
    metrics_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", assess_quality(F.col("text"), **options)
    )
    return [metrics for _, metrics in sorted(metrics_df.collect())]


def test_metrics_match_hand_computed_values(spark):
    multiline_metrics, repeated_metrics, null_metrics = compute_quality_metrics(
        spark, ["a b c\n \n \na b c\n* The 🙂 #…\na b c ", "x x x x y", None]
    )
    assert multiline_metrics.asDict() | {"failed": None} == {
        "n_words": 13,
        "word_chars": 16,
        "n_symbols": 2,
        "n_capitals": 1,
        "n_stop_words": 4,
        "n_repeat_words": 9,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 1,
        "failed": None,
    }
    assert repeated_metrics.n_repeat_words == 4
    assert set(null_metrics[:-1]) == {0}


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic texts, deliberately corrupted to violate one rule each. The None entry is the clean baseline.
    lines = [
        f"{generate_text(seed, 9)} and {generate_text(-seed, 2)}"
        for seed in range(1, 11)
    ]
    texts = {
        None: "\n".join(lines),
        "n_words": lines[0],
        "repeat_word_share": " ".join(lines * 2),
        "mean_word_length": "\n".join(lines) + "z" * 2000,
        "symbols_per_word": " ##\n".join(lines),
        "capital_share": "\n".join(lines).upper().replace("AND", "and"),
        "stop_word_share": "\n".join(lines).replace(" and", ""),
        "dup_line_share": "\nmenu\n".join(lines),
        "bullet_line_share": "- " + "\n- ".join(lines),
        "ellipsis_line_share": "...\n".join(lines),
    }
    assert [
        metrics.failed for metrics in compute_quality_metrics(spark, texts.values())
    ] == [[rule] if rule else [] for rule in texts]


def test_threshold_bounds_are_inclusive(spark):
    results = compute_quality_metrics(
        spark, ["a", "a b", "a b c", "a b c d"], thresholds=[Threshold("n_words", 2, 3)]
    )
    assert [metrics.failed for metrics in results] == [["n_words"], [], [], ["n_words"]]
    assert compute_quality_metrics(spark, []) == []


def test_query_matches_reference_sql(spark, data_root, tmp_path):
    rows = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in EDGE_CASE_ROWS]
    data_dir = write_sample_with_extra_rows(
        tmp_path, data_root / "sf0.001", "documents", rows
    )
    assert_matches_sql(
        quality_verdicts(spark, data_dir), QUALITY_VERDICTS, data_dir, "documents"
    )


def test_plan_is_projection_only_and_tokenizes_once(spark, sample_dir, capsys):
    quality_verdicts(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert plan.count("regexp_extract_all") - plan.count("size(regexp_extract_all") == 1


def test_verdicts_agree_with_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.kept == row.quality
                for row in labelled_df.collect()
                if not row.base_failed
            ]
        )
        >= 0.9
    )
