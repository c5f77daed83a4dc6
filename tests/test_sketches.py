"""Tests that approximate aggregates and samples stay within their error bounds."""

import math
from collections import Counter
from datetime import date

import pytest

from stratiform.analytics import sketches
from stratiform.plans.documents_sql import curated
from tests.builders import at, row_counts, frame, reading, readings
from tests.comparison import run_sql


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir):
    sql = """
    SELECT localObsTimeStamp::DATE AS obs_date, count(*) AS row_count,
           count(DISTINCT (areaName, localObsTimeStamp)) AS observations, count(DISTINCT areaName) AS areas
    FROM curated_history WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL GROUP BY ROLLUP (obs_date)
    """
    exact_counts = {
        row["obs_date"]: row for row in run_sql(sql, sample_dir).to_pylist()
    }
    estimates = sketches.approx_distinct_observations(spark, sample_dir).collect()
    assert Counter(row.obs_date for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        assert row.row_count == exact_counts[row.obs_date]["row_count"]
        for column in ("observations", "areas"):
            assert row[column] == pytest.approx(
                exact_counts[row.obs_date][column], rel=0.05, abs=2
            )


def test_estimate_range_merges_daily_sketches(spark):
    rows = [
        reading(area_name, at(24 * day))
        for area_name in ("", "Eastwick", "Eastwick", None)
        for day in range(4)
    ]
    daily_sketches_df = sketches.daily_sketches(readings(spark, *rows))
    assert row_counts(
        sketches.estimate_range(daily_sketches_df, date(2024, 3, 3), date(2024, 3, 4))
    ) == {(6, 4, 2): 1}


def test_approx_frequent_areas_includes_heavy_hitters_and_excludes_rare_areas(
    spark, sample_dir
):
    sql = f"SELECT areaName FROM {curated()} WHERE areaName IS NOT NULL"
    exact_counts = Counter(run_sql(sql, sample_dir)["areaName"].to_pylist())
    total = exact_counts.total()
    estimates = sketches.approx_frequent_areas(spark, sample_dir).collect()
    assert (
        {row.areaName for row in estimates}
        >= {name for name, count in exact_counts.items() if count >= 0.03 * total}
        != set()
    )
    for row in estimates:
        assert row.total_rows == total
        assert exact_counts[row.areaName] >= 0.02 * total
        assert abs(row.estimated_rows - exact_counts[row.areaName]) <= 0.01 * total


def test_samples_are_uniform_within_each_stratum(spark, sample_dir):
    sql = """
    SELECT document_id, location, fetched_at::DATE AS fetch_date, count(*) OVER stratum AS stratum_size,
           row_number() OVER (stratum ORDER BY fetched_at, document_id) AS by_time,
           row_number() OVER (stratum ORDER BY document_id) AS by_id
    FROM raw_documents WINDOW stratum AS (PARTITION BY location, fetched_at::DATE)
    """
    population_pdf = run_sql(sql, sample_dir).to_pandas()
    sample_pdf = (
        sketches.sample_documents(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(population_pdf, validate="1:1")
    )
    first_five_pdf = population_pdf[population_pdf.by_id <= 5]
    assert sorted(
        zip(sample_pdf.location, sample_pdf.fetch_date, sample_pdf.draw)
    ) == sorted(
        zip(first_five_pdf.location, first_five_pdf.fetch_date, first_five_pdf.by_id)
    )
    for rank in (sample_pdf.by_time, sample_pdf.by_id):
        assert abs(
            ((rank - 0.5) / sample_pdf.stratum_size).mean() - 0.5
        ) <= 1.5 / math.sqrt(len(sample_pdf))


def test_samples_depend_on_seed_but_not_partitioning(spark):
    rows = [(doc_id, "Eastwick", at(doc_id / 10)) for doc_id in range(100)]
    df = frame(
        spark, rows, "document_id bigint, location string, fetched_at timestamp_ntz"
    )
    baseline = row_counts(sketches.draw_documents(df))
    assert (
        row_counts(sketches.draw_documents(df.repartition(3)))
        == baseline
        != row_counts(sketches.draw_documents(df, seed=1))
    )
