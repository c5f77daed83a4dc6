"""Tests that streaming jobs produce the same result regardless of input order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stratiform.sources.tables import read_table, table_path
from stratiform.streaming import (
    monitors,
    monitors_sql,
    observations,
    observations_sql,
    responses,
    responses_sql,
)
from stratiform.streaming.job import read_file_stream
from tests.builders import list_data_files
from tests.comparison import assert_matches_sql

JOBS = [
    (
        observations.ContinuousCuration,
        ["raw_documents"],
        observations_sql.STREAM_CURATE_LANDING,
    ),
    (
        observations.DistinctObservations,
        ["raw_documents"],
        observations_sql.STREAM_DISTINCT_OBSERVATIONS,
    ),
    (
        observations.LatestConditions,
        ["raw_documents"],
        observations_sql.STREAM_LATEST_CONDITIONS,
    ),
    (monitors.WindowSummary, ["raw_documents"], monitors_sql.STREAM_WINDOW_SUMMARY),
    (monitors.PressureAlerts, ["raw_documents"], monitors_sql.STREAM_PRESSURE_ALERTS),
    (monitors.ForecastCheck, ["raw_documents"], monitors_sql.STREAM_FORECAST_CHECK),
    (responses.FeedSessions, ["fetch_responses"], responses_sql.STREAM_FEED_SESSIONS),
    (
        responses.ResponseRouter,
        ["fetch_responses", "feeds"],
        responses_sql.STREAM_ROUTE_RESPONSES,
    ),
    (
        responses.DriftWatch,
        ["fetch_responses", "catalog_columns"],
        responses_sql.STREAM_SCHEMA_DRIFT,
    ),
]


@pytest.mark.parametrize(
    ("job_type", "tables", "sql"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_out_of_order_rows_and_batch_replay_do_not_change_result(
    spark, odd_dir, tmp_path, job_type, tables, sql
):
    source_df, *static_dfs = (read_table(spark, odd_dir, name) for name in tables)
    job = job_type(spark, str(tmp_path / "job"), *static_dfs)
    arrow_table = pq.read_table(table_path(odd_dir, tables[0]))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job():
        job.start(
            read_file_stream(spark, str(input_dir), source_df.schema)
        ).awaitTermination()

    for offset in (1, 0):
        pq.write_table(arrow_table[offset::2], input_dir / f"drop-{offset}.parquet")
        run_job()
    # Delete the last batch's checkpoint commit to simulate a crash right after its output was written.
    for commit_file in Path(job.folder, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    run_job()
    assert_matches_sql(job.result(), sql, odd_dir)

    files_before_rerun = list_data_files(job.folder)
    run_job()
    assert list_data_files(job.folder) == files_before_rerun


def test_router_does_not_cache_response_bodies(spark, odd_dir, monkeypatch):
    def record_batch_state(self, batch_df, batch_id):
        batch_states.append((batch_df.is_cached, bool(batch_df.inputFiles())))

    batch_states = []
    monkeypatch.setattr(responses.ResponseRouter, "absorb", record_batch_state)
    responses.stream_route_responses(spark, odd_dir)
    assert set(batch_states) == {(False, True)}
