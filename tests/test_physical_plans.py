"""Tests for the physical plan properties that performance at scale depends on."""

import contextlib
import io
import re

import pytest

from stratiform.analytics import drift, summaries, timelines
from stratiform.operators.joins import join_skewed_aggregate
from stratiform.operators.ranking import latest_per_key
from stratiform.operators.relationalize import (
    join_linked_tables,
    relationalize,
    write_linked_tables,
)
from stratiform.plans.curate import write_forecasts
from stratiform.plans.documents import curated_rows, select_primary_observations
from stratiform.session import overriding
from stratiform.sources.curated import get_curated_table
from stratiform.sources.tables import read_table
from tests.builders import (
    at,
    row_counts,
    list_data_files,
    document,
    documents,
    make_forecast_day,
    frame,
    reading,
    readings,
)


@pytest.fixture
def raw(spark, sample_dir):
    return read_table(spark, sample_dir, "raw_documents")


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def test_curation_uses_single_scan_and_prunes_forecast_fields(raw):
    plan = get_query_plan(curated_rows(raw), "formatted")
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "Exchange" not in plan and "Python" not in plan
    assert "hourly" not in read_schema and "weatherIconUrl" not in read_schema


def test_curation_codegen_stays_under_jit_method_size_limit(raw):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(curated_rows(raw), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_relationalize_does_not_shuffle(raw):
    assert not any(
        "Exchange" in get_query_plan(table.frame)
        for table in relationalize(raw, "document_id").values()
    )


def test_filter_does_not_duplicate_timestamp_parsing(raw):
    assert get_query_plan(select_primary_observations(raw)).count("[AaPp][Mm]") == 1


def test_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(summaries.wind_rose(spark, sample_dir), "formatted")
    assert "LessThanOrEqual(winddirDegree,360)" in plan
    assert "temp_C" not in plan


@pytest.mark.parametrize(
    "query", [drift.json_field_profile, drift.rescue_unknown_fields]
)
def test_raw_content_is_dropped_before_first_shuffle(spark, sample_dir, query):
    post_shuffle_plan = get_query_plan(query(spark, sample_dir)).rpartition("Exchange")[
        0
    ]
    assert post_shuffle_plan and "content#" not in post_shuffle_plan


def test_latest_per_key_applies_partial_window_limit_before_shuffle(raw):
    plan = get_query_plan(latest_per_key(raw, ["location"], ["landed_at"]))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    "query", [timelines.hourly_temperature_series, timelines.rolling_day_temperature]
)
def test_timeline_queries_do_not_shuffle_by_area_alone(spark, sample_dir, query):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", get_query_plan(query(spark, sample_dir))
    )
    assert shuffle_keys and all("," in keys for keys in shuffle_keys)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = readings(spark, *[reading("Busy", at(i / 1000), id=i) for i in range(5000)])
    table = get_curated_table(spark, str(tmp_path / "curated"))
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        table.append(df)
    assert len(list_data_files(table.folder)) > 1


def test_join_skewed_aggregate_splits_hot_key_across_tasks(spark):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS text"
    )
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    with overriding(spark, scaled_down_conf):
        joined_df = join_skewed_aggregate(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 30_000
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    ("key", "days", "is_packed"), [(-7, 2, True), (2**50, 2, False), (7, 300, False)]
)
def test_join_linked_tables_shuffles_each_table_once_unless_ids_are_hashed(
    spark, tmp_path, monkeypatch, key, days, is_packed
):
    def capture_plan(df, _label):
        plans.append(get_query_plan(df))
        return df

    plans = []
    nested_rows = [
        (key, [[[day, 1], [2]] for day in range(days)]),
        (3, [None, [[5], None]]),
        (4, []),
    ]
    relationalized = relationalize(
        frame(spark, nested_rows, "key bigint, days array<array<array<int>>>"), "key"
    )
    tables = write_linked_tables(relationalized.values(), str(tmp_path))
    columns = ["key", "days.index", "days.val.val.val"]
    monkeypatch.setattr("stratiform.operators.relationalize.materialize", capture_plan)
    assert row_counts(join_linked_tables(tables, columns=columns)) == row_counts(
        join_linked_tables(tables), *[f"`{name}`" for name in columns]
    )
    assert [plan.count("Exchange") for plan in plans] == (
        [len(tables)] if is_packed else []
    )


def test_write_forecasts_does_not_sort(spark, tmp_path):
    days = [
        make_forecast_day(date)
        for date in ("2024-03-04", "2024-03-03", "never", "2024-03-04")
    ]
    table = write_forecasts(
        documents(spark, document(1, weather=days)), str(tmp_path / "forecasts")
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert (
        "InsertIntoHadoopFsRelationCommand" in plan
        and "valid_at" in plan
        and "Sort" not in plan
    )
    assert table.read().count() == 8 and len(list_data_files(table.folder)) == 3
