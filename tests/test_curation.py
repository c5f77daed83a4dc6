"""Tests for what curation and the curated table's maintenance jobs write and leave unchanged."""

from collections import Counter
from datetime import date, datetime

import pytest
from stratiform.plans.curate import curate, curate_strictly
from stratiform.plans.documents import curated_rows
from stratiform.plans.increments import IncrementalCuration
from stratiform.plans.reshape import archive_pruned_documents
from stratiform.schemas import CURATED
from stratiform.sources.curated import get_curated_table
from stratiform.sources.partitioned import PartitionedTable
from tests.builders import (
    NOON,
    SimulatedFailure,
    area,
    at,
    row_counts,
    list_data_files,
    document,
    documents,
    reading,
    readings,
    stop,
    values,
)


@pytest.fixture
def table(spark, tmp_path):
    return get_curated_table(spark, str(tmp_path / "curated"))


def files_of(table, area_name):
    return {
        path
        for path in list_data_files(table.folder)
        if path.startswith(f"areaName={area_name}/")
    }


def test_simple_document_produces_one_typed_row(spark):
    curated_df = curated_rows(documents(spark, document(0)))
    assert curated_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CURATED
    ]
    assert [row.asDict() for row in curated_df.collect()] == [reading(id=0)]


def test_explodes_arrays_and_assigns_one_id_per_area_element(spark):
    areas = [area(region=values("North", "South")), area()]
    raw_df = documents(
        spark,
        document(1, weatherDesc=values("Mist", "Rain"), nearest_area=areas),
        document(2),
        document(3, weatherDesc=[]),
        document(4, nearest_area=None),
    )
    expected = {
        (256, 0, "North"): 2,
        (256, 1, "South"): 2,
        (257, 0, "Lowlands"): 2,
        (512, 0, "Lowlands"): 1,
    }
    assert row_counts(curated_rows(raw_df), "id", "index", "region") == expected


def test_document_is_either_fully_curated_or_fully_quarantined(spark, table, tmp_path):
    invalid_documents = [document(2, temp_C="N/A"), document(3, "")]
    curate_strictly(
        documents(spark, document(1, temp_C=None), *invalid_documents),
        table.folder,
        str(tmp_path / "quarantine"),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).orderBy(
        "document_id"
    )
    assert row_counts(table.read(), "id") == Counter([(256,)])
    assert row_counts(quarantine_df, "document_id", "verdict") == Counter(
        [(2, "bad_number"), (3, "no_name")]
    )
    assert (
        quarantine_df.drop("verdict").collect()
        == documents(spark, *invalid_documents).collect()
    )


def test_pruned_archive_produces_same_curated_rows(spark, tmp_path):
    raw_df = documents(
        spark,
        document(1),
        document(2, "Westwick", nearest_area=[None, area(), area("Northwick")]),
    )
    assert row_counts(
        curated_rows(archive_pruned_documents(raw_df, str(tmp_path / "archive")).read())
    ) == row_counts(curated_rows(raw_df))


def test_retry_of_failed_incremental_run_adds_no_duplicates(
    spark, table, tmp_path, monkeypatch
):
    def append_then_fail(self, df):
        original_append(self, df)
        if self.folder == table.folder:
            raise SimulatedFailure

    original_append = PartitionedTable.append
    raw_df = documents(
        spark,
        document(1),
        document(
            2, weatherDesc=values("Mist", "Mist"), landed_at=datetime(2024, 3, 3, 3)
        ),
        document(3, landed_at=datetime(2024, 3, 4, 4)),
    )
    curation = IncrementalCuration(table, str(tmp_path / "progress"))
    curation.run(raw_df, date(2024, 3, 3))
    first_run_files = list_data_files(table.folder)
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(PartitionedTable, "append", append_then_fail)
        curation.run(raw_df, date(2024, 3, 4))
    curation.catch_up(raw_df, now=datetime(2024, 3, 5, 2))

    assert row_counts(table.read(), "id") == {(256,): 1, (512,): 2}
    assert first_run_files < list_data_files(table.folder)
    history = row_counts(curation.history(), "run_date", "rows_added", "rows_total")
    assert history == Counter([(date(2024, 3, 3), 1, 1), (date(2024, 3, 4), 2, 3)])


def test_catch_up_flattens_backlog_once_for_all_runs(
    spark, table, tmp_path, monkeypatch, capsys
):
    def explain_and_append(self, df):
        df.explain()
        append_calls.append(
            (self.folder == table.folder, "Generate" in capsys.readouterr().out)
        )
        original_append(self, df)

    append_calls = []
    original_append = PartitionedTable.append
    monkeypatch.setattr(PartitionedTable, "append", explain_and_append)
    raw_df = documents(
        spark, *[document(day, landed_at=at(24 * day)) for day in range(3)]
    )
    IncrementalCuration(table, str(tmp_path / "progress")).catch_up(raw_df)
    assert [
        has_explode
        for is_curated_write, has_explode in append_calls
        if is_curated_write
    ] == [False] * 3
    assert sum(has_explode for _, has_explode in append_calls) == 1
    assert row_counts(table.read()) == row_counts(curated_rows(raw_df))


def test_incremental_runs_process_each_document_once_regardless_of_row_count(
    spark, table, tmp_path, monkeypatch
):
    areas = [None, area(region=values("North", "South")), area(country=[])]
    raw_df = documents(
        spark,
        document(1, weatherDesc=values("Mist", "Rain"), nearest_area=areas),
        *[document(2, weatherDesc=[None])] * 2,
        document(3, weatherDesc=[]),
        document(4, current_condition=None, nearest_area=None, landed_at=at(24)),
    )
    curation = IncrementalCuration(table, str(tmp_path / "progress"))
    curation.catch_up(raw_df)
    assert row_counts(table.read()) == row_counts(curated_rows(raw_df))
    assert row_counts(curation.history(), "run_date", "documents", "rows_added") == {
        (date(2024, 3, 3), 2, 6): 1
    }
    assert row_counts(curation._taken.read(), "document_id") == {
        (1,): 1,
        (2,): 2,
        (3,): 1,
        (4,): 1,
    }

    monkeypatch.setattr(IncrementalCuration, "_append", stop)
    curation.catch_up(raw_df)


def test_read_slices_lists_only_requested_date_partitions(spark, table):
    names = ("a/b", "{x,y}*", None)
    table.append(
        readings(
            spark,
            *[reading(name, time) for name in names for time in (NOON, at(24), None)],
        )
    )
    df = table.read_slices([NOON.date(), None, date(2020, 1, 1)])
    assert row_counts(df, "areaName") == {(name,): 2 for name in names}
    assert len(df.inputFiles()) == 6


def test_corrected_document_is_removed_from_quarantine(spark, table, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    curate_strictly(
        documents(spark, document(1), document(2, "Westwick", temp_C="N/A")),
        table.folder,
        quarantine_path,
    )
    curate_strictly(
        documents(spark, document(1, ""), document(2, "Westwick")),
        table.folder,
        quarantine_path,
    )
    assert row_counts(table.read(), "id") == {(512,): 1}
    assert row_counts(
        spark.read.parquet(quarantine_path), "document_id", "verdict"
    ) == {(1, "no_name"): 1}
