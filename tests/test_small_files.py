"""Tests for writing, listing and reading a curated table's small files in executor tasks, using synthetic payloads."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from stratiform.plans.curate import curate_observations, curate_strictly
from stratiform.plans.documents import curated_rows
from stratiform.plans.increments import IncrementalCuration
from stratiform.plans.ledger import ingest_and_reconcile
from stratiform.session import overriding
from stratiform.sources import partitioned, small_files
from stratiform.sources.curated import get_curated_table
from stratiform.sources.partitioned import PartitionedTable
from tests.builders import (
    at,
    row_counts,
    body,
    list_data_files,
    document,
    documents,
    reading,
    readings,
    make_response,
    responses,
    stop,
)

EDGE_CASE_NAMES = [
    "0412",
    "a+b/c=d: 100%",
    "%2F",
    "é é",
    "{x,y}*?#",
    " ",
    "x" * 300,
    "a\x00b",
    None,
]


@pytest.fixture
def table(spark, tmp_path):
    return get_curated_table(spark, str(tmp_path / "100% curated"))


@pytest.fixture
def committed(monkeypatch):
    """Record the number of curated partitions in each write that uses Spark's single-threaded job commit."""
    partition_counts = []
    original_write = PartitionedTable._write

    def spy_write(self, df, mode):
        if "areaName" in self.partition_by:
            partition_counts.append(len(self.partitions_of(df)))
        original_write(self, df, mode)

    monkeypatch.setattr(PartitionedTable, "_write", spy_write)
    return partition_counts


def test_task_based_write_and_read_match_native_spark(
    spark, table, tmp_path, committed
):
    df = readings(
        spark,
        *[
            reading(name, time)
            for name in [*EDGE_CASE_NAMES, ""]
            for time in (datetime(999, 1, 2), None)
        ],
    )
    # Add a synthetic area name that is deliberately invalid UTF-8.
    df = df.unionByName(
        readings(spark, reading()).selectExpr(
            "* EXCEPT (areaName)", "string(X'61FF') areaName"
        )
    )
    table.append(df)
    assert committed == []
    native_table = replace(table, folder=str(tmp_path / "plain"))
    native_table._write(df, "append")
    for non_data_file in (
        "notes.txt",
        "areaName=0412/notes.txt",
        "areaName=0412/localObsDate=0999-01-02/_notes.txt",
    ):
        Path(table.folder, non_data_file).write_text("not the table's")
    actual_dirs, expected_dirs = (
        {Path(file).parent for file in list_data_files(tbl.folder)}
        for tbl in (table, native_table)
    )
    assert actual_dirs == expected_dirs and len(actual_dirs) == 19
    assert (
        row_counts(table.scan())
        == row_counts(table.read())
        == row_counts(native_table.scan())
        == row_counts(native_table.read())
    )
    assert row_counts(table.scan("localObsDate", "areaName")) == row_counts(
        native_table.read(), "localObsDate", "areaName"
    )


def test_file_spans_arrow_batches_until_row_limit(spark, table):
    df = readings(
        spark,
        *[reading(name, id=i) for name in ("Eastwick", "Westwick") for i in range(25)],
    )
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        replace(table, rows_per_file=10).append(df)
    assert sorted(
        row_counts(spark.read.parquet(table.folder), "_metadata.file_path").values()
    ) == [5, 5, 10, 10, 10, 10]
    assert row_counts(table.scan()) == row_counts(df)


def test_small_file_writes_are_distributed_across_tasks(spark, table):
    df = readings(spark, *[reading(f"Area {i}", id=i) for i in range(2000)])
    min_partition_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    cluster_conf = {
        min_partition_size_key: "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": "8",
    }
    with overriding(spark, cluster_conf):
        table.append(df)
        assert spark.conf.get(min_partition_size_key) == "1m"
    files_per_task = Counter(
        path.rpartition("-")[2] for path in list_data_files(table.folder)
    )
    assert files_per_task.total() == 2000 and max(files_per_task.values()) < 1000


def test_failed_append_leaves_no_data_files(spark, table):
    df = readings(spark, reading())
    failing_df = df.repartition(1).selectExpr(
        "bigint(raise_error(string(id))) AS id", "* EXCEPT (id)"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        replace(table, cluster_by=()).append(df.union(failing_df))
    assert not list_data_files(table.folder) and table.read().isEmpty()


def test_staged_file_commit_is_idempotent_and_raises_on_missing_file(tmp_path):
    (tmp_path / "part-1.parquet").touch()
    staged_batch, missing_batch = (
        pa.record_batch(
            {"partition": ["a=1"], "file": [f"{tmp_path}/part-{n}.parquet"]}
        )
        for n in (1, 2)
    )
    small_files._commit_staged_files(str(tmp_path), [staged_batch, staged_batch])
    assert list_data_files(tmp_path) == {"a=1/part-1.parquet"}
    with pytest.raises(FileNotFoundError):
        small_files._commit_staged_files(str(tmp_path), [missing_batch])


def test_rerun_overwrites_partitions_in_multiple_jobs(
    spark, table, committed, monkeypatch
):
    monkeypatch.setattr(partitioned, "_REPLACED_PER_JOB", 3)
    table.overwrite(readings(spark, *map(reading, EDGE_CASE_NAMES)))
    table.overwrite(
        readings(
            spark,
            *[
                reading(name, temp_C=-7)
                for name in [*EDGE_CASE_NAMES, "", "New", "New"]
            ],
        )
    )
    assert len(committed) == 3 and max(committed) < sum(committed) == len(
        EDGE_CASE_NAMES
    )
    assert row_counts(table.read(), "areaName", "temp_C") == Counter(
        (name, -7) for name in [*EDGE_CASE_NAMES, None, "New", "New"]
    )


def test_curate_observations_reads_output_without_driver_file_index(spark, tmp_path):
    raw_df = documents(spark, document(1, "Eastwick"), document(2, "Westwick"))
    raw_df.write.parquet(str(tmp_path / "raw_documents.parquet"))
    curated_df = curate_observations(spark, str(tmp_path))
    assert not any("areaName=" in path for path in curated_df.inputFiles())
    assert row_counts(curated_df) == row_counts(curated_rows(raw_df))


def fetches(spark, *names, first=0):
    return responses(
        spark,
        *[
            make_response(first + hour, body(name), at(hour))
            for hour, name in enumerate(names)
        ],
    )


def test_strict_curation_commits_valid_rows_in_tasks(spark, table, tmp_path, committed):
    raw_df = documents(spark, document(1, "Eastwick"), document(2, None))
    assert row_counts(
        curate_strictly(raw_df, table.folder, f"{tmp_path}/faulty")
    ) == Counter([(1, "ok", 1), (2, "no_name", 0)])
    assert row_counts(table.read(), "areaName") == {("Eastwick",): 1}
    assert committed == []


def test_daily_increments_commit_in_tasks_and_preserve_existing_files(
    spark, table, tmp_path, committed
):
    raw_df = documents(spark, document(1), document(2, landed_at=at(30)))
    IncrementalCuration(table, str(tmp_path / "progress")).catch_up(raw_df)
    assert (
        row_counts(table.read()) == row_counts(curated_rows(raw_df))
        and len(list_data_files(table.folder)) == 2
    )
    assert committed == []
