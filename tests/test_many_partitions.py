"""Tests that tables with many small partitions avoid per-partition overhead."""

import stat
from collections import Counter
from pathlib import Path

import pytest

from stratiform import session
from stratiform.sources import partitioned, storage
from stratiform.sources.curated import get_curated_table
from stratiform.streaming.job import read_file_stream
from stratiform.streaming.observations import ContinuousCuration
from tests.builders import (
    at,
    row_counts,
    list_data_files,
    document,
    documents,
    reading,
    readings,
    stop,
)


@pytest.fixture
def table(spark, tmp_path):
    return get_curated_table(spark, str(tmp_path / "curated"))


def make_daily_readings(spark, area_names, num_days):
    return readings(
        spark,
        *[
            reading(name, at(24 * day))
            for name in area_names
            for day in range(num_days)
        ],
    )


def count_child_page_faults(spark):
    """Return the page faults of the JVM's waited-for child processes, a proxy for how many it has spawned."""
    stat_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/stat")
    return int(stat_path.read_text().rpartition(")")[2].split()[8])


def test_append_uses_default_permissions_without_subprocess_per_partition(
    spark, table, tmp_path
):
    df = make_daily_readings(spark, ["Eastwick", "Westwick"], 30)
    initial_faults = count_child_page_faults(spark)
    df.write.partitionBy(*table.partition_by).parquet(str(tmp_path / "plain"))
    faults_before_append = count_child_page_faults(spark)
    table.append(df)
    assert (
        count_child_page_faults(spark) - faults_before_append
        <= (faults_before_append - initial_faults) / 10
    )

    def count_file_modes(folder):
        files = [Path(folder, name) for name in list_data_files(folder)]
        return Counter(
            stat.filemode(path.stat().st_mode)
            for file in files
            for path in (file, file.parent)
        )

    assert count_file_modes(table.folder) == count_file_modes(tmp_path / "plain")
    assert row_counts(table.read()) == row_counts(df)


def test_reads_partition_values_without_partition_discovery(spark, table):
    names = [
        "0412",
        "a+b c",
        "a+b/c=d: 100%",
        "%2F",
        "e\u0301\u00a0é",
        "{x,y}*?#",
        " ",
        None,
    ]
    df = make_daily_readings(spark, names, 2).union(
        readings(spark, reading("Undated", None))
    )
    table.append(df)
    Path(table.folder, "notes.txt").write_text("not the table's")
    scan = table.read()._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.relation().partitionSchema().isEmpty()
    assert row_counts(table.read()) == row_counts(df)


def test_cluster_read_packs_small_partitions_into_one_task(spark, table, monkeypatch):
    table.append(make_daily_readings(spark, ["Eastwick", "Westwick"], 40))
    monkeypatch.setattr(session, "is_single_machine", lambda _: False)
    cluster_session = session.apply_default_settings(spark.newSession())
    cluster_session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert (
        get_curated_table(cluster_session, table.folder).read().rdd.getNumPartitions()
        == 1
    )


def test_retires_local_partitions_without_jvm_call_per_partition(
    spark, tmp_path, monkeypatch
):
    table = get_curated_table(spark, f"file://{tmp_path}/curated")
    df = make_daily_readings(spark, ["a b%", "é", None], 2)
    table.append(df)
    partitions = table.partitions_of(df)
    with monkeypatch.context() as patched:
        patched.setattr(storage, "_locate", stop)
        assert table.retire(partitions) == partitions
    (retired_dir,) = (tmp_path / "curated" / "_retired").iterdir()
    assert table.read().isEmpty() and len(list_data_files(retired_dir)) == 6


def test_merges_schemas_across_all_folder_batches(spark, table, monkeypatch):
    df = make_daily_readings(spark, ["Eastwick"], 3)
    for day in range(3):
        extended_df = readings(spark, reading(time=at(24 * day))).selectExpr(
            "*", f"1 AS extra{day}"
        )
        get_curated_table(spark, table.folder, extended_df.schema).append(extended_df)
    monkeypatch.setattr(partitioned, "_FOLDERS_AT_ONCE", 2)
    assert table.widened(table.partitions_of(df)).schema.fieldNames()[-3:] == [
        "extra0",
        "extra1",
        "extra2",
    ]


def test_looks_up_local_partitions_without_jvm_call_per_partition(
    spark, tmp_path, monkeypatch
):
    table = get_curated_table(spark, f"file:{tmp_path}/curated")
    df = make_daily_readings(spark, ["a b%", "é", None], 1)
    table.append(df)
    existing = table.partitions_of(df)
    requested = table.partitions_of(
        make_daily_readings(spark, ["a b%", "é", None, "Absent"], 2)
    )
    monkeypatch.setattr(storage, "_locate", stop)
    assert table.stored_among(requested) == existing


def test_stream_subprocess_count_does_not_scale_with_partitions(spark, tmp_path):
    def measure_page_faults(num_areas):
        raw_df = documents(spark, *[document(n, f"Area {n}") for n in range(num_areas)])
        input_dir = str(tmp_path / f"in{num_areas}")
        raw_df.write.parquet(input_dir)
        job = ContinuousCuration(spark, str(tmp_path / f"job{num_areas}"))
        initial_faults = count_child_page_faults(spark)
        job.start(read_file_stream(spark, input_dir, raw_df.schema)).awaitTermination()
        assert len(row_counts(job.result(), "areaName")) == num_areas
        return count_child_page_faults(spark) - initial_faults

    assert measure_page_faults(60) <= 2 * measure_page_faults(1)
