"""Tests that partitioned table writes can be rerun or interrupted at any point without losing or duplicating rows."""

import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stratiform.schemas import BIGINT, TEXT, build_struct
from stratiform.sources import storage
from stratiform.sources.partitioned import PartitionedTable
from tests.builders import SimulatedFailure, row_counts, list_data_files, frame, stop

SCHEMA = build_struct(amount=BIGINT, part=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ("part",))


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, records, SCHEMA)


def add_up(entries):
    return entries.groupBy("part").agg(F.sum("amount").alias("amount"))


def test_unwritten_table_reads_as_empty(table):
    assert table.read().columns == ["amount", "part"]
    assert table.read().isEmpty()


def test_read_slices_handles_special_partition_values(table, rows):
    partition_values = ["0412", "a/b=c: 100%", "[x]*", None]
    table.append(rows(*enumerate([*partition_values, "other"])))
    assert row_counts(table.read_slices([*partition_values, "absent"])) == Counter(
        enumerate(partition_values)
    )


def test_append_unseen_skips_existing_rows(table, rows):
    table.append_unseen(rows((1, "a"), (None, None)), ["amount"])
    table.append_unseen(rows((1, "a"), (None, None), (2, "a")), ["amount"])
    assert row_counts(table.read()) == Counter([(1, "a"), (2, "a"), (None, None)])


def test_overwrite_retires_stale_partitions_and_preserves_unmanaged_files(
    spark, table, rows, caplog
):
    table.overwrite(rows((1, "a"), (2, "b %"), (3, None)))
    rows((9, "foreign")).write.parquet(table.folder, "append", ["part"])
    unmanaged_files = [
        Path(table.folder, "_notes.txt"),
        Path(table.folder, "part=b %25", "_notes.txt"),
    ]
    for path in unmanaged_files:
        path.write_text("not the table's")

    assert table.overwrite(rows((4, "a"))) == [
        "part=__HIVE_DEFAULT_PARTITION__",
        "part=b %25",
    ]
    assert "retired 2 partitions" in caplog.text
    assert table.overwrite(rows((5, "a"))) == []
    assert row_counts(table.read()) == Counter([(5, "a"), (9, "foreign")])
    assert all(path.exists() for path in unmanaged_files)
    (retired_dir,) = Path(table.folder, "_retired").iterdir()
    assert row_counts(
        spark.read.parquet(str(retired_dir)), "amount", "part"
    ) == Counter([(2, "b %"), (3, None)])


def test_overwrite_retires_partitions_from_interrupted_overwrite(
    table, rows, monkeypatch
):
    table.overwrite(rows((1, "a")))
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(PartitionedTable, "retire", stop)
        table.overwrite(rows((2, "b")))
    table.overwrite(rows())
    assert table.read().isEmpty()


def test_recover_retires_partition_emptied_by_interrupted_rewrite(
    table, rows, monkeypatch
):
    table.append(rows((1, "a"), (2, "b")))
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(PartitionedTable, "retire", stop)
        table.rewrite_partitions(rows((3, "a")), replacing=table.read())
    table.recover()
    assert row_counts(table.read()) == Counter([(3, "a")])


def test_releasing_scratch_deletes_only_directories_created_in_context(spark, rows):
    outer_df = storage.materialize(rows((1, "a")), "before")
    with storage.releasing_scratch():
        inner_files = storage.materialize(outer_df, "inside").inputFiles()
    assert inner_files and not any(storage.exists(spark, path) for path in inner_files)
    assert outer_df.count() == 1


def test_merge_interrupted_during_partition_swap_is_applied_exactly_once(
    table, rows, monkeypatch
):
    table.append(rows((1, "a"), (2, "b")))
    untouched_files = {
        path for path in list_data_files(table.folder) if path.startswith("part=b")
    }
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(PartitionedTable, "overwrite_partitions", stop)
        table.merge(rows((10, "a")), add_up, "first")
    # Simulate the worst-case failure: the old partition is deleted but its replacement is not yet in place.
    shutil.rmtree(Path(table.folder, "part=a"))
    table.merge(rows((10, "a")), add_up, "first")
    assert row_counts(table.read()) == Counter([(11, "a"), (2, "b")])
    assert untouched_files < list_data_files(table.folder)


def test_overwrite_discards_task_output_from_killed_write(table, rows):
    committed_task_dir = f"{table.folder}/_temporary/0/task_202403020000_0001_m_000000"
    rows((1, "a")).write.partitionBy("part").parquet(committed_task_dir)
    table.overwrite(rows((1, "a"), (2, "b")))
    table.append(rows((3, "c")))
    assert row_counts(table.read()) == Counter([(1, "a"), (2, "b"), (3, "c")])


def test_scratch_root_on_cluster_requires_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        storage.get_scratch_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_scratch_root(mock_cluster_session({}))
