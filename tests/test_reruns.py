"""Tests that a full rerun overwrites only the partitions whose stored rows differ from the new data."""

from collections import Counter
from pathlib import Path

import pytest

from stratiform.sources.curated import get_curated_table
from tests.builders import row_counts, list_data_files, reading, readings


@pytest.fixture
def table(spark, tmp_path):
    return get_curated_table(spark, str(tmp_path / "curated"))


def test_rerun_overwrites_only_changed_partitions(spark, table):
    unchanged_rows = [
        *map(reading, ["Same", "Same", "a/b 100%", "x" * 300, None, ""]),
        reading("Same", None, temp_C=None),
    ]
    old_rows = [
        *map(reading, ["Changed", "Changed fewer", "Changed fewer", "Changed more"])
    ]
    new_rows = [
        reading("Changed", temp_C=None),
        *map(reading, ["Changed fewer", "Changed more", "Changed more"]),
    ]
    table.overwrite(
        readings(
            spark, *unchanged_rows, *old_rows, reading("Changed sign", latitude=0.0)
        )
    )
    original_files = list_data_files(table.folder)
    rerun_df = readings(
        spark,
        reading("Changed sign", latitude=-0.0),
        *new_rows,
        *reversed(unchanged_rows),
    )
    assert table.overwrite(rerun_df) == []
    assert original_files & list_data_files(table.folder) == {
        file for file in original_files if "Changed" not in file
    }
    assert row_counts(table.read()) == row_counts(
        rerun_df.replace("", None, "areaName")
    )


def test_rerun_restores_partitions_modified_between_runs(spark, table):
    def get_data_file(area_name):
        (file,) = Path(table.folder).glob(f"areaName={area_name}/*/part-*")
        return file

    df = readings(
        spark, *map(reading, ["Broken", "Doubled", "Lost", "Wider", "Split", "Split"])
    )
    table.overwrite(df)
    # These corruption scenarios are synthetic.
    get_data_file("Broken").write_text("no Parquet")
    for area_name in ("Lost", "Wider", "Split"):
        get_data_file(area_name).unlink()
    extra_column_df = readings(spark, reading("Wider")).selectExpr("*", "7 AS extra")
    extra_column_table = get_curated_table(spark, table.folder, extra_column_df.schema)
    extra_column_table.append(extra_column_df)
    for _ in range(2):
        table.append(readings(spark, reading("Doubled"), reading("Split")))
    table.overwrite(df)
    assert (
        row_counts(table.read()) == row_counts(df)
        and len(list_data_files(table.folder)) == 5
    )
    assert row_counts(extra_column_table.read(), "extra") == Counter({(None,): 6})
