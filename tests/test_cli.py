"""End-to-end CLI tests, from input files to output files."""

import json
import os
import shlex
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from stratiform.cli import main
from stratiform.sources.curated import get_curated_table
from tests.builders import (
    at,
    row_counts,
    body,
    document,
    documents,
    make_document_arrays,
    reading,
    readings,
    make_response,
    responses,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command in the test session, expanding ``~`` to ``tmp_path``."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_pipeline_from_file_import_to_query_result(spark, run, database, tmp_path):
    (tmp_path / "loose").mkdir()
    (tmp_path / "loose" / "2024-03-02T12:00:00Z.json").write_text(body("0412"))
    documents(
        spark, document(1, "0412", temp_C="23"), document(2, "0412", at(1))
    ).write.parquet(f"{tmp_path}/new")

    run("import-files --input ~/loose --landing ~/landing")
    run(f"daily --database {database} --landing ~/landing --output ~/daily")
    run("upsert --documents ~/new --curated ~/daily/curated --unkeyed ~/unkeyed")
    run("compact --curated ~/daily/curated --output ~/compacted")
    run(
        "sql --curated ~/compacted --statement 'SELECT areaName, temp_C, copies FROM observations' --output ~/answer"
    )
    assert row_counts(spark.read.parquet(f"{tmp_path}/answer")) == Counter(
        [("0412", 23, 1), ("0412", 20, 1)]
    )

    run(f"forecasts --documents table:{database}.raw_documents --output ~/forecasts")
    assert row_counts(
        spark.read.parquet(f"{tmp_path}/forecasts"), "valid_at"
    ) == Counter([(at(12),), (at(24),)])


def test_individual_steps_match_full_pipeline(spark, run, odd_dir, database, tmp_path):
    responses_path = f"{odd_dir}/fetch_responses.parquet"
    run(
        f"ingest --responses {responses_path} --database {database} --landing ~/landing --output ~/daily"
    )
    run(f"crawl-raw --database {database} --landing ~/landing --table raw")
    run(f"curate --database {database} --table raw --output ~/curated")
    run(f"crawl-curated --database {database} --curated ~/curated --table stepwise")
    assert (
        row_counts(spark.table(f"{database}.stepwise"))
        == row_counts(spark.table(f"{database}.observations"))
        != {}
    )


def test_other_batch_commands_write_output(spark, run, odd_dir, tmp_path):
    documents(spark, document(1), document(2, temp_C="--")).write.parquet(
        f"{tmp_path}/raw"
    )
    run(
        f"plan --feeds {odd_dir}/feeds.parquet --start 2024-03-02 --end 2024-03-02T13:00 --output ~/plan"
    )
    run("split --documents ~/raw --output ~/linked")
    run(
        "curate-strictly --documents ~/raw --output ~/curated --quarantine ~/quarantine"
    )
    run("backfill --documents ~/quarantine --curated ~/curated")
    run("increment --documents ~/raw --curated ~/incremental")
    for folder in ("plan", "linked/root", "curated", "incremental"):
        assert spark.read.parquet(f"{tmp_path}/{folder}").count() == 2


def test_stream_reads_json_files(spark, run, tmp_path):
    documents(spark, document(1, time=at(1)), document(2)).write.json(
        f"{tmp_path}/inbox"
    )
    run(
        "stream --job latest-conditions --input ~/inbox --format json --output ~/latest"
    )
    assert row_counts(
        spark.read.parquet(f"{tmp_path}/latest/conditions"), "document_id"
    ) == {(1,): 1}


def test_stream_reads_landing_zone_incrementally(spark, run, odd_dir, tmp_path):
    for hour, contents in enumerate(
        [
            [body(), "<html>"],
            [body(), json.dumps(make_document_arrays("Westwick"), indent=2)],
        ]
    ):
        response_rows = [
            make_response(2 * hour + i, text, at(hour + i / 2))
            for i, text in enumerate(contents)
        ]
        responses(spark, *response_rows).write.parquet(f"{tmp_path}/log", "append")
        run(
            f"land --responses ~/log --feeds {odd_dir}/feeds.parquet --landing ~/landing"
        )
        run("stream --job curate --input ~/landing --output ~/out")
    assert row_counts(spark.read.parquet(f"{tmp_path}/out/curated"), "id") == Counter(
        [(0,), (512,), (768,)]
    )
    assert row_counts(
        spark.read.parquet(f"{tmp_path}/out/unreadable/objects"), "content"
    ) == {("<html>",): 1}


def test_adopt_curates_external_folder_in_place(spark, run, database, tmp_path):
    bucket = tmp_path / "the fetcher's" / "a+b %41"
    (bucket / "raw").mkdir(parents=True)

    def write_raw_file(hour, content):
        (bucket / f"raw/2024-03-02T{hour}:00:00Z.json").write_text(content)
        return f"raw/2024-03-02T{hour}:00:00Z.json"

    command = f'adopt --database {database} --input "~/the fetcher\'s" --output ~/out'
    first_key = write_raw_file(10, body())
    empty_key = write_raw_file(11, "")
    run(command)
    duplicate_key = write_raw_file(12, body())
    indented_key = write_raw_file(13, json.dumps(make_document_arrays(None), indent=2))
    os.utime(bucket / duplicate_key, (0, 0))
    run(command)
    run(command)

    expected = [
        (first_key, 256, "Eastwick"),
        (duplicate_key, 768, "Eastwick"),
        (indented_key, 1024, None),
    ]
    actual = row_counts(
        spark.table(f"{database}.observations"), "bucket", "path", "id", "areaName"
    )
    assert actual == Counter((bucket.name, *row) for row in expected)
    assert row_counts(
        spark.read.parquet(f"{tmp_path}/out/files").filter("NOT readable"), "path"
    ) == {(empty_key,): 1}
    raw_df = spark.sql(
        f"SELECT _landing.path, current_condition[0].temp_C FROM {database}.raw_documents"
    )
    assert (first_key, "20") in row_counts(raw_df)


def test_stream_rejects_documents_without_id(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "noon.json").write_text(body())
    with pytest.raises(StreamingQueryException, match="use the command 'adopt'"):
        run("stream --job curate --input ~/inbox --format json --output ~/out")


def test_lists_and_runs_named_queries(run, odd_dir, capsys):
    run("queries")
    assert "wind_rose" in capsys.readouterr().out
    run(f"query --name landing_storage_report --tables {odd_dir}")
    assert "reclaimable_bytes" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "query --name nothing --tables ~",
        "stream --job route-responses --input ~ --output ~/out",
        "daily --database weather",
        "--conf novalue queries",
    ],
)
def test_invalid_command_exits_with_error(run, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code


def test_area_filter_prunes_other_partitions(spark, run, tmp_path):
    names = ["0412", "a/b*", "x" * 300]
    get_curated_table(spark, f"{tmp_path}/curated").append(
        readings(spark, *map(reading, [*names, "Other"]))
    )
    (other_area_file,) = (tmp_path / "curated" / "areaName=Other").rglob("*.parquet")
    other_area_file.write_text("Damaged for this test: opening the file would fail.")

    sql_command = (
        "sql --curated ~/curated --statement 'SELECT areaName FROM observations'"
    )
    run(f"{sql_command} --output ~/some --areas Nowhere {' '.join(names)}")
    assert row_counts(spark.read.parquet(f"{tmp_path}/some")) == {
        (name,): 1 for name in names
    }
    run(f"{sql_command} --output ~/none --areas Nowhere")
    assert spark.read.parquet(f"{tmp_path}/none").isEmpty()
