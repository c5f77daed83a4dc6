"""Tests for adopting a folder with one file per fetch without listing it in a single process. Bodies are synthetic."""

from pyspark.sql.streaming import StreamingQuery

from stratiform.streaming.landed import ExternalFolderCuration, adopt
from tests.builders import row_counts, body


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)


def test_ingests_each_file_once_without_tracking_it_in_checkpoint(
    spark, database, tmp_path
):
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    name = "2024-03-02T12:00:00Z.json"
    ignored_files = {
        f"b/_tmp/{name}": body(),
        "b/.hidden.json": body(),
        "b/notes.txt": body(),
    }
    write_files(
        landing,
        {
            f"b/O'Hara 100%/{name}": body(),
            "top.json": body("Top"),
            "b/empty.json": "",
            **ignored_files,
        },
    )
    adopt(spark, database, str(landing), str(output))
    key_counts = row_counts(
        spark.table(f"{database}.raw_documents"), "_landing.bucket", "_landing.path"
    )
    assert key_counts == {("b", f"O'Hara 100%/{name}"): 1, ("", "top.json"): 1}

    write_files(landing, {f"c/{name}": body("Westwick")})
    for _ in range(2):
        job = adopt(spark, database, str(landing), str(output))
    assert row_counts(job.result(), "areaName") == {
        ("Eastwick",): 1,
        ("Top",): 1,
        ("Westwick",): 1,
    }
    assert row_counts(job.unreadable()) == {("b", "empty.json"): 1}
    checkpoint_entries = [
        entry.read_text()
        for entry in (output / "checkpoint" / "sources" / "0").glob("[0-9]*")
    ]
    assert len(checkpoint_entries) == 2 and not any(
        ".json" in entry for entry in checkpoint_entries
    )


def test_running_job_discovers_late_arriving_files(
    spark, database, tmp_path, monkeypatch
):
    pending_batches = [{"b/late.json": body()}]

    def fake_await_termination(query, _timeout=None):
        if pending_batches:
            write_files(tmp_path / "landing", pending_batches.pop())
            return False
        # The first call may return after a trigger that started before the file listing was stored.
        for _ in range(2):
            query.processAllAvailable()
        return True

    monkeypatch.setattr(StreamingQuery, "awaitTermination", fake_await_termination)
    job = ExternalFolderCuration(
        spark, str(tmp_path / "out"), database, str(tmp_path / "landing")
    )
    job.run("1 second")
    assert row_counts(job.result(), "path") == {("late.json",): 1}
