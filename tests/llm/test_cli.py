"""Tests for the corpus CLI, using file inputs and outputs. All texts and URLs are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratiform.llm.cli import main
from tests.llm.corpus import generate_text
from tests.llm.test_tokens import ids_of


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that writes input tables, runs a command and returns its stdout. ``~`` expands to ``tmp_path``."""

    def run_command(command, **tables):
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / name)
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out.strip()

    return run_command


def read_sorted_rows(path, *columns):
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_prepare_prints_output_directory(run):
    valid_text = " of the ".join(generate_text(seed, 8) for seed in range(10))
    docs = {"doc_id": [1, 2, 3], "text": [valid_text, "too short", None]}
    output_dir = run(
        "prepare --documents ~/docs --output ~/out --steps quality", docs=docs
    )
    assert read_sorted_rows(output_dir, "doc_id", "text") == [(1, valid_text)]
    assert (
        run("prepare --documents ~/docs --output ~/out --steps quality") == output_dir
    )
    with pytest.raises(SystemExit, match="last step"):
        run("prepare --documents ~/docs --output ~/other --steps packing quality")


def test_token_ids_looks_up_stored_tokens_by_doc_id(run):
    run(
        "tokenize --documents ~/docs --output ~/store",
        docs={"doc_id": [4, 9], "text": ["one", "Two words"]},
    )
    assert run("token-ids --store ~/store --doc-id 9").split() == [
        str(token) for token in ids_of("Two words")
    ]
    with pytest.raises(SystemExit, match="no document 5"):
        run("token-ids --store ~/store --doc-id 5")


def test_score(run, tmp_path):
    tables = {
        "docs": {"doc_id": [1], "text": ["a"]},
        "known": {"doc_id": [2], "text": ["a b b b"]},
    }
    run(
        "score --documents ~/docs --training ~/known --order 1 --output ~/out", **tables
    )
    assert read_sorted_rows(tmp_path / "out", "doc_id", "perplexity") == [
        (1, pytest.approx(4))
    ]


def test_judge_urls(run, tmp_path):
    pages = {"url": ["http://a.example/x", "http://b.example/x"]}
    rules = {"verdict": ["block"], "host": ["b.example"], "path": ["/"]}
    run(
        "judge-urls --pages ~/pages --rules ~/rules --output ~/out",
        pages=pages,
        rules=rules,
    )
    assert read_sorted_rows(tmp_path / "out", "host", "verdict") == [
        ("a.example", "allow"),
        ("b.example", "block"),
    ]


def test_search(run, tmp_path):
    vectors = {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.5, 0.25], [0.0, 1.0]]}
    run(
        "search --queries ~/vectors --candidates ~/vectors --k 1 --output ~/out",
        vectors=vectors,
    )
    assert read_sorted_rows(tmp_path / "out", "query_id", "vec_id", "score") == [
        (1, 2, 32768),
        (2, 1, 32768),
        (3, 2, 16384),
    ]
