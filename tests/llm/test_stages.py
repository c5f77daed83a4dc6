"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratiform.llm.stages import apply_stages, run_stages
from stratiform.sources.storage import exists, materialize
from tests.builders import SimulatedFailure
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.llm.test_tokens import ids_of


def test_every_stage_transforms_its_input(spark, tmp_path):
    clean_rows = make_document_rows(45)
    base = generate_text("base", 300)
    boilerplate = generate_text("notice", 70)
    texts = [None, "12 345", base, base, replace_random_words(base, 1, 2)]
    texts += [
        f"{boilerplate}\n{generate_text('a', 90)}",
        f"{generate_text('b', 90)}\t{boilerplate}",
    ]
    injected_rows = [(100 + i, text, "en", "web") for i, text in enumerate(texts)]
    docs = documents(
        spark,
        [
            *clean_rows,
            *injected_rows,
            clean_rows[0],
            (None, generate_text("nameless", 40), None, None),
        ],
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs.append(docs)
            return stage(spark, docs, data_dir)

        return wrapper

    pieces = run_stages(
        spark,
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        str(tmp_path),
    )
    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    raw, language_filtered, deduplicated, spans_removed, mixed = (
        Counter(df.collect()) for df in stage_inputs
    )
    assert sorted(row.doc_id for row in raw - language_filtered) == [100, 101]
    assert sorted(row.doc_id for row in language_filtered - deduplicated) == [
        0,
        103,
        104,
    ]
    assert [
        (row.doc_id, row.text, row.n_chars) for row in spans_removed - deduplicated
    ] == [(106, f"{generate_text('b', 90)}\t", len(generate_text("b", 90)) + 1)]
    assert set(mixed) < set(spans_removed) and max(mixed.values()) > 1
    packed_counts = Counter()
    for piece in pieces.collect():
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        row.doc_id: count * len(ids_of(row.text)) for row, count in mixed.items()
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "stage",
    [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES[:-1]],
)
def test_stage_preserves_extra_columns_of_any_type(spark, stage):
    extra_columns = {
        "crawled_at": "timestamp'2024-03-10 12:30:00.123456'",
        "seen": "array(named_struct('at', timestamp'2024-11-03 01:30:00', 'day', date'2024-11-03'))",
        "local_time": "timestamp_ntz'2024-03-10 02:30:00'",
        "headers": "map('type', array('text', null))",
        "payload": "parse_json('[1, true]')",
        "price": "12.50",
        "age": "interval 3 days",
        "nothing": "null",
    }
    docs = documents(spark, make_document_rows(6, ["web"])).withColumns(
        {name: F.expr(sql) for name, sql in extra_columns.items()}
    )
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert sorted(result.toJSON().collect()) == sorted(docs.toJSON().collect())


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    scratch_files = []

    def double_ids(spark, docs, data_dir):
        doubled_df = materialize(docs.withColumn("id", 2 * F.col("id")), "doubled")
        scratch_files.append(doubled_df.inputFiles()[0])
        return doubled_df

    def fail(spark, docs, data_dir):
        raise SimulatedFailure

    docs = spark.range(1, 3, numPartitions=1)
    output_dir = str(tmp_path)
    with pytest.raises(SimulatedFailure):
        apply_stages(docs, [("first", double_ids), ("second", fail)], output_dir)
    result_path = apply_stages(
        docs, [("first", fail), ("second", double_ids)], output_dir
    )
    assert sorted(row.id for row in spark.read.parquet(result_path).collect()) == [4, 8]
    assert [exists(spark, path) for path in scratch_files] == [False, False]
    with pytest.raises(ValueError, match="cannot go on"):
        apply_stages(docs, [("other", double_ids), ("second", double_ids)], output_dir)
