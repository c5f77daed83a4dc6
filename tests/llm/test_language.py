"""Tests for language identification on held-out and mixed-language documents, and for Viterbi path optimality."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratiform.llm.language import (
    viterbi_spans,
    detect_language,
    filter_by_language_score,
    predicted_languages,
    train,
)
from stratiform.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_ROWS, row_counts, documents, generate_text

# Three synthetic languages: the generated text as is, with Latin letters substituted, and mapped to Cyrillic.
_LETTERS = "abdefgiklmnoprstuvwxz"
TRANSLATION_TABLES = {
    "aa": {},
    "bb": str.maketrans(_LETTERS, _LETTERS[3:] + _LETTERS[:3]),
    "cc": str.maketrans(_LETTERS, "абдефгиклмнопрстувшхз"),
}


def generate_language_text(language, seed, n_words):
    return generate_text(seed, n_words).translate(TRANSLATION_TABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, seed, 200), language)
        for language in TRANSLATION_TABLES
        for seed in range(8)
    ]
    return train(
        documents(
            spark,
            [
                *rows,
                (90, None, "aa"),
                (91, "12 34", "digits"),
                (92, "unlabelled", None),
            ],
        )
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", detect_language(model, F.col("text"))
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=5),
    st.integers(0, 10**6),
    st.integers(0, 6),
)
@settings(deadline=None)
def test_viterbi_path_is_optimal(lengths, seed, penalty):
    words = TokenizedTexts.of(pa.array(["w " * length for length in lengths]))
    scores = (
        np.random.default_rng(seed)
        .integers(-5, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    span_starts, labels = viterbi_spans(scores, words, penalty)
    path = np.repeat(labels, np.diff(span_starts, append=sum(lengths)))
    for start, end in pairwise(words.offsets):
        path_scores = {
            candidate: sum(
                scores[label, start + step] for step, label in enumerate(candidate)
            )
            - penalty * sum(left != right for left, right in pairwise(candidate))
            for candidate in product(range(3), repeat=end - start)
        }
        assert path_scores[tuple(path[start:end])] == max(path_scores.values())


def test_splits_mixed_language_text_into_spans(spark, model):
    mixed = " ".join(
        [
            generate_language_text("aa", "x", 30),
            generate_language_text("bb", "y", 70),
            generate_language_text("aa", "z", 20),
        ]
    )
    same_script = " ".join(
        [
            generate_language_text("aa", "x", 20),
            generate_language_text("bb", "y", 1),
            generate_language_text("aa", "z", 20),
        ]
    )
    other_script = " ".join(
        [
            generate_language_text("aa", "x", 20),
            generate_language_text("cc", "y", 1),
            generate_language_text("aa", "z", 20),
        ]
    )
    predictions = predict_languages(spark, model, [mixed, same_script, other_script])
    assert [list(map(tuple, prediction.spans)) for prediction in predictions] == [
        [(0, 30, "aa"), (30, 70, "bb"), (100, 20, "aa")],
        [(0, 41, "aa")],
        [(0, 20, "aa"), (20, 1, "cc"), (21, 20, "aa")],
    ]
    assert predictions[0].lang == "bb"
    assert predictions[0].score == pytest.approx(70 / 120, abs=0.08)


def test_texts_without_known_features_score_zero(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 🙂", "漢字"]
    )
    assert [(prediction.lang, prediction.score) for prediction in predictions] == [
        *[("und", 0)] * 4,
        ("aa", 0),
    ]


def test_edge_case_rows_get_a_prediction(spark, model):
    predictions = predict_languages(spark, model, [row[1] for row in EDGE_CASE_ROWS])
    assert all(0 <= prediction.score <= 1 for prediction in predictions)
    assert tuple(predictions[5].spans[0]) == (0, 30_000, "aa")
    assert predictions[8] == predictions[9]


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    expected_rows = [
        (1, generate_language_text("aa", "p", 40)),
        (None, generate_language_text("cc", "q", 40)),
        (None, generate_language_text("cc", "q", 40)),
    ]
    docs = documents(
        spark, [*expected_rows, (3, None), (4, "1234"), (5, "λόγος " * 30)]
    )
    assert row_counts(filter_by_language_score(docs, model)) == row_counts(
        documents(spark, expected_rows)
    )
    assert filter_by_language_score(documents(spark, []), model).count() == 0


def test_empty_training_set_predicts_undetermined(spark):
    (prediction,) = predict_languages(
        spark, train(documents(spark, [])), ["some words"]
    )
    assert (prediction.lang, prediction.score) == ("und", 0)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    labels = {
        doc_id: "aa" if zlib.crc32(str(doc_id).encode()) % 5 else "bb"
        for doc_id in range(40)
    }
    rows = [
        (doc_id, generate_language_text(language, doc_id, 50), language)
        for doc_id, language in labels.items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in predicted_languages(spark, str(tmp_path)).collect()
    } == {"aa"}


@pytest.mark.parametrize("stretch", [1, 2, 7, 256])
def test_spans_are_independent_of_chunk_size(stretch):
    words = TokenizedTexts.of(
        pa.array(["w " * count for count in (0, 3000, 1, 256, 257, 0, 14, 700)])
    )
    scores = (
        -np.random.default_rng(stretch)
        .integers(0, 7, (3, words.offsets[-1]))
        .astype(np.float32)
    )
    # All languages tie on these words, so the label must carry across them.
    scores[:, 1000:2000] = 0
    assert np.array_equal(
        viterbi_spans(scores, words, 12.0, stretch),
        viterbi_spans(scores, words, 12.0, 3000),
    )


def test_detects_language_switch_at_end_of_two_million_words():
    words = TokenizedTexts.of(pa.array(["w " * 2_000_000]))
    scores = np.zeros((2, 2_000_000), np.float32)
    scores[1, :-5], scores[0, -5:] = -1, -6
    assert [part.tolist() for part in viterbi_spans(scores, words, 12.0)] == [
        [0, 1_999_995],
        [0, 1],
    ]
