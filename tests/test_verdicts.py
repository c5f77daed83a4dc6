"""Tests that strict curation parses each numeric field only if a document has unusual number formats. Invalid values are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from stratiform.plans import curate
from tests.builders import area, row_counts, document, documents


def test_simple_and_null_numbers_pass_validation_without_parsing(spark, monkeypatch):
    monkeypatch.setattr(curate, "parse_as", lambda text, _: F.raise_error(text))
    raw_df = documents(spark, document(1), document(2, temp_C="-3.25", humidity=None))
    assert row_counts(raw_df.select(curate.verdict())) == {("ok",): 2}


def test_unusual_numbers_are_validated_against_their_data_types(spark):
    valid_values = ["999999999.9", "2147483647", " 7 ", "+1", "1e2", ".5", "1."]
    invalid_values = ["2147483648", "", "1,2", ",", "-", "1\n", "٣", "NaN"]
    rows = [
        document(doc_id, temp_C=value)
        for doc_id, value in enumerate(valid_values + invalid_values)
    ]
    rows.append(
        document(len(rows), nearest_area=[area(latitude="1,2", longitude=None)])
    )
    expected = Counter(
        (doc_id, "ok" if doc_id < len(valid_values) else "bad_number")
        for doc_id in range(len(rows))
    )
    assert (
        row_counts(documents(spark, *rows).select("document_id", curate.verdict()))
        == expected
    )
