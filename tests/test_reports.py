"""Tests for reports, using synthetic datasets small enough to verify by hand."""

import json
from collections import Counter

import pytest

from stratiform.analytics.audits import audit_times
from stratiform.analytics.buckets import find_missing_objects, summarize_bucket_storage
from stratiform.analytics.forecasts import score_rain_probabilities
from stratiform.analytics.sketches import write_sample
from stratiform.analytics.spatial import impute_from_neighbours
from tests.builders import (
    NOON,
    at,
    row_counts,
    document,
    documents,
    make_forecast_day,
    frame,
    make_document_arrays,
    reading,
    readings,
)


@pytest.fixture
def versions(spark):
    """Versions of an overwritten, a deleted and an empty object in consecutive hours. A None size is a delete marker."""
    version_history = [(0, 10), (0, 30), (1, 200), (1, None), (2, 0)]
    rows = [
        (
            version_id,
            "weather",
            f"raw/{at(hour):%Y-%m-%dT%H:%M:%SZ}.json",
            at(5),
            size,
            size is None,
        )
        for version_id, (hour, size) in enumerate(version_history)
    ]
    columns = "version_id long, bucket string, object_key string, modified_at timestamp_ntz, size_bytes long"
    return frame(spark, rows, f"{columns}, is_delete_marker boolean")


def test_summarize_bucket_storage(versions):
    assert [row.asDict() for row in summarize_bucket_storage(versions).collect()] == [
        {
            "bucket": "weather",
            "live_objects": 2,
            "deleted_objects": 1,
            "versions": 5,
            "live_bytes": 30,
            "reclaimable_bytes": 210,
        }
    ]


def test_find_missing_objects(spark, versions):
    columns = "feed_id long, location string, bucket string, raw_path string, deployed_at timestamp_ntz"
    feeds_df = frame(
        spark,
        [(1, "Eastwick", "weather", "raw", NOON, at(4))],
        f"{columns}, retired_at timestamp_ntz",
    )
    assert row_counts(
        find_missing_objects(feeds_df, versions, at(-5), at(9)),
        "event_time",
        "state",
        "restorable",
    ) == Counter(
        [
            ("2024-03-02T13:00:00Z", "deleted", True),
            ("2024-03-02T14:00:00Z", "empty", False),
            ("2024-03-02T15:00:00Z", "absent", False),
        ]
    )


def test_audit_times_allows_for_any_time_zone_offset(spark):
    parseable_docs = [
        document(hour, time=at(hour), fetched_at=NOON)
        for hour in (-37, -36, 0, 14, 15, 16)
    ]
    unparseable_docs = [
        document(100, localObsDateTime=None),
        document(101, localObsDateTime="noon"),
    ]
    (result,) = audit_times(
        documents(spark, *parseable_docs, *unparseable_docs)
    ).collect()
    assert (
        result.credible,
        result.in_future,
        result.outdated,
        result.missing,
        result.unreadable,
    ) == (3, 2, 1, 1, 1)


def test_rain_probabilities_are_scored_against_observed_rain(spark):
    # All three slots forecast a 30% chance of rain. The first had rain, the second was dry, the third has no observation.
    forecast = [make_forecast_day("2024-03-02", ["1200", "1500", "1800"])]
    raw_docs = [
        document(1, precipMM="0.4", weather=forecast),
        document(2, time=at(3.5), weather=forecast),
    ]
    (result,) = score_rain_probabilities(documents(spark, *raw_docs)).collect()
    assert tuple(result) == pytest.approx((0, 30, 2, 0.3, 0.5, (0.7**2 + 0.3**2) / 2))


def test_gaps_are_imputed_from_nearest_area_with_a_reading(spark):
    history_df = readings(
        spark,
        *[reading("Eastwick", at(hour)) for hour in (0, 4)],
        reading("Near", at(1), latitude=10.6, temp_C=1),
        *[reading("Further", at(hour), latitude=10.7, temp_C=2) for hour in (1, 2)],
        reading("Too far", at(3), latitude=11.5, temp_C=3),
    )
    result = sorted(map(tuple, impute_from_neighbours(history_df).collect()))
    assert result == [
        ("Eastwick", at(1), 1, "Near", pytest.approx(11.12, abs=0.01)),
        ("Eastwick", at(2), 2, "Further", pytest.approx(22.24, abs=0.01)),
    ]


def test_write_sample_writes_complete_documents(spark, tmp_path):
    raw_df = documents(
        spark, *[document(doc_id, f"Area {doc_id}") for doc_id in range(8)]
    )
    sampled_ids = {
        row.document_id
        for row in write_sample(
            raw_df, str(tmp_path / "sample"), per_stratum=3
        ).collect()
    }
    lines = [
        line
        for path in (tmp_path / "sample").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    written_docs = {
        record["document_id"]: {name: record[name] for name in make_document_arrays()}
        for record in map(json.loads, lines)
    }
    assert len(sampled_ids) == 3
    assert written_docs == {
        doc_id: make_document_arrays(f"Area {doc_id}") for doc_id in sampled_ids
    }
