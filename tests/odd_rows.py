"""Synthetic edge-case rows for all input tables. The corrupted text is synthetic as well."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    MILD_WEATHER,
    NOON,
    area,
    at,
    body,
    condition,
    document,
    make_forecast_day,
    make_document_arrays,
    reading,
    make_response,
    values,
)

FIRST_ID = 10**9

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = (
    "0412",
    "a/b=c: 100%",
    "O'Hara ",
    "o'hara ",
    "Tromsø",
    "%41",
    "",
    None,
    "～",
    "\U0001f327",
)

# This local time falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

MALFORMED_OVERRIDES = (
    {},
    {"weatherDesc": []},
    {"weatherDesc": None},
    {"weatherDesc": [None, *values(" LIGHT rain ", None)]},
    {"current_condition": None},
    {"current_condition": []},
    {
        "current_condition": [
            None,
            condition(),
            condition(at(1), weatherDesc=[], temp_C="x"),
        ]
    },
    {"nearest_area": None},
    {
        "nearest_area": [
            None,
            area(region=[]),
            area("Westwick", region=[*values("North"), None]),
        ]
    },
    {
        "nearest_area": [
            area(
                areaName=values("Eastwick", "", "Eastwick"),
                country=values("Utopia", None),
            )
        ]
    },
    {
        "nearest_area": [
            area(latitude="1e39", longitude="NaN", population="9223372036854775807.9")
        ]
    },
    {"localObsDateTime": "2024-03-02 12:05 am"},
    {"localObsDateTime": "2024-03-02 13:15 PM"},
    {"localObsDateTime": "2024-02-30 1:15 PM"},
    {"localObsDateTime": "2024-03-09 1:15 PM"},
    {"localObsDateTime": "2023-03-02 1:15 PM"},
    {"localObsDateTime": None},
    {
        "temp_C": " -3.9 ",
        "humidity": "6.05e1",
        "pressureInches": "30.6",
        "precipMM": ".5",
    },
    {
        "temp_C": "",
        "humidity": "N/A",
        "pressure": "5000000000",
        "precipMM": "12,5",
        "uvIndex": None,
    },
    {"weather": None, "request": []},
    {
        "weather": [
            None,
            make_forecast_day("2024-02-30"),
            make_forecast_day("2024-03-02", ["2400", "960", "1130", "1130", "x"]),
        ]
    },
    {
        "weather": [
            make_forecast_day(hourly=[None]),
            make_forecast_day(maxtempC="99", hourly=None),
            make_forecast_day(maxtempC="2.7"),
        ]
    },
)


def _make_feeds() -> list[dict]:
    common_fields = {"location": " Eastwick  UT", "bucket": "odd", "raw_path": "raw"}
    periods = [
        (at(-0.5), None),
        (at(3), at(6)),
        (at(5), at(7.5)),
        (at(9), at(9)),
        (at(1000), None),
    ]
    return [
        {
            "feed_id": feed_id,
            **common_fields,
            "deployed_at": deployed_at,
            "retired_at": retired_at,
        }
        for feed_id, (deployed_at, retired_at) in enumerate(periods, start=9001)
    ]


def _make_documents() -> list[dict]:
    ids = count(FIRST_ID)
    return [
        *[
            document(next(ids), time=at(hour), **overrides)
            for hour, overrides in enumerate(MALFORMED_OVERRIDES, start=-10)
        ],
        *[
            document(next(ids), name, location=f"near {name}", feed_id=9002)
            for name in EDGE_CASE_NAMES
        ],
        # Two corrections with the same landed_at, and a document that arrives days late.
        *[document(next(ids), temp_C=temp, landed_at=at(40)) for temp in ("22", "23")],
        document(next(ids), time=at(3), pressure="1009", landed_at=at(60)),
        # Observations one day after the forecasts above: one inside the forecast range, one outside it.
        *[document(next(ids), time=at(24), temp_C=temp) for temp in ("24", "25")],
        document(next(ids), time=DST_GAP_TIME, landed_at=datetime(2024, 3, 5, 3)),
        document(next(ids), "Eastwick UT", location="Westwick"),
    ]


def _make_responses() -> list[dict]:
    drifted_document = {
        **make_document_arrays(
            temp_C=21.5, air={"pm": [1, 2.5], "by": {"grade": None}}
        ),
        "alerts": [[True]],
        "Request": {},
    }
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        "Unknown location",
        body()[:-9],
        body() + " trailing",
        body() * 2,
    ]
    contents = [
        *[body(**overrides) for overrides in MALFORMED_OVERRIDES],
        *[body(name) for name in EDGE_CASE_NAMES],
        *invalid_bodies,
        "{}",
        json.dumps(make_document_arrays("Tromsø"), indent=2, ensure_ascii=False),
        json.dumps(drifted_document),
    ]
    ids = count(FIRST_ID)
    rows = [
        make_response(next(ids), content, at(hour))
        for hour, content in enumerate(contents)
    ]
    return [
        *rows,
        *rows[-3:],
        # A retry with a tied timestamp, a manual run, an invalid event time and an unknown feed ID.
        make_response(next(ids), body(temp_C="25")),
        make_response(next(ids), body(), at(0.3)),
        make_response(next(ids), body(), event_time="2024-02-30T25:00:00Z"),
        make_response(next(ids), body(), feed_id=9999),
        # An outage spanning midnight, and successful fetches exactly at and just beyond the session gap.
        *[
            make_response(next(ids), error, at(hour), feed_id=9002, status=status)
            for hour, status, error in [
                (11, 503, "busy"),
                (11, None, None),
                (12, 500, '{"a": "é"}'),
                (40, None, ""),
            ]
        ],
        *[
            make_response(next(ids), "{}", at(hour), feed_id=9003)
            for hour in (11, 14, 15.51)
        ],
        make_response(next(ids), "{}", at(12.5), feed_id=9003, received_at=at(50)),
    ]


def _make_history() -> list[dict]:
    boundary_coords = [
        (-16.0, 179.9),
        (-16.0, -179.9),
        (-16.1, 180.0),
        (-16.1, 179.95),
        (-16.1, 179.95),
        (89.9, 0),
        (89.9, 180),
    ]
    heat_spell_start = datetime(2023, 12, 30, 15)
    return [
        *[reading(name, temp_C=35) for name in EDGE_CASE_NAMES],
        *[reading(id=row_id) for row_id in (3, 2, 2)],
        *[
            reading(id=row_id, precipMM=math.nan, temp_C=-999, windspeedKmph=2**31 - 1)
            for row_id in (5, 4)
        ],
        reading(time=None),
        reading(
            time=at(1),
            **dict.fromkeys(
                [*MILD_WEATHER, "region", "country", "latitude", "population"]
            ),
        ),
        reading("Misfiled", localObsDate=date(2024, 1, 1)),
        reading("0412", localObsDate=None),
        reading(time=DST_GAP_TIME, region="", index=1),
        *[
            reading("Stuck", at(hour), population=1200 + hour // 13)
            for hour in (8, 11, 14, 16, 20)
        ],
        *[
            reading(
                "Hot",
                heat_spell_start + timedelta(day),
                temp_C=30 + day % 2,
                latitude=0,
                longitude=0,
            )
            for day in range(4)
        ],
        *[
            reading(
                f"Edge {i}",
                at(hour),
                latitude=lat,
                longitude=lon,
                temp_C=i**2,
                precipMM=i % 3 / 2,
            )
            for i, (lat, lon) in enumerate(boundary_coords)
            for hour in (11, 12 + i % 2, 14)
        ],
    ]


def _make_object_versions() -> list[dict]:
    first_crawl = datetime(2024, 3, 4, 3)
    second_crawl = datetime(2024, 3, 5, 3)
    version_histories = [
        [(NOON, 10), (second_crawl, None)],
        [(first_crawl, 10), (first_crawl, 0)],
        [(NOON, 10), (first_crawl, None), (second_crawl, 30)],
        [
            (first_crawl + timedelta(hours=1), 10),
            (first_crawl + timedelta(hours=2), None),
        ],
    ]
    ids = count(FIRST_ID)
    return [
        {
            "version_id": next(ids),
            "bucket": "odd",
            "object_key": f"raw/{at(hour):%Y-%m-%dT%H:%M:%SZ}.json",
            "modified_at": modified_at,
            "size_bytes": size,
            "is_delete_marker": size is None,
        }
        for hour, versions in enumerate(version_histories)
        for modified_at, size in versions
    ]


EDGE_CASE_ROWS = {
    "feeds": _make_feeds(),
    "fetch_responses": _make_responses(),
    "raw_documents": _make_documents(),
    "curated_history": _make_history(),
    "landing_objects": _make_object_versions(),
    "catalog_partitions": [
        {"areaName": name, "localObsDate": NOON.date(), "registered_at": at(hour)}
        for hour, name in enumerate(["", None, "412", "Eastwick"])
    ],
    "catalog_columns": [
        {"column_path": "alerts[][]", "data_type": "string", "registered_at": NOON}
    ],
}


def write_tables(output_dir: Path, sample_dir: Path, keep_samples: bool) -> str:
    """Write the edge-case rows using the sample tables' schemas, after the sample rows if ``keep_samples`` is set."""
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]) if keep_samples else edge_cases,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
