"""Compare the weather reports with reference SQL on a synthetic history with many ties, nulls and nearby areas."""

import math
import random
import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratiform.sources.tables import table_path
from tests.builders import reading
from tests.comparison import assert_matches_sql
from tests.queries import QUERIES, get_reference_sql

REPORTS = (
    "area_attribute_history",
    "daily_area_summary",
    "geographic_rollup",
    "heat_spells",
    "hourly_temperature_series",
    "nearest_areas",
    "neighbour_temperature_check",
    "rain_episodes",
    "rain_systems",
    "rolling_day_temperature",
    "stand_in_temperatures",
    "stuck_sensor_runs",
    "temperature_anomalies",
    "warmest_areas_per_day",
)


def make_dense_history():
    """Yield readings over New Year's night for 150 areas, some co-located; three areas span four weeks."""
    rng = random.Random(4)
    sites = [
        (60 + rng.gauss(0, stddev), 10 + rng.gauss(0, stddev))
        for stddev in [0.02, 0.5] * 60
    ]
    for area_index in range(150):
        latitude, longitude = rng.choice(sites)
        max_half_hours, num_readings = (700, 900) if area_index < 3 else (16, 12)
        for _ in range(num_readings):
            row = reading(
                f"Area {area_index}",
                datetime(2024, 1, 1)
                + timedelta(minutes=30 * rng.randint(-max_half_hours, max_half_hours)),
                temp_C=rng.choices([30, 29, 22, 21, 38, 61], [20, 3, 1, 1, 1, 1])[0],
                precipMM=rng.choices([0, 0.5, 500, 501, math.nan], [40, 2, 1, 1, 1])[0],
                region=rng.choices(["Lowlands", ""], [9, 1])[0],
                latitude=latitude,
                longitude=longitude,
            )
            yield {**row, rng.choice(list(row)[2:]): None}


@pytest.fixture(scope="module")
def dense_dir(odd_dir, tmp_path_factory):
    tables_dir = str(
        shutil.copytree(odd_dir, tmp_path_factory.mktemp("dense") / "tables")
    )
    path = table_path(tables_dir, "curated_history")
    pq.write_table(
        pa.Table.from_pylist(list(make_dense_history()), pq.read_schema(path)),
        path,
        row_group_size=1000,
    )
    return tables_dir


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, dense_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, dense_dir), get_reference_sql(name), dense_dir
    )
