"""Builders for small test inputs. All locations, feeds and readings are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratiform.schemas import CURATED, FETCH_RESPONSE, RAW_DOCUMENT

NOON = datetime(2024, 3, 2, 12)

MILD_WEATHER = {
    "FeelsLikeC": 19,
    "FeelsLikeF": 66,
    "cloudcover": 25,
    "humidity": 60,
    "precipInches": 0.0,
    "precipMM": 0.0,
    "pressure": 1015,
    "pressureInches": 30,
    "temp_C": 20,
    "temp_F": 68,
    "uvIndex": 4,
    "visibility": 10,
    "visibilityMiles": 6,
    "winddirDegree": 180,
    "windspeedKmph": 16,
    "windspeedMiles": 10,
}


class SimulatedFailure(RuntimeError):
    """Raised by tests to simulate a job failing partway through."""


def stop(*_arguments: object, **_options: object) -> None:
    """Raise ``SimulatedFailure``. Patch this over the step at which a job should fail."""
    raise SimulatedFailure


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after noon on 2 March 2024."""
    return NOON + timedelta(hours=hours)


def values(*texts: str | None) -> list[dict]:
    """Wrap strings in the provider's ``[{"value": ...}]`` format."""
    return [{"value": text} for text in texts]


def condition(time: datetime = NOON, **changes: object) -> dict:
    """Build an element of the ``current_condition`` array."""
    return {
        "localObsDateTime": f"{time:%Y-%m-%d %I:%M %p}",
        **{name: str(value) for name, value in MILD_WEATHER.items()},
        "weatherDesc": values("Sunny"),
        "weatherIconUrl": values("sun.png"),
        **changes,
    }


def area(name: str | None = "Eastwick", **changes: object) -> dict:
    """Build an element of the ``nearest_area`` array."""
    name_fields = {
        "areaName": values(name),
        "region": values("Lowlands"),
        "country": values("Utopia"),
    }
    return {
        **name_fields,
        "latitude": "10.5",
        "longitude": "-20.25",
        "population": "1200",
        **changes,
    }


def make_forecast_day(
    date: str = "2024-03-03", times: Iterable[str] = ("0", "1200"), **changes: object
) -> dict:
    """Build an element of the ``weather`` array."""
    hourly_fields = {
        "tempC": "21",
        "humidity": "55",
        "precipMM": "0.2",
        "chanceofrain": "30",
        "weatherDesc": values("Cloudy"),
    }
    hourly = [{"time": time, **hourly_fields} for time in times]
    return {
        "date": date,
        "maxtempC": "24",
        "mintempC": "14",
        "hourly": hourly,
        **changes,
    }


def make_document_arrays(
    name: str | None = "Eastwick", time: datetime = NOON, **changes: object
) -> dict:
    """Build a document's four arrays. ``changes`` override entire arrays or fields of the current condition."""
    defaults = {
        "nearest_area": [area(name)],
        "request": [{"query": name, "type": "City"}],
        "weather": [make_forecast_day()],
    }
    array_overrides = {
        key: changes.pop(key)
        for key in [*defaults, "current_condition"]
        if key in changes
    }
    return {
        "current_condition": [condition(time, **changes)],
        **defaults,
        **array_overrides,
    }


def body(
    name: str | None = "Eastwick", time: datetime = NOON, **changes: object
) -> str:
    """Build a document as a JSON string."""
    return json.dumps(make_document_arrays(name, time, **changes))


def document(
    document_id: int,
    name: str | None = "Eastwick",
    time: datetime = NOON,
    **changes: object,
) -> dict:
    """Build a raw table row, fetched at its observation time and landed one minute later."""
    provenance = {
        "feed_id": 9001,
        "location": "Eastwick UT",
        "fetched_at": time,
        "landed_at": time + timedelta(minutes=1),
    }
    provenance = {key: changes.pop(key, value) for key, value in provenance.items()}
    return {
        "document_id": document_id,
        **provenance,
        **make_document_arrays(name, time, **changes),
    }


def make_response(
    response_id: int, content: str | None, time: datetime = NOON, **changes: object
) -> dict:
    """Build a fetch log row."""
    return {
        "response_id": response_id,
        "feed_id": 9001,
        "location": "Eastwick UT",
        "event_time": f"{time:%Y-%m-%dT%H:%M:%SZ}",
        "received_at": time + timedelta(seconds=2, microseconds=1),
        "status": 200,
        "content": content,
        **changes,
    }


def reading(
    name: str | None = "Eastwick", time: datetime | None = NOON, **changes: object
) -> dict:
    """Build a curated table row."""
    time_fields = {"localObsTimeStamp": time, "localObsDate": time and time.date()}
    area_fields = {
        "areaName": name,
        "region": "Lowlands",
        "country": "Utopia",
        "latitude": 10.5,
        "longitude": -20.25,
    }
    return {
        "id": 1,
        "index": 0,
        **time_fields,
        **MILD_WEATHER,
        **area_fields,
        "population": 1200,
        **changes,
    }


def frame(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name or tuples in column order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw documents."""
    return frame(spark, rows, RAW_DOCUMENT)


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of fetch responses."""
    return frame(spark, rows, FETCH_RESPONSE)


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of curated rows."""
    return frame(spark, rows, CURATED)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, or of each combination of values in ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def list_data_files(folder: str | Path) -> set[str]:
    """List a partitioned table's Parquet files, relative to its folder. Every write generates new file names."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("part-*.parquet"))
    return {str(path) for path in paths if not path.parts[0].startswith(("_", "."))}
