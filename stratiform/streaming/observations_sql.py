"""DuckDB reference queries for the observation tables after all documents have been processed."""

from stratiform.functions.parsing_sql import integer
from stratiform.plans.documents_sql import (
    PRIMARY_DESCRIPTION,
    PRIMARY_AREA_NAME,
    PRIMARY_TEMP,
    PRIMARY_TIME,
    curated,
)

STREAM_CURATE_LANDING = (
    f"SELECT document_id, * EXCLUDE (document_id) FROM {curated('document_id')}"
)

STREAM_DISTINCT_OBSERVATIONS = f"""
SELECT DISTINCT areaName, localObsTimeStamp, temp_C, humidity, pressure, precipMM, windspeedKmph
FROM {curated()} WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL
"""

STREAM_LATEST_CONDITIONS = f"""
SELECT {PRIMARY_AREA_NAME} AS areaName, document_id, {PRIMARY_TIME} AS localObsTimeStamp, {PRIMARY_TEMP} AS temp_C,
       {integer("current_condition[1].humidity")} AS humidity,
       {integer("current_condition[1].windspeedKmph")} AS windspeedKmph, {PRIMARY_DESCRIPTION} AS weatherDesc
FROM raw_documents WHERE areaName <> '' AND localObsTimeStamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY areaName ORDER BY localObsTimeStamp DESC, landed_at DESC, document_id DESC) = 1
"""
