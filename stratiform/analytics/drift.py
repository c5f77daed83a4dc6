"""Schema drift detection and profiling for the fetched JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratiform.functions.json_text import json_kind, with_parsed_json
from stratiform.operators.profile import describe_schema, find_undeclared_fields
from stratiform.operators.shapes import with_shape
from stratiform.plans.ingest import select_successful_bodies
from stratiform.schemas import DOCUMENT
from stratiform.sources.tables import read_table


def profile_fields(bodies: DataFrame) -> DataFrame:
    """Return occurrence counts and the first-seen time for each field path and JSON type.

    A path with multiple non-null types is ``conflicting``. Responses are deduplicated by ``response_id``.
    Bodies are grouped by shape (JSON structure), so paths are exploded only once per distinct shape.
    """
    first_seen = F.min("first_seen").alias("first_seen")
    paths = F.first("paths", ignorenulls=True).alias("paths")
    shapes = (
        with_shape(
            bodies.select(
                "response_id", F.col("received_at").alias("first_seen"), "content"
            ),
            "content",
        )
        .groupBy("shape", "response_id")
        .agg(first_seen, paths)
        .groupBy("shape")
        .agg(first_seen, paths, F.count("*").alias("documents"))
    )
    type_count = F.count_if(F.col("kind") != "null").over(
        Window.partitionBy("field_path")
    )
    return (
        shapes.select(F.inline("paths"), "documents", "first_seen")
        .groupBy(F.col("path").alias("field_path"), "kind")
        .agg(
            F.sum(F.col("occurrences") * F.col("documents")).alias("occurrences"),
            F.sum("documents").alias("documents"),
            first_seen,
        )
        .withColumn("conflicting", type_count > 1)
    )


def extract_rescued_fields(
    bodies: DataFrame, schema: StructType = DOCUMENT
) -> DataFrame:
    """Return the fields that parsing the bodies with ``schema`` would drop, with their values as JSON.

    Deduplication runs after extraction to avoid shuffling the response bodies.
    """
    return (
        with_parsed_json(bodies, "content", "document")
        .select(
            "response_id", F.inline(find_undeclared_fields(F.col("document"), schema))
        )
        .distinct()
        .select(
            "response_id",
            "field_path",
            json_kind(F.col("value_json")).alias("kind"),
            "value_json",
        )
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path in the response bodies to detect type conflicts and new fields."""
    return profile_fields(
        select_successful_bodies(read_table(spark, data_dir, "fetch_responses"))
    )


def rescue_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the response body fields that are not in the declared document schema."""
    return extract_rescued_fields(
        select_successful_bodies(read_table(spark, data_dir, "fetch_responses"))
    )


def describe_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the raw table's nested schema as one row per field path, with null and empty counts."""
    return describe_schema(read_table(spark, data_dir, "raw_documents"))
