"""Data quality audits for data loss, row fan-out and invalid values during curation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stratiform.analytics.readings import is_plausible, filter_valid_observations
from stratiform.functions.clock import date_of, hours_interval
from stratiform.functions.parsing import (
    has_fraction,
    is_number,
    parse_as,
    parse_twelve_hour_time,
)
from stratiform.operators.mapping import with_pushdown_barrier
from stratiform.plans.documents import (
    condition_rows,
    curated_rows,
    fanout,
    list_length,
    rows_of_area,
)
from stratiform.schemas import (
    AREA_NAME_FIELDS,
    AREA_NUMERIC_FIELDS,
    MEASURES,
    TEXT,
    build_struct,
)
from stratiform.sources.tables import create_local_dataframe, read_table

CAST_OUTCOMES = ("missing", "not_number", "overflow", "truncated", "clean")

TIME_OUTCOMES = ("missing", "unreadable", "in_future", "outdated", "credible")

# Time zones range from UTC-12 to UTC+14.
UTC_OFFSET_HOURS = (-12, 14)


def _unpivot_raw_numeric_fields(
    documents: DataFrame, array_col: str, fields: Mapping[str, DataType]
) -> DataFrame:
    elements = documents.select(F.explode(array_col).alias("element")).filter(
        F.col("element").isNotNull()
    )
    return elements.select(*[f"element.{field}" for field in fields]).unpivot(
        [], list(fields), "field", "text"
    )


def audit_casts(documents: DataFrame) -> DataFrame:
    """Count the missing, non-numeric, overflowing, truncated and clean raw values of each numeric field."""
    field_types = [
        (name, dtype.simpleString())
        for name, dtype in (MEASURES | AREA_NUMERIC_FIELDS).items()
    ]
    fields = create_local_dataframe(
        documents.sparkSession, field_types, build_struct(field=TEXT, target_type=TEXT)
    )
    raw_values = _unpivot_raw_numeric_fields(
        documents, "current_condition", MEASURES
    ).union(_unpivot_raw_numeric_fields(documents, "nearest_area", AREA_NUMERIC_FIELDS))
    text = F.col("text")

    def classify_cast(type_name: str) -> Column:
        outcome = (
            F.when(text.isNull(), "missing")
            .when(~is_number(text), "not_number")
            .when(parse_as(text, type_name).isNull(), "overflow")
        )
        return (
            outcome
            if type_name == "float"
            else outcome.when(has_fraction(text), "truncated")
        ).otherwise("clean")

    outcomes_by_type = [
        F.when(
            F.col("field").isin(
                [name for name, dtype in field_types if dtype == type_name]
            ),
            classify_cast(type_name),
        )
        for type_name in sorted({dtype for _, dtype in field_types})
    ]
    # Fields have low cardinality, so aggregate first and classify each distinct value only once.
    counts = (
        raw_values.groupBy("field", "text")
        .count()
        .withColumn("outcome", F.coalesce(*outcomes_by_type))
        .groupBy("field")
        .pivot("outcome", list(CAST_OUTCOMES))
        .sum("count")
    )
    all_counts = fields.join(counts, "field", "left").fillna(0)
    return all_counts.select(
        "field",
        "target_type",
        sum(map(F.col, CAST_OUTCOMES)).alias("total"),
        *CAST_OUTCOMES,
    )


def audit_times(documents: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Count valid and invalid observation timestamps per location and fetch date.

    Rows with a ``missing`` or ``unreadable`` timestamp go to the curated table's null date partition. A timestamp
    is ``in_future`` if it is after the fetch in every time zone, and ``outdated`` if it is more than
    ``max_age_hours`` before the fetch in every time zone.
    """
    text = F.col("text")
    observed_at = F.col("observed_at")
    fetched_at = F.col("fetched_at")
    raw_times = documents.select(
        "location",
        fetched_at,
        F.explode("current_condition.localObsDateTime").alias("text"),
    )
    min_offset, max_offset = UTC_OFFSET_HOURS
    outcome = (
        F.when(text.isNull(), "missing")
        .when(observed_at.isNull(), "unreadable")
        .when(observed_at > fetched_at + hours_interval(max_offset), "in_future")
        .when(
            observed_at < fetched_at + hours_interval(min_offset - max_age_hours),
            "outdated",
        )
        .otherwise("credible")
    )
    return (
        raw_times.withColumn("observed_at", parse_twelve_hour_time(text))
        .withColumn("outcome", outcome)
        .groupBy("location", date_of(fetched_at).alias("fetch_date"))
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in TIME_OUTCOMES
            ]
        )
    )


def audit_fanout(documents: DataFrame) -> DataFrame:
    """Count documents by location and fan-out (the number of curated rows a document produces).

    A document is ambiguous if one of its region elements produces multiple rows, which then share ``id`` and
    ``index``.
    """
    # Select only the arrays being counted, so that the measures are pruned from the scan.
    pruned = documents.select(
        "location",
        F.arrays_zip("current_condition.weatherDesc").alias("current_condition"),
        F.arrays_zip(*[f"nearest_area.{name}" for name in AREA_NAME_FIELDS]).alias(
            "nearest_area"
        ),
    )
    condition_count = condition_rows()
    is_ambiguous = F.exists(
        "nearest_area",
        lambda area: condition_count * rows_of_area(area) > list_length(area["region"]),
    )
    return (
        pruned.select(
            "location", fanout().alias("fanout"), is_ambiguous.alias("ambiguous")
        )
        .groupBy("location", "fanout")
        .agg(
            F.count("*").alias("documents"),
            F.sum("fanout").alias("curated_rows"),
            F.count_if("ambiguous").alias("ambiguous_documents"),
        )
    )


def quality_rules() -> dict[str, Column]:
    """Return the data quality rules for curated rows. A rule evaluates to null if any of its inputs is null."""
    celsius, fahrenheit, kmph, mph = (
        F.col(name).cast("bigint")
        for name in ("temp_C", "temp_F", "windspeedKmph", "windspeedMiles")
    )
    return {
        "temp_range": is_plausible("temp_C"),
        "humidity_range": is_plausible("humidity"),
        "pressure_range": is_plausible("pressure"),
        "direction_range": is_plausible("winddirDegree"),
        "rain_range": is_plausible("precipMM"),
        "temp_units": F.abs(5 * fahrenheit - (9 * celsius + 160)) <= 10,
        "wind_units": F.abs(1000 * kmph - 1609 * mph) <= 2000,
    }


def audit_quality(curated: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count passed, failed and skipped rows per area and rule, evaluating all rules in a single pass."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(rule).alias("passed"),
            F.count_if(~rule).alias("failed"),
            F.count_if(rule.isNull()).alias("skipped"),
        )
        for name, rule in rules.items()
    ]
    return (
        curated.groupBy("areaName")
        .agg(F.array(*rule_counts).alias("rules"))
        .select("areaName", F.inline("rules"))
    )


def reconcile(documents: DataFrame, curated: DataFrame) -> DataFrame:
    """Per area and day, count observations that are raw-only, curated-only, or match or differ in temperature."""
    compare_cols = ["areaName", "localObsTimeStamp", "temp_C"]
    raw_rows = with_pushdown_barrier(curated_rows(documents, compare_cols)).withColumn(
        "is_raw", F.lit(True)
    )
    in_raw = F.col("in_raw")
    in_curated = F.col("in_curated")
    return (
        filter_valid_observations(
            raw_rows.union(curated.select(*compare_cols, F.lit(False)))
        )
        .groupBy(*compare_cols)
        .agg(
            F.bool_or("is_raw").alias("in_raw"),
            F.bool_or(~F.col("is_raw")).alias("in_curated"),
        )
        .groupBy("areaName", "localObsTimeStamp")
        .agg(
            F.bool_or(in_raw).alias("in_raw"),
            F.bool_or(in_curated).alias("in_curated"),
            F.bool_and(F.col("temp_C").isNull() | (in_raw & in_curated)).alias("same"),
        )
        .groupBy("areaName", date_of(F.col("localObsTimeStamp")).alias("obs_date"))
        .agg(
            F.count_if(~in_curated).alias("only_raw"),
            F.count_if(~in_raw).alias("only_curated"),
            F.count_if(in_raw & in_curated & F.col("same")).alias("agreeing"),
            F.count_if(in_raw & in_curated & ~F.col("same")).alias("differing"),
        )
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that are cast to null or truncated during curation, per field."""
    return audit_casts(read_table(spark, data_dir, "raw_documents"))


def observation_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unparseable and out-of-range observation timestamps in the raw documents."""
    return audit_times(read_table(spark, data_dir, "raw_documents"))


def document_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw documents that flattening drops or expands into multiple rows, per location."""
    return audit_fanout(read_table(spark, data_dir, "raw_documents"))


def curated_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range values and unit mismatches in the curated history, per area and rule."""
    return audit_quality(
        read_table(spark, data_dir, "curated_history"), quality_rules()
    )


def reconcile_raw_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the observations in the raw documents against the curated history."""
    return reconcile(
        read_table(spark, data_dir, "raw_documents"),
        read_table(spark, data_dir, "curated_history"),
    )
