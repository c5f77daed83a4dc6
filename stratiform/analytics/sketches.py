"""Reports based on bounded-size sketches and histograms, and stratified sampling."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.analytics.readings import (
    filled,
    is_plausible,
    filter_valid_observations,
)
from stratiform.functions.clock import date_of
from stratiform.operators.ranking import top_n_per_group, with_quantiles
from stratiform.plans.documents import curated_rows
from stratiform.sources.storage import JSON_TIME_FORMAT, new_scratch_folder, store
from stratiform.sources.tables import read_table

# 2^14 registers give a standard error of 0.8 %, in 8 KB per sketch.
HLL_PRECISION = 14


def monthly_quantiles(curated: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th temperature percentiles per country and month.

    Temperatures are integers, so a histogram of at most 151 bins is the smallest summary and is also exact.
    """
    group_cols = ["country", "month_start"]
    histogram = (
        filled(curated, "country", "localObsDate")
        .filter(is_plausible("temp_C"))
        .groupBy(
            "country", F.trunc("localObsDate", "month").alias("month_start"), "temp_C"
        )
        .count()
    )
    quantiles = {
        "p05": Fraction(5, 100),
        "p50": Fraction(50, 100),
        "p95": Fraction(95, 100),
    }
    return (
        with_quantiles(histogram, group_cols, "temp_C", "count", quantiles)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("readings"),
            *[F.min(name).alias(name) for name in quantiles],
        )
    )


def daily_sketches(curated: DataFrame) -> DataFrame:
    """Compute daily row counts and HyperLogLog sketches of distinct observations and areas."""
    return (
        filter_valid_observations(curated)
        .groupBy(date_of(F.col("localObsTimeStamp")).alias("obs_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(
                F.xxhash64("areaName", "localObsTimeStamp"), HLL_PRECISION
            ).alias("observations"),
            # HLL sketches ignore empty strings, so hash the name to count an empty one too.
            F.hll_sketch_agg(F.xxhash64("areaName"), HLL_PRECISION).alias("areas"),
        )
    )


def _estimate_columns() -> list[Column]:
    distinct_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("observations", "areas")
    ]
    return [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *distinct_counts,
    ]


def estimate_range(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Merge daily sketches into row, distinct observation and distinct area counts for an inclusive date range."""
    return sketches.filter(F.col("obs_date").between(start_date, end_date)).agg(
        *_estimate_columns()
    )


def find_heavy_hitter_areas(
    documents: DataFrame, min_share: float = 0.025
) -> DataFrame:
    """Find the areas estimated to account for at least ``min_share`` of all curated rows.

    Each task keeps a fixed-size frequent-items sketch, which avoids a shuffle by area. The sketch is
    sized to keep the error below 5% of ``min_share``.
    """
    top_k = int(1 / min_share) + 1
    summary = filled(curated_rows(documents, ["areaName"]), "areaName").agg(
        F.expr(f"approx_top_k(areaName, {top_k}, {100 * top_k})").alias("frequent"),
        F.count("*").alias("total_rows"),
    )
    areas = summary.select(
        F.inline("frequent").alias("areaName", "estimated_rows"), "total_rows"
    )
    return areas.filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def draw_documents(
    documents: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample uniformly without replacement per location and ``fetch_date``, numbering the rows in ``draw``.

    Documents are ordered by a seeded hash of their id, so the sample depends only on the ids and the seed.
    """
    dated_documents = documents.withColumn("fetch_date", date_of(F.col("fetched_at")))
    sort_key = F.xxhash64(F.lit(seed), "document_id")
    return top_n_per_group(
        dated_documents,
        ["location", "fetch_date"],
        [sort_key, "document_id"],
        per_stratum,
        "draw",
    )


def write_sample(
    documents: DataFrame, output_dir: str, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Write a sample of full documents to a new directory as plain JSON Lines and return a manifest of it."""
    sample = draw_documents(documents, per_stratum, seed)
    sample.write.option("timestampNTZFormat", JSON_TIME_FORMAT).json(output_dir)
    stratum_cols = ["location", "fetch_date"]
    manifest = documents.sparkSession.read.json(
        output_dir, sample.select(*stratum_cols, "draw", "document_id").schema
    )
    strata = documents.groupBy(
        "location", date_of(F.col("fetched_at")).alias("fetch_date")
    )
    return manifest.join(strata.agg(F.count("*").alias("stratum_size")), stratum_cols)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature percentiles per country and month from the curated history."""
    return monthly_quantiles(read_table(spark, data_dir, "curated_history"))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct observation counts in the curated history, per day and in total (null date)."""
    sketches = store(
        daily_sketches(read_table(spark, data_dir, "curated_history")),
        new_scratch_folder(spark, "sketches"),
    )
    daily_estimates = sketches.groupBy("obs_date").agg(*_estimate_columns())
    return daily_estimates.unionByName(
        sketches.agg(*_estimate_columns()), allowMissingColumns=True
    )


def approx_frequent_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent areas in the raw documents, to detect partition skew before writing."""
    return find_heavy_hitter_areas(read_table(spark, data_dir, "raw_documents"))


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write up to five raw documents per location and day as JSON and return a manifest of the sample."""
    return write_sample(
        read_table(spark, data_dir, "raw_documents"),
        new_scratch_folder(spark, "sample"),
    )
