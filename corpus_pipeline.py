"""Corpus pipeline: language identification, near-duplicate and substring deduplication, source mixing, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratiform.llm import stages

STAGES = [
    ("language_id", stages.identify_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("suffix_dedup", stages.cut_repeated_passages),
    ("mix_sources", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed document segments."""
    return stages.run_stages(spark, STAGES, sf_dir)
