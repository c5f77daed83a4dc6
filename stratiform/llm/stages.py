"""Pipeline stages from raw documents to training sequences. Each takes a session, documents and a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm import language, mixing, near_duplicates, packing, quality, repeats
from stratiform.llm.tokens import get_word_bpe_vocabulary
from stratiform.sources import storage
from stratiform.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any quality threshold."""
    return docs.filter(F.size(quality.assess_quality(F.col("text"))["failed"]) == 0)


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages."""
    return language.filter_by_language_score(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return near_duplicates.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and recompute ``n_chars`` if the column exists."""
    result_df = repeats.remove_repeated_spans(docs)
    return (
        result_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in result_df.columns
        else result_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack related documents into sequences, and return each document chunk with its token ids and position."""
    return packing.explode_pieces(
        packing.pack(docs, get_word_bpe_vocabulary(), related_by=("lang", "source"))
    )


def apply_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str,
    data_dir: str = "",
) -> str:
    """Run the stages in order, writing each result as Parquet under ``output_dir``, and return the last result's path.

    Each stage reads the previous stage's output. A result is committed once its marker exists in ``_finished``, and a
    rerun resumes after the committed stages. ``output_dir`` is therefore tied to one input and one stage order.
    Nothing is renamed or overwritten: each attempt writes to its own directory, and an interrupted attempt's directory
    is left behind. A stage's intermediate results are deleted as soon as it ends.
    """
    spark = docs.sparkSession
    marker_dir = f"{output_dir}/_finished"
    labels = [f"{index:02}-{name}" for index, (name, _) in enumerate(stages, 1)]
    completed = storage.list_names(spark, marker_dir)[: len(stages)]
    if not stages or any(
        dir_name.rpartition("-")[0] != label
        for dir_name, label in zip(completed, labels)
    ):
        raise ValueError(
            f"the stages {labels} cannot go on from the results {completed} in {output_dir}"
        )
    for label, (_, stage) in list(zip(labels, stages))[len(completed) :]:
        if completed:
            docs = spark.read.parquet(f"{output_dir}/{completed[-1]}")
        attempt_dir = storage.OwnedFolder.inside(spark, output_dir, label)
        with storage.releasing_scratch():
            storage.store(stage(spark, docs, data_dir), attempt_dir.path)
        completed.append(attempt_dir.path.rpartition("/")[2])
        storage.write_marker(spark, f"{marker_dir}/{completed[-1]}")
    return f"{output_dir}/{completed[-1]}"


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, writing their results to scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    return spark.read.parquet(
        apply_stages(
            docs, stages, storage.new_scratch_folder(spark, "stages"), data_dir
        )
    )
