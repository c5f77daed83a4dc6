"""Mix sources to target weights: full epochs first, then a quality-weighted sample for the remainder.

Weighted sampling follows Efraimidis and Spirakis (2006): each document gets an exponential random key divided by its
weight, and documents are selected in key order until the source's budget is used up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.words import WORD_PATTERN
from stratiform.operators.totals import with_exclusive_cumsum
from stratiform.sources.storage import materialize
from stratiform.sources.tables import read_table

MAX_EPOCHS = 3

# Lower bound on the sampling weight, so every document has a nonzero probability of being sampled.
_MIN_QUALITY = 0.01

WeightFunction = Callable[[DataFrame], DataFrame]


def cycling_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle`` round-robin, with sources in code point order and nulls last."""
    ranked = with_exclusive_cumsum(
        sources, [], [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    return ranked.withColumn(
        "weight", F.lit(list(cycle))[F.col("rank") % len(cycle)]
    ).drop("rank")


def prose_quality(text: Column) -> Column:
    """Score a text from 0 to 1 as the fourth power of its fraction of letters, whitespace and basic punctuation."""
    n_non_prose_chars = F.regexp_count(text, F.lit(r"[^\s.,;:'\p{L}\p{M}]"))
    return F.pow(1 - F.try_divide(n_non_prose_chars, F.length(text)), 4)


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity until all targets fit."""
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    budget_words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > capacity
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(allocation, capacity).alias("target")
            )
        allocation = weight * (budget_words - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _document_key(quality: Column | None) -> Column:
    """Build the composite key of a document. Rows with the same key are duplicates and share a sampling key."""
    quality_or_null = F.lit(None) if quality is None else quality
    return F.struct(
        "source",
        "doc_id",
        F.xxhash64("text", quality_or_null.cast("double")).alias("digest"),
    )


def _sample_documents(
    docs: DataFrame,
    weight_fn: WeightFunction,
    quality: Column | None,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return each ``identity`` with its count of ``rows``, its source's ``whole_epochs`` and extra rows ``drawn``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    weight = (
        prose_quality(F.col("text"))
        if quality is None
        else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    doc_stats = docs.select(
        _document_key(quality).alias("identity"),
        size.alias("size"),
        weight.alias("quality"),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("identity", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    sampling_key = -F.log(uniform) / F.greatest("quality", F.lit(_MIN_QUALITY))
    unique_docs = doc_stats.groupBy("identity", "size", "quality").agg(
        F.count("*").alias("rows")
    )
    unique_docs = materialize(
        unique_docs.select(
            "identity", "identity.source", "size", "rows", sampling_key.alias("key")
        ),
        "sizes",
    )

    n_words = F.col("size") * F.col("rows")
    targets = _allocate_budget(
        weight_fn(
            unique_docs.groupBy("source").agg(F.sum(n_words).alias("source_size"))
        ),
        budget,
        max_epochs,
    )
    ranked = with_exclusive_cumsum(
        unique_docs, ["source"], ["key", "identity"], n_words, "before"
    )
    ranked = ranked.join(
        targets.withColumnRenamed("source", "of"),
        F.col("source").eqNullSafe(F.col("of")),
    )
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_budget = (
        F.col("target") - whole_epochs * F.col("source_size") - F.col("before")
    )
    # Sample a row if more than half of it fits in the remaining budget.
    max_rows = F.when(
        F.col("size") > 0, F.ceil(remaining_budget / F.col("size") - 0.5)
    ).when(remaining_budget > 0, F.col("rows"))
    n_sampled = F.least(F.greatest(max_rows, F.lit(0)), "rows").alias("drawn")
    output_columns = ("identity", "size", "rows", "source_size", "target")
    return materialize(
        ranked.select(*output_columns, whole_epochs.alias("whole_epochs"), n_sampled),
        "drawn",
    )


def _with_epochs(df: DataFrame, sample_counts: DataFrame) -> DataFrame:
    """Join rows to their sample counts on ``identity`` and add the number of ``epochs`` that include each row.

    If a source's budget runs out within a group of duplicates, they are numbered with a range-partitioned cumulative
    sum and only the first ``drawn`` rows get the extra epoch.
    """
    is_partially_sampled = F.col("drawn").between(1, F.col("rows") - 1)
    joined = df.join(sample_counts, "identity", "left").withColumn("copy", F.lit(0))
    if not sample_counts.filter(is_partially_sampled).isEmpty():
        row_hash = F.xxhash64(F.struct(*df.columns).cast("string"))
        sort_key = F.struct(
            row_hash.alias("content"), F.monotonically_increasing_id().alias("place")
        )
        duplicates = materialize(
            joined.filter(is_partially_sampled)
            .drop("copy")
            .withColumn("order", sort_key),
            "copies",
        )
        numbered = with_exclusive_cumsum(
            duplicates, ["identity"], ["order"], F.lit(1), "copy"
        )
        joined = joined.filter(~is_partially_sampled).unionByName(
            numbered.drop("order")
        )
    is_sampled = F.col("copy") < F.col("drawn")
    return joined.withColumn(
        "epochs", (F.col("whole_epochs") + is_sampled.cast("int")).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction = cycling_weights,
    quality: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and number of ``epochs``.

    Sizes are in words, and the mix has ``budget`` times the corpus word count. ``weight_fn`` adds a ``weight`` column
    to a DataFrame of ``source`` and ``source_size``. ``quality`` is the document sampling weight and defaults to
    ``prose_quality``. Documents are never truncated, so a source misses its target by at most half a document.

    A null source is treated as its own source, and null text has no words. Sources with no words or no positive weight
    are excluded. Null and negative qualities get the minimum weight. IDs may be null or duplicated. Rows with the same
    source, ID and text are sampled consecutively until the budget runs out. Sampling keys are hashes with ties broken
    by ID, so the mix is deterministic. Other columns are ignored, and empty input produces empty output.
    """
    sample_counts = _sample_documents(
        docs, weight_fn, quality, budget, max_epochs, seed
    )
    plan = _with_epochs(
        docs.select(_document_key(quality).alias("identity")), sample_counts
    )
    return plan.select(
        "identity.doc_id", "identity.source", "size", "source_size", "target", "epochs"
    )


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction = cycling_weights,
    quality: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row once per epoch assigned by ``plan_mix``, preserving all columns."""
    sample_counts = _sample_documents(
        docs, weight_fn, quality, budget, max_epochs, seed
    )
    plan = _with_epochs(
        docs.select(
            _document_key(quality).alias("identity"), F.struct("*").alias("row")
        ),
        sample_counts,
    )
    return plan.select(F.inline(F.array_repeat("row", "epochs")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling through 1, 2 and 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("epochs")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "epochs"
    )
