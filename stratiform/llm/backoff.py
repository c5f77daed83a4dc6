"""Score documents under a word n-gram model with stupid backoff (Brants et al., 2007).

The model is one distributed count table per order, partitioned by n-gram hash and never collected. Document n-grams
are exploded and joined to these tables, and their log scores are summed per document.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.blocks import BLOCK_BYTES, Blocks
from stratiform.llm.counting import (
    FingerprintCounts,
    explode_keys,
    lookup_values,
    estimate_num_partitions,
    sum_by_key,
)
from stratiform.llm.runtime import checkpoint_and_clean_shuffle
from stratiform.llm.words import TokenizedTexts, select_id_and_text
from stratiform.sources.tables import read_table

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4


def _split_words(rows: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts.of(pc.utf8_lower(rows["text"]))


def _extract_ngrams(
    words: TokenizedTexts, n: int
) -> tuple[np.ndarray, FingerprintCounts]:
    """Return the index of each n-gram's last word, and the n-gram fingerprint counts."""
    end_indices = np.flatnonzero(words.positions >= n - 1)
    return end_indices, FingerprintCounts(
        words.ngrams(n)[end_indices], words.rows[end_indices]
    )


def _ngram_counts(n: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    _, ngrams = _extract_ngrams(_split_words(rows), n)
    return ngrams.keys, ngrams.occurrences


def _total_words(blocks: Blocks) -> int:
    counts = blocks.map(
        lambda _, rows: pa.record_batch(
            {"n": TokenizedTexts.of(rows["text"]).offsets[-1:]}
        ),
        "n long",
    )
    return counts.agg(F.sum("n")).first()[0] or 0


def _sum_scores(
    rows: pa.RecordBatch,
    corpus_counts: pa.Table,
    total_words: int,
    order: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    words = _split_words(rows)
    scores = prev_counts = None
    for n in range(1, order + 1):
        end_indices, ngrams = _extract_ngrams(words, n)
        counts = np.zeros(len(words.rows))
        counts[end_indices] = ngrams.spread(
            corpus_counts.filter(pc.field("n") == n)
        ) - (ngrams.in_own_row if leave_one_out else 0)
        if n == 1:
            scores = (
                np.maximum(counts, backoff)
                / np.maximum(total_words - leave_one_out * words.counts, 1)[words.rows]
            )
        else:
            scores[end_indices] *= backoff
            matched = np.flatnonzero(counts > 0)
            scores[matched] = counts[matched] / np.maximum(
                prev_counts[matched - 1], counts[matched]
            )
        prev_counts = counts
    log_scores = np.bincount(words.rows, np.log10(scores), rows.num_rows).astype(float)
    n_matched = np.bincount(words.rows[prev_counts > 0], minlength=rows.num_rows)
    metrics = {"n_words": words.counts, "n_matched": n_matched, "log_score": log_scores}
    return pa.table({"doc_id": rows["doc_id"], **metrics})


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_matched`` (full-order matches), ``log_score`` and ``perplexity`` per row.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's context
    and multiplied by ``backoff`` for each higher order with no match. Out-of-vocabulary words get a pseudocount of
    ``backoff``. ``log_score`` is the sum of the log10 scores. Words are lowercased, and n-grams never span documents.

    Counts are exact, keyed by 64-bit fingerprint, and cover all of ``training``. If it is omitted, scoring is
    leave-one-out: each row uses the counts of all other rows, since a model never backs off on its own training text.
    Duplicate texts, including repeated rows, then inflate each other's scores, so deduplicate first.

    A null or empty text has a ``log_score`` of 0 and a null ``perplexity``. Texts are never truncated. IDs may be null
    or duplicated, other columns are ignored, and empty input produces empty output.
    """
    doc_blocks = Blocks.of(select_id_and_text(docs), block_bytes)
    leave_one_out = training is None
    training_blocks = (
        doc_blocks
        if leave_one_out
        else Blocks.of(select_id_and_text(training), block_bytes)
    )
    num_partitions = estimate_num_partitions(doc_blocks, training_blocks)
    total_words = _total_words(training_blocks)

    def lookup_ngram_counts(n: int) -> DataFrame:
        ngrams = explode_keys(doc_blocks, partial(_ngram_counts, n), num_partitions)
        if leave_one_out:
            # Drop singleton n-grams: their leave-one-out count is 0 for the only row that looks them up.
            counts = sum_by_key(ngrams, least=2)
        else:
            counts = sum_by_key(
                explode_keys(training_blocks, partial(_ngram_counts, n), num_partitions)
            )
        return checkpoint_and_clean_shuffle(lookup_values(ngrams, counts)).withColumn(
            "n", F.lit(n)
        )

    scores_df = doc_blocks.join(
        reduce(DataFrame.union, map(lookup_ngram_counts, range(order, 0, -1))),
        lambda _, rows, corpus_counts: _sum_scores(
            rows, corpus_counts, total_words, order, backoff, leave_one_out
        ),
        "doc_id long, n_words long, n_matched long, log_score double",
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log_score", "n_words"))
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_documents(read_table(spark, data_dir, "documents"))
