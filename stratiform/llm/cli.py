"""Prepare a text corpus for training language models on Apache Spark.

A SOURCE is a Parquet file or directory, or "table:NAME" for a catalog table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.commands import CommandLine, write_or_show, read_source
from stratiform.llm import backoff, stages, token_store, top_k, url_rules
from stratiform.llm.tokens import Vocabulary, get_word_bpe_vocabulary

STEPS = {
    "quality": stages.drop_low_quality,
    "language_id": stages.identify_languages,
    "near_dedup": stages.drop_near_duplicates,
    "suffix_dedup": stages.cut_repeated_passages,
    "mix_sources": stages.mix_sources,
    "packing": stages.pack_sequences,
}

OPTIONS = {
    "candidates": {
        "metavar": "SOURCE",
        "help": "vec_id and embedding of the rows to search",
    },
    "doc_id": {"type": int},
    "documents": {
        "metavar": "SOURCE",
        "help": "doc_id and text; some steps also need lang and source",
    },
    "end_id": {"type": int, "help": "the id that ends a document under --tokenizer"},
    "k": {"type": int, "help": "how many rows to find for each query"},
    "order": {"type": int, "help": "the words of the longest n-grams"},
    "output": {"metavar": "FOLDER", "help": "where to write"},
    "pages": {"metavar": "SOURCE", "help": "rows with a url"},
    "queries": {
        "metavar": "SOURCE",
        "help": "vec_id and embedding of the rows to search for",
    },
    "rules": {"metavar": "SOURCE", "help": "verdict (allow or block), host and path"},
    "steps": {
        "nargs": "+",
        "choices": tuple(STEPS),
        "help": "in the order in which to take them",
    },
    "store": {"metavar": "FOLDER", "help": "what the command 'tokenize' has written"},
    "tokenizer": {
        "metavar": "FILE",
        "help": "a file of the tokenizers library; by default one from TOKENIZER_DIR",
    },
    "training": {
        "metavar": "SOURCE",
        "help": "the documents to count; by default all but the one being scored",
    },
}


def _prepare(
    spark: SparkSession, documents: str, steps: Sequence[str], output: str
) -> None:
    """Run pipeline steps on the documents and print the output directory. Reruns skip completed steps."""
    if "packing" in steps[:-1]:
        raise SystemExit("packing gives no documents, so it must be the last step")
    print(
        stages.apply_stages(
            read_source(spark, documents),
            [(name, STEPS[name]) for name in steps],
            output,
        )
    )


def _tokenize(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int | None = None,
) -> None:
    """Write documents as raw token IDs, indexed by doc_id."""
    if (tokenizer is None) != (end_id is None):
        raise SystemExit("--tokenizer and --end-id go together")
    vocabulary = (
        get_word_bpe_vocabulary()
        if tokenizer is None
        else Vocabulary(os.path.abspath(tokenizer), end_id)
    )
    token_store.write_token_store(read_source(spark, documents), output, vocabulary)


def _token_ids(store: str, doc_id: int) -> None:
    """Print the stored token IDs of one document, without starting Spark."""
    token_ids = token_store.TokenStore.open(
        store if ":/" in store else os.path.abspath(store)
    ).get(doc_id)
    if token_ids is None:
        raise SystemExit(f"{store} has no document {doc_id}")
    print(*token_ids)


def _score_perplexity(
    spark: SparkSession,
    documents: str,
    training: str | None = None,
    order: int = backoff.NGRAM_ORDER,
    output: str | None = None,
) -> None:
    """Compute each document's perplexity under a word n-gram model."""
    training_df = read_source(spark, training) if training else None
    write_or_show(
        backoff.score_documents(read_source(spark, documents), training_df, order),
        output,
    )


def _classify_urls(
    spark: SparkSession, pages: str, rules: str, output: str | None = None
) -> None:
    """Allow or block each page according to the longest rule that matches its URL."""
    write_or_show(
        url_rules.judge_urls(read_source(spark, pages), read_source(spark, rules)),
        output,
    )


def _search(
    spark: SparkSession,
    queries: str,
    candidates: str,
    k: int,
    output: str | None = None,
) -> None:
    """Run an exact top-k inner product search per query, with components rounded down to multiples of 1/256."""

    def read_quantized_vectors(source: str) -> DataFrame:
        return read_source(spark, source).select(
            "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
        )

    write_or_show(
        top_k.top_inner_products(
            read_quantized_vectors(queries), read_quantized_vectors(candidates), k
        ),
        output,
    )


COMMANDS = {
    "prepare": _prepare,
    "tokenize": _tokenize,
    "token-ids": _token_ids,
    "score": _score_perplexity,
    "judge-urls": _classify_urls,
    "search": _search,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    CommandLine("stratiform.llm", __doc__, COMMANDS, OPTIONS).run(argv)
