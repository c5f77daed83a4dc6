"""Text quality rules, defined as a table of thresholds and compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.words import WORD_PATTERN
from stratiform.sources.tables import read_table


class Threshold(NamedTuple):
    """Inclusive lower and upper bounds for a quality metric. None means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


BASE_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("repeat_word_share", most=0.5),
)

THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=3, most=12),
    Threshold("symbols_per_word", most=0.1),
    Threshold("capital_share", most=0.5),
    Threshold("stop_word_share", least=0.04),
    Threshold("dup_line_share", most=0.4),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by
    der die und in den von zu das mit sich des auf für ist im nicht
    de la le et les des en un du une que est pour qui dans par
    de la que el en y los del se las por un para con no una
""".split()

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
_WINDOW_WORDS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def _count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.words.isin(
                F.get(ngrams, index - 1).words, F.get(ngrams, index + 1).words
            )

        def word_positions(ngram: Column) -> Column:
            return F.array(*(ngram.start + offset for offset in range(_WINDOW_WORDS)))

        return F.size(
            F.array_distinct(
                F.flatten(F.transform(F.filter(ngrams, is_duplicate), word_positions))
            )
        )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    last_start = F.size(words) - _WINDOW_WORDS
    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_ngram))
    return F.when(last_start > 0, _let(ngrams, count_covered_words)).otherwise(0)


def _compute_text_counts(parsed: Column, stop_words: Collection[str]) -> Column:
    text = parsed.text
    words = parsed.words
    lines = parsed.lines
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": _count_if(words, lambda word: word.isin(stop_word_variants)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": _count_if(
            lines, lambda line: line.rlike(_BULLET_LINE_PATTERN)
        ),
        "n_ellipsis_lines": _count_if(
            lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN)
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


# Ratio metrics, each mapped to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def _failed_thresholds(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    failures = []
    for metric, min_value, max_value in thresholds:
        if metric in RATIOS:
            numerator, denominator = RATIOS[metric]
            value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        else:
            value = counts[metric]
        failures.append(
            F.when((value < F.lit(min_value)) | (value > F.lit(max_value)), metric)
        )
    return F.array_compact(F.array(*failures)).cast("array<string>")


def assess_quality(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's counts and a ``failed`` array of the metrics outside their thresholds.

    Each threshold refers to a count or one of the ``RATIOS``. Lines are split on line feeds and counted only if they
    contain a word. Null text is treated as empty, so all its counts and ratios are 0. Text is never truncated. Rows are
    evaluated independently, so there is no shuffle, other columns are ignored, duplicate rows get identical results,
    and empty input produces empty output.
    """
    text = F.coalesce(text, F.lit(""))
    parsed = F.struct(
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    text_counts = _let(
        parsed, lambda bound_value: _compute_text_counts(bound_value, stop_words)
    )
    return _let(
        text_counts,
        lambda counts: counts.withField(
            "failed", _failed_thresholds(counts, thresholds)
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and whether it passes all thresholds."""
    assessed = read_table(spark, data_dir, "documents").select(
        "doc_id", assess_quality(F.col("text")).alias("quality")
    )
    failed_metrics = F.col("quality.failed")
    return assessed.select(
        "doc_id",
        *(
            f"quality.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        F.arrays_overlap(
            failed_metrics, F.lit([threshold.measure for threshold in BASE_THRESHOLDS])
        ).alias("base_failed"),
        (F.size(failed_metrics) == 0).alias("kept"),
        F.array_join(failed_metrics, ",").alias("failed"),
    )
