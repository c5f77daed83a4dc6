"""Span-level language identification.

A word's script determines its candidate languages, which are scored by character n-grams. The Viterbi algorithm then
finds the best label sequence for each text, with a penalty for every language switch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    run_offsets,
    to_struct_list_array,
)
from stratiform.llm.blocks import rebatch_by_bytes
from stratiform.llm.runtime import ship_package_to_executors, ship_package
from stratiform.llm.words import TokenizedTexts, clean_text
from stratiform.sources.tables import read_table

UNDETERMINED = "und"

# Approximate number of training documents per language, sampled by hash.
TRAINING_DOCUMENTS = 20_000

# The model takes one megabyte per language and is broadcast to every executor.
MAX_LANGUAGES = 256

# In nats. Per-word evidence is capped, so it takes several consecutive foreign words to outweigh the switch penalty.
SWITCH_PENALTY = 12.0
_MAX_EVIDENCE = 6.0

# A text is kept if one language accounts for most of it.
MIN_SCORE = 0.5

# Unicode blocks of the widely used scripts. All other letters are grouped into a single fallback script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}
_N_SCRIPTS = len(SCRIPT_RANGES) + 2

# A language is considered to use a script if at least this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.01
_WRONG_SCRIPT_SCORE = -1000.0

_BUCKET_BITS = 18
_N_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_ORDER = 3

# Add this fraction of an n-gram's mean probability across languages to each language, to avoid zero probabilities.
_SMOOTHING = 0.01

# Size of the batch that a task scores at once, measured as bytes of text times number of languages.
_BATCH_BUDGET = 8 << 20

# Texts are decoded in chunks of this many words, vectorized across chunks. The chunk size does not affect the labels.
_CHUNK_WORDS = 256

PREDICTION_SCHEMA = "lang string, score double, spans array<struct<first_word: long, n_words: long, lang: string>>"


@cache
def _build_script_table() -> np.ndarray:
    """Map code points to script IDs: 0 for non-letters, 1 for unlisted scripts, and 2 onward for ``SCRIPT_RANGES``."""
    scripts = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    return scripts * np.strings.isalpha(
        np.arange(len(scripts), dtype=np.uint32).view("U1")
    )


def _extract_char_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each word's letter offsets, the script of its first letter, and each letter's n-gram hash buckets."""
    padded_words = pc.binary_join_element_wise(
        pc.utf8_lower(words).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        get_bytes_and_offsets(padded_words)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    scripts = _build_script_table()[code_points]
    code_points = code_points * (scripts > 0)
    letter_indices = np.flatnonzero(scripts)
    offsets = np.searchsorted(
        letter_indices, lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
    )
    hashes, buckets = np.uint32(1), []
    # Hash the unigram, then the bigram with the previous character, then the trigram centered on the letter.
    for shift in (0, -1, 1):
        hashes = (hashes ^ code_points[letter_indices + shift]) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> 32 - _BUCKET_BITS)
    return (
        offsets,
        np.append(scripts[letter_indices], 0)[offsets[:-1]] * (np.diff(offsets) > 0),
        buckets,
    )


def _viterbi_transition(path_scores: np.ndarray, penalty: float) -> np.ndarray:
    """Return each label's incoming score for the next word: keep the label, or switch from the best at a penalty."""
    return np.maximum(path_scores - np.maximum.reduce(path_scores), -penalty)


def _chunk_transition_scores(
    scores: np.ndarray, chunk_starts: np.ndarray, chunk_size: int, penalty: float
) -> np.ndarray:
    """Return ``best[last label, first label, n]``, the best path score through the chunk at ``chunk_starts[n]``."""
    best = (
        np.where(np.eye(len(scores), dtype=bool), 0, -np.inf)[:, :, None]
        + scores[:, None, chunk_starts]
    )
    for step in range(1, chunk_size):
        best = (
            np.maximum(best, np.maximum.reduce(best) - penalty)
            + scores.take(chunk_starts + step, axis=1)[:, None]
        )
    return best


def _entries(
    scores: np.ndarray,
    chunk_starts: np.ndarray,
    positions: np.ndarray,
    chunk_size: int,
    penalty: float,
) -> np.ndarray:
    """Return each chunk's incoming scores from the preceding text. ``positions`` are word offsets within each text."""
    later_chunks = np.argsort(positions, kind="stable")[
        np.count_nonzero(positions == 0) :
    ]
    transitions = _chunk_transition_scores(
        scores, chunk_starts[later_chunks - 1], chunk_size, penalty
    )
    incoming = np.zeros((len(scores), len(chunk_starts)))
    for start, end in pairwise(run_offsets(positions[later_chunks])):
        chunks = later_chunks[start:end]
        incoming[:, chunks] = _viterbi_transition(
            (transitions[:, :, start:end] + incoming[:, chunks - 1]).max(axis=1),
            penalty,
        )
    return incoming.astype(scores.dtype)


def _viterbi_scores(
    scores: np.ndarray, words: TokenizedTexts, penalty: float, chunk_size: int
) -> np.ndarray:
    """Run the forward pass and return the best path score for each label and word, up to a per-word constant.

    All chunks advance in lockstep, one word per step, sorted longest first so that the active ones stay contiguous.
    The number of steps therefore barely grows with text length.
    """
    chunk_positions = words.positions % chunk_size
    chunk_starts = np.flatnonzero(chunk_positions == 0)
    active_counts = np.bincount(chunk_positions)
    lengths = np.diff(chunk_starts, append=len(chunk_positions))
    step_offsets = lengths_to_offsets(active_counts)
    slots = step_offsets[chunk_positions] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    path_scores = np.empty_like(scores)
    path_scores[:, slots] = scores
    path_scores[:, slots[chunk_starts]] += _entries(
        scores, chunk_starts, words.positions[chunk_starts], chunk_size, penalty
    )
    for prev_start, start, count in zip(
        step_offsets.tolist(), step_offsets[1:].tolist(), active_counts[1:].tolist()
    ):
        path_scores[:, start : start + count] += _viterbi_transition(
            path_scores[:, prev_start : prev_start + count], penalty
        )
    return path_scores.take(slots, axis=1)


def viterbi_spans(
    scores: np.ndarray,
    words: TokenizedTexts,
    penalty: float,
    chunk_size: int = _CHUNK_WORDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and label of each span on each text's best path, given ``scores[label, word]``."""
    n_words, counts = scores.shape[1], words.counts
    path_scores = _viterbi_scores(scores, words, penalty, chunk_size)

    # Backtrack: a path keeps its label back to the most recent word where switching from the best label scored higher.
    switch_points = np.append(
        -1, np.flatnonzero(path_scores - path_scores.max(axis=0) < -penalty)
    )
    span_ends = words.offsets[1:][counts > 0] - 1
    text_starts = words.offsets[:-1][counts > 0]
    spans = [np.zeros((2, 0), np.int64)]
    while len(span_ends):
        labels = path_scores[:, span_ends].argmax(axis=0)
        prev_ends = (
            switch_points[
                np.searchsorted(switch_points, labels * n_words + span_ends) - 1
            ]
            - labels * n_words
        )
        spans.append(np.stack([np.maximum(prev_ends + 1, text_starts), labels]))
        span_ends = prev_ends[prev_ends >= text_starts]
        text_starts = text_starts[prev_ends >= text_starts]
    span_starts, labels = np.hstack(spans)
    return np.sort(span_starts), labels[span_starts.argsort()]


@dataclass(frozen=True)
class LanguageModel:
    """A character n-gram language classifier, with ``languages`` ordered most frequent first.

    ``log_chances[language, bucket]`` holds log probabilities, and ``uses_script[language, script]`` is a boolean mask.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray
    uses_script: np.ndarray

    def _word_scores(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``scores[language, word]`` (best is 0), each word's letter count, and whether its script is known."""
        offsets, scripts, buckets = _extract_char_features(words)
        alpha_words = np.flatnonzero(scripts)
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        for lang_scores, log_probs in zip(scores, self.log_chances):
            lang_scores[alpha_words] = (
                np.add.reduceat(sum(map(log_probs.take, buckets)), offsets[alpha_words])
                / _MAX_NGRAM_ORDER
            )
        is_candidate = self.uses_script.take(scripts, axis=1)
        is_known_script = is_candidate.any(axis=0)
        scores -= np.max(
            scores, axis=0, where=is_candidate, initial=scores.min(initial=0)
        )
        scores = np.where(
            is_candidate,
            np.maximum(scores, -_MAX_EVIDENCE),
            np.float32(_WRONG_SCRIPT_SCORE) * is_known_script,
        )
        return scores, np.diff(offsets), is_known_script

    def predict(self, texts: pa.Array, penalty: float = SWITCH_PENALTY) -> pa.Array:
        """Return a ``PREDICTION_SCHEMA`` struct for each text. Texts must not be null."""
        words = TokenizedTexts.of(texts)
        label_names = pa.array([*self.languages, UNDETERMINED])
        word_ids = words.coded.indices.to_numpy()
        scores, letter_counts, is_known_script = (
            array.take(word_ids, axis=-1)
            for array in self._word_scores(words.coded.dictionary)
        )
        span_starts, labels = viterbi_spans(scores, words, penalty)
        rows = words.rows[span_starts]
        span_lengths = np.diff(span_starts, append=len(word_ids))

        letters_by_lang = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            letters_by_lang,
            (rows, labels),
            np.add.reduceat(letter_counts * is_known_script, span_starts),
        )
        top_labels = letters_by_lang.argmax(axis=1)
        logits = np.zeros_like(letters_by_lang)
        np.add.at(
            logits,
            rows,
            (
                np.add.reduceat(scores, span_starts, axis=1)
                * (labels == top_labels[rows])
            ).T,
        )
        likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
        n_letters = np.diff(lengths_to_offsets(letter_counts)[words.offsets])
        score = (
            letters_by_lang.max(axis=1)
            / np.maximum(n_letters, 1)
            * likelihoods[np.arange(len(texts)), top_labels]
            / likelihoods.sum(axis=1)
        )

        spans = to_struct_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            first_word=span_starts - words.offsets[rows],
            n_words=span_lengths,
            lang=label_names.take(
                np.where(n_letters[rows] > 0, labels, len(self.languages))
            ),
        )
        lang = label_names.take(
            np.where(n_letters > 0, top_labels, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [lang, pa.array(score), spans], ["lang", "score", "spans"]
        )


def _count_features(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's counts as the nonzero cells of a matrix with a row per language: n-gram buckets, then scripts."""
    counts = np.zeros((len(languages), _N_BUCKETS + _N_SCRIPTS), np.int64)
    for docs in rebatch_by_bytes(batches):
        for language in docs["lang"].unique():
            encoded_words = TokenizedTexts.of(
                docs["text"].filter(pc.equal(docs["lang"], language))
            ).coded
            word_counts = np.bincount(encoded_words.indices.to_numpy())
            offsets, scripts, buckets = _extract_char_features(encoded_words.dictionary)
            lang_counts = counts[languages.index(language.as_py())]
            np.add.at(lang_counts[_N_BUCKETS:], scripts, word_counts * (scripts > 0))
            for bucket_ids in buckets:
                np.add.at(
                    lang_counts, bucket_ids, np.repeat(word_counts, np.diff(offsets))
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})


def train(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Train a model on the ``text`` of up to about ``max_documents`` rows per non-null ``lang``.

    Languages whose texts contain no letters are skipped. If none remain, the model labels every text as undetermined.
    """
    labeled_df = (
        ship_package_to_executors(docs)
        .filter(F.col("lang").isNotNull())
        .select("lang", clean_text().alias("text"))
    )
    doc_counts = (
        labeled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = [language for language, _ in doc_counts]
    counts = np.zeros((len(languages), _N_BUCKETS + _N_SCRIPTS))
    if doc_counts:
        lang_doc_count = F.map_from_arrays(
            F.lit(languages), F.lit([count for _, count in doc_counts])
        )[F.col("lang")]
        sample_df = labeled_df.filter(
            F.pmod(F.xxhash64("text"), lang_doc_count) < max_documents
        )
        cells = sample_df.mapInArrow(
            partial(_count_features, languages), "cell long, count long"
        )
        cells, totals = cells.groupBy("cell").sum("count").toArrow().columns
        counts.ravel()[cells.to_numpy()] = totals.to_numpy()

    trained_indices = np.flatnonzero(counts.any(axis=1))
    if not len(trained_indices):
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, _N_BUCKETS), np.float32),
            np.zeros((1, _N_SCRIPTS), bool),
        )
    probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[trained_indices], [_N_BUCKETS])
    )
    log_probs = np.log(probs + _SMOOTHING * probs.mean(axis=0) + 1e-12).astype(
        np.float32
    )
    return LanguageModel(
        tuple(languages[index] for index in trained_indices),
        log_probs,
        script_shares >= _MIN_SCRIPT_SHARE,
    )


def detect_language(
    model: LanguageModel, text: Column, penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct of the whole text's labeled word ``spans``, the ``lang`` with the most letters, and its ``score``.

    The score, from 0 to 1, is that language's share of the letters times its probability for those words. A text that
    is null or has no letters is ``und`` with a score of 0. Words in an unknown script count toward no language. Ties
    go to the more frequent language. Predictions depend only on the text, so identical texts get identical results.
    """
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})],
            _BATCH_BUDGET // max(len(broadcast_model.value.languages), 4),
        )
        return pa.concat_arrays(
            [broadcast_model.value.predict(batch["text"], penalty) for batch in batches]
        )

    return predict(clean_text(text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, preserving all columns.

    The filter depends only on the text, so duplicate rows are kept or dropped together and nulls in other columns have
    no effect. Empty input produces empty output.
    """
    return docs.filter(detect_language(model, F.col("text"))["score"] >= min_score)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents, then return every document's predicted language and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    prediction = detect_language(train(docs.filter(~held_out)), F.col("text"))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    n_spans = F.size("found.spans").alias("n_spans")
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        n_spans,
    )
