"""Pack documents into training sequences so that lexically related documents share a sequence.

The corpus is split into shards of a few megabytes, each with its own BM25 index. A seed document starts a sequence and
is used to query the index; the highest-scoring unused documents fill the sequence. A document that overflows is split
and its remainder seeds the next sequence, so only the last sequence of a shard needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
    stable_argsort,
    to_struct_list_array,
)
from stratiform.llm.blocks import ROW_BYTES, rebatch_by_bytes
from stratiform.llm.runtime import ship_package_to_executors
from stratiform.llm.tokens import Vocabulary, encoder_of, get_word_bpe_vocabulary
from stratiform.llm.words import TokenizedTexts, select_id_and_text
from stratiform.operators.totals import with_exclusive_cumsum
from stratiform.sources.storage import materialize
from stratiform.sources.tables import read_table

WINDOW = 2048
SHARD_BYTES = 4 << 20
QUERY_TERMS = 32

SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""

_SEGMENT_COLUMNS = ["doc_id", "start", "length", "doc_tokens"]

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# Score for duplicates of a document already in the sequence, ranking them below all other unused documents.
_FALLBACK_SCORE = -1.0


class Bm25Index:
    """BM25 inverted index over a shard. A document's query consists of its top ``query_terms`` terms by weight."""

    def __init__(self, words: TokenizedTexts, query_terms: int = QUERY_TERMS) -> None:
        self._size = n_docs = len(words.counts)
        term_doc_pairs = np.sort(
            words.coded.indices.to_numpy().astype(np.int64) << 32 | words.rows
        )
        pair_offsets = run_offsets(term_doc_pairs)
        terms = term_doc_pairs[pair_offsets[:-1]] >> 32
        docs = term_doc_pairs[pair_offsets[:-1]] & 0xFFFFFFFF
        counts = np.diff(pair_offsets)
        # Drop terms that occur in only one document, since they cannot match another.
        shared_indices = np.flatnonzero(np.bincount(terms)[terms] > 1)
        terms = terms[shared_indices]
        docs = docs[shared_indices]
        counts = counts[shared_indices]

        self._lengths = np.bincount(terms)
        self._starts = lengths_to_offsets(self._lengths)
        idf = np.log1p((n_docs - self._lengths + 0.5) / (self._lengths + 0.5))
        length_norm = _K1 * (
            1 - _B + _B * words.counts * n_docs / max(words.offsets[-1], 1)
        )
        self._docs = docs
        self._weights = idf[terms] * counts * (_K1 + 1) / (counts + length_norm[docs])

        # Positive floats sort in the same order as their bit patterns, so inverting the bits gives descending order.
        descending_weight_key = ~self._weights.astype(np.float32).view(np.uint32)
        self._terms_by_weight = terms[
            stable_argsort(docs << 32 | descending_weight_key)
        ]
        n_terms = np.bincount(docs, minlength=n_docs)
        self._query_starts = lengths_to_offsets(n_terms)[:-1]
        self._query_ends = self._query_starts + np.minimum(n_terms, query_terms)

    def scores(self, query_doc: int) -> np.ndarray:
        """Return every document's BM25 score for the query terms of ``query_doc``."""
        terms = self._terms_by_weight[
            self._query_starts[query_doc] : self._query_ends[query_doc]
        ]
        postings = ranges(self._starts[terms], self._lengths[terms])
        return np.bincount(self._docs[postings], self._weights[postings], self._size)


def _order_documents(
    index: Bm25Index,
    sizes: list[int],
    duplicate_offsets: np.ndarray,
    window: int,
    n_filled: int,
) -> np.ndarray:
    """Return the order in which to pack documents, given that the first window already holds ``n_filled`` tokens.

    ``duplicate_offsets`` delimits groups of duplicate rows, which go to different sequences where possible.
    """
    group_ids = np.repeat(
        np.arange(len(duplicate_offsets) - 1), np.diff(duplicate_offsets)
    )
    order = []
    scores = np.zeros(len(sizes))
    used_penalty = np.zeros(len(sizes))
    for _ in sizes:
        doc = int(scores.argmax())
        n_filled = n_filled % window
        used_penalty[doc] = -np.inf
        if not order or n_filled == 0 or n_filled + sizes[doc] > window:
            scores = index.scores(doc) + used_penalty
        duplicates = slice(
            duplicate_offsets[group_ids[doc]], duplicate_offsets[group_ids[doc] + 1]
        )
        scores[duplicates] = used_penalty[duplicates] + _FALLBACK_SCORE
        order.append(doc)
        n_filled += sizes[doc]
    return np.array(order)


def _split_into_sequences(
    segments: pa.RecordBatch,
    token_ids: list[np.ndarray],
    first_sequence_id: int,
    window: int,
    pad_id: int,
) -> pa.RecordBatch:
    """Split consecutive document segments and their token IDs into sequences of length ``window``, padding the last."""
    starts = lengths_to_offsets(segments["length"].to_numpy())
    window_starts = np.arange(0, starts[-1] + window, window)
    piece_offsets = np.union1d(starts, window_starts[:-1])
    sequence_offsets = np.minimum(window_starts, starts[-1])
    segment_indices = np.searchsorted(starts, piece_offsets[:-1], "right") - 1
    pieces = to_struct_list_array(
        np.searchsorted(piece_offsets, sequence_offsets),
        doc_id=segments["doc_id"].take(segment_indices),
        start=segments["start"].to_numpy()[segment_indices]
        + piece_offsets[:-1]
        - starts[segment_indices],
        length=np.diff(piece_offsets),
        doc_tokens=segments["doc_tokens"].take(segment_indices),
        offset=piece_offsets[:-1] % window,
    )
    padded_ids = np.concatenate(
        [*token_ids, np.full(window_starts[-1] - starts[-1], pad_id, "<u4")],
        dtype="<u4",
    )
    columns = [
        first_sequence_id + np.arange(len(pieces)),
        np.diff(sequence_offsets),
        to_binary_array(padded_ids, window_starts),
        pieces,
    ]
    return pa.record_batch(columns, ["sequence_id", "n_tokens", "ids", "pieces"])


def _pack_shard(
    shard_id: int,
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    window: int,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one shard, carrying the last sequence of each batch over to the next batch.

    A shard has multiple batches only if it contains very large or heavily duplicated rows.
    """
    last_sequence = None
    first_sequence_id = shard_id << 32
    carryover_segments = []
    carryover_ids = np.zeros(0, "<u4")
    for batch in batches:
        docs = batch.sort_by([("digest", "ascending"), ("doc_id", "ascending")])
        words = TokenizedTexts.of(docs["text"])
        token_ids, offsets = encoder_of(vocabulary).encode(docs["text"], words)
        sizes = np.diff(offsets)
        order = _order_documents(
            Bm25Index(words),
            sizes.tolist(),
            run_offsets(docs["digest"].to_numpy()),
            window,
            len(carryover_ids),
        )
        doc_segments = pa.record_batch(
            [docs["doc_id"].take(order), 0 * sizes, sizes[order], sizes[order]],
            _SEGMENT_COLUMNS,
        )
        ordered_ids = [
            carryover_ids,
            *(token_ids[offsets[doc] : offsets[doc + 1]] for doc in order),
        ]
        sequences = _split_into_sequences(
            pa.concat_batches([*carryover_segments, doc_segments]),
            ordered_ids,
            first_sequence_id,
            window,
            pad_id,
        )
        yield sequences[:-1]
        last_sequence = sequences[-1:]
        first_sequence_id = last_sequence["sequence_id"][0].as_py()
        n_tokens = last_sequence["n_tokens"][0].as_py()
        carryover_segments = [
            pa.RecordBatch.from_struct_array(last_sequence["pieces"].flatten()).select(
                _SEGMENT_COLUMNS
            )
        ]
        carryover_ids = np.frombuffer(last_sequence["ids"][0].as_py(), "<u4", n_tokens)
    yield last_sequence


def _assign_shards(
    docs: DataFrame, related_by: Sequence[str], shard_bytes: int
) -> DataFrame:
    """Assign rows to shards by cumulative group size, so large groups are split and small groups share a shard."""
    rows = select_id_and_text(docs, F.struct(F.lit(0), *related_by).alias("group"))
    groups = rows.groupBy("group").agg(
        F.sum(F.octet_length("text") + ROW_BYTES).alias("size")
    )
    # Materializing gives Spark size statistics, so it can broadcast a small groups table instead of shuffling the text.
    groups = materialize(
        with_exclusive_cumsum(groups, [], ["group"], "size", "before"), "groups"
    )
    joined = rows.join(groups, "group", "left").withColumn(
        "digest", F.xxhash64("doc_id", "text")
    )
    shard_id = F.floor((F.col("before") + F.pmod("digest", "size")) / shard_bytes)
    return joined.select(shard_id.alias("shard"), "digest", "doc_id", "text")


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = WINDOW,
    related_by: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence, with its ``n_tokens``, ``ids`` padded to ``window``, and source ``pieces``.

    ``ids`` holds token IDs as little-endian uint32 values. A piece is a span of ``length`` tokens beginning at
    ``start`` in a document of ``doc_tokens`` tokens, located at ``offset`` in the sequence. Every token belongs to
    exactly one piece. Documents with equal values in the ``related_by`` columns, including nulls, are sharded together;
    other columns are ignored.

    Null or empty text encodes to just the end-of-text token, and long texts span multiple sequences. Null and duplicate
    document IDs get no special handling. Duplicate rows are all packed, in separate sequences as long as the shard has
    other documents left. Score ties are broken by a hash of ID and text. Empty input produces no sequences.
    """

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_shard(
            key[0].as_py(),
            rebatch_by_bytes(batches, 2 * shard_bytes),
            vocabulary,
            window,
            pad_id,
        )

    shards = ship_package_to_executors(
        _assign_shards(docs, related_by, shard_bytes)
    ).groupBy("shard")
    return shards.applyInArrow(pack_shard, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's ``ids`` and their CRC32 checksum."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    piece_ids = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    checksum = F.crc32(piece_ids).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_ids.alias("ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2048-token sequences and return the position of each document piece."""
    sequences = pack(
        read_table(spark, data_dir, "documents"),
        get_word_bpe_vocabulary(),
        related_by=("lang", "source"),
    )
    return explode_pieces(sequences).drop("ids")
