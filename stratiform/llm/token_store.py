"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory containing:

- ``shard-<n>.bin``: raw little-endian token ids, in ascending order of ``n`` and ``doc_id``.
- ``index-<n>.bin``: the index partition for keys that hash to ``n``. It holds the byte length of a minimal perfect
  hash function, the serialized function, and one ``_INDEX_ENTRY_DTYPE`` record per slot. Each record's fingerprint
  verifies that it belongs to the requested key.
- ``keys``: a Parquet table of all keys. A key is a ``doc_id`` plus ``copy``, the row number within that id.
- ``store.json``: the token id dtype and the number of index partitions. It is written last, as the commit marker.

Tasks write to a temporary file and then rename it, so a failed or retried task never exposes a partial file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.arrays import to_binary_array, lengths_to_offsets, run_offsets
from stratiform.llm.blocks import task_unique_id, rebatch_by_bytes
from stratiform.llm.perfect_hash import PerfectHash, hash_keys
from stratiform.llm.runtime import ship_package_to_executors
from stratiform.llm.tokens import Vocabulary, encoder_of, get_word_bpe_vocabulary
from stratiform.llm.words import select_id_and_text
from stratiform.operators.totals import with_exclusive_cumsum
from stratiform.sources import storage
from stratiform.sources.tables import read_table

SHARD_TOKENS = 1 << 28
INDEX_KEYS = 1 << 16

# ``offset`` is the document's token offset within its shard, and ``start`` is its token offset within the whole store.
_LOCATION_FIELDS = ("shard", "offset", "n_tokens", "start")
_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _LOCATION_FIELDS)]
)

# These seeds are distinct from those used by the levels of a perfect hash.
_PART_SEED, _FINGERPRINT_SEED = 1000, 1001

_TOKENS_PER_READ = 1 << 21


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop-style URI to a file system and path, like ``FileSystem.from_uri``."""
    return FileSystem.from_uri(uri.removeprefix("file:"))


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _locate(uri)
    return fs.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = _locate(uri)
    tmp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp_path) as file:
        yield file
    fs.move(tmp_path, path)


def _build_index_keys(
    doc_ids: pa.Array | pa.ChunkedArray, copies: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    tags = 2 * np.asarray(copies) + np.asarray(doc_ids.is_null())
    return np.stack([np.asarray(doc_ids.fill_null(0)), tags], axis=1).view(np.uint64)


@lru_cache(maxsize=1024)
def _read_index_hash(uri: str, version: str) -> tuple[PerfectHash, int]:
    """Return an index file's perfect hash and the byte offset of its entries. Empty partitions have no file."""
    fs, path = _locate(uri)
    if fs.get_file_info(path).type == FileType.NotFound:
        return PerfectHash.of(np.zeros((0, 2), np.uint64)), 0
    with _open_input_file(uri) as file:
        size = int.from_bytes(file.read(8), "little")
        return PerfectHash.from_bytes(file.read(size)), 8 + size


@dataclass(frozen=True)
class TokenStore:
    """A token store on a file system accessible to both Spark and PyArrow. ``version`` is unique to each write."""

    folder: str
    id_type: str
    n_parts: int
    version: str

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open a committed store at an absolute path or URI."""
        with _open_input_file(f"{folder}/store.json") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def _parts(self, keys: np.ndarray) -> np.ndarray:
        return (hash_keys(keys, _PART_SEED) % np.uint64(self.n_parts)).astype(np.int64)

    def _with_parts(self, keys_df: DataFrame) -> DataFrame:
        @F.arrow_udf("long")
        def compute_partition(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
            return pa.array(self._parts(_build_index_keys(doc_ids, copies)))

        return ship_package_to_executors(keys_df).withColumn(
            "part", compute_partition("doc_id", "copy")
        )

    def _write_index(self, locations: pa.Table) -> pa.Table:
        keys = _build_index_keys(locations["doc_id"], locations["copy"])
        perfect_hash = PerfectHash.of(keys)
        entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        entries["fingerprint"][slots] = hash_keys(keys, _FINGERPRINT_SEED)
        for name in _LOCATION_FIELDS:
            entries[name][slots] = locations[name].to_numpy()
        header = perfect_hash.to_bytes()
        with _atomic_write(f"{self.folder}/index-{locations['part'][0]}.bin") as file:
            file.write(len(header).to_bytes(8, "little") + header + entries.tobytes())
        return locations.select(["doc_id", "copy"])

    def _entries(
        self, partition: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition, and return the indices of the keys found and their entries."""
        uri = f"{self.folder}/index-{partition}.bin"
        perfect_hash, entries_offset = _read_index_hash(uri, self.version)
        slots = perfect_hash.slots(keys)
        rows = np.flatnonzero(slots >= 0)
        if not len(rows):
            return rows, np.empty(0, _INDEX_ENTRY_DTYPE)
        min_slot = slots[rows].min()
        max_slot = slots[rows].max()
        with _open_input_file(uri) as file:
            content = file.read_at(
                (max_slot - min_slot + 1) * _INDEX_ENTRY_DTYPE.itemsize,
                entries_offset + min_slot * _INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(content, _INDEX_ENTRY_DTYPE)[slots[rows] - min_slot]
        is_match = entries["fingerprint"] == hash_keys(keys[rows], _FINGERPRINT_SEED)
        return rows[is_match], entries[is_match]

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with _open_input_file(f"{self.folder}/shard-{shard:015}.bin") as file:
            return np.frombuffer(
                file.read_at(count * itemsize, offset * itemsize), self.id_type, count
            )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent, using one index entry read and one shard read (no Spark)."""
        keys = _build_index_keys(pa.array([doc_id], pa.int64()), pa.array([copy]))
        _, entries = self._entries(self._parts(keys)[0], keys)
        return (
            self._ids(*entries[["shard", "offset", "n_tokens"]][0].item())
            if len(entries)
            else None
        )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch token ids, coalescing reads of documents that are contiguous in a shard."""
        for batch in batches:
            shards = batch["shard"].to_numpy()
            offsets = batch["offset"].to_numpy()
            batch_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            for start, end in pairwise(
                run_offsets(
                    shards,
                    offsets - batch_offsets[:-1],
                    batch_offsets[:-1] // _TOKENS_PER_READ,
                )
            ):
                ids = self._ids(
                    shards[start],
                    offsets[start],
                    batch_offsets[end] - batch_offsets[start],
                ).astype("<u4")
                docs = batch.slice(start, end - start).select(
                    ["doc_id", "copy", "start"]
                )
                yield docs.append_column(
                    "ids",
                    to_binary_array(
                        ids, batch_offsets[start : end + 1] - batch_offsets[start]
                    ),
                )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return each key found in the store with its ``start`` and its ``ids`` as little-endian 32-bit integers.

        If the ``copy`` column is missing or null, it defaults to 0, the first row with that ``doc_id``.
        """
        copy = F.coalesce("copy", F.lit(0)) if "copy" in keys_df.columns else F.lit(0)
        requested_df = self._with_parts(
            keys_df.select(
                F.col("doc_id").cast("long"), copy.cast("long").alias("copy")
            )
        )

        def lookup_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, entries = self._entries(
                    batch["part"][0].as_py(),
                    _build_index_keys(batch["doc_id"], batch["copy"]),
                )
                matched_keys = {
                    name: batch[name].take(rows) for name in ("doc_id", "copy")
                }
                yield pa.record_batch(
                    matched_keys
                    | {name: entries[name].copy() for name in _LOCATION_FIELDS}
                )

        locations_df = requested_df.groupBy("part").applyInArrow(
            lookup_locations, _long_columns_ddl("doc_id", "copy", *_LOCATION_FIELDS)
        )
        sorted_df = locations_df.repartition(
            "shard", F.floor(F.col("offset") / _TOKENS_PER_READ)
        )
        sorted_df = sorted_df.sortWithinPartitions("shard", "offset")
        return sorted_df.mapInArrow(
            self._fetch, "doc_id long, copy long, start long, ids binary"
        )


def _write_shards(
    store: TokenStore,
    vocabulary: Vocabulary,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's sorted documents, write them to shards, and yield each document's location."""
    blocks = rebatch_by_bytes(batches)
    for shard_index, first_block in enumerate(blocks):
        shard, n_written = task_unique_id(shard_index), 0
        with _atomic_write(f"{store.folder}/shard-{shard:015}.bin") as file:
            for docs in chain([first_block], blocks):
                ids, offsets = encoder_of(vocabulary).encode(docs["text"])
                file.write(ids.astype(store.id_type))
                location_columns = [
                    np.full(docs.num_rows, shard),
                    n_written + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    [docs["doc_id"], *location_columns],
                    ["doc_id", "shard", "offset", "n_tokens"],
                )
                n_written += len(ids)
                if n_written >= shard_tokens:
                    break


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int = SHARD_TOKENS,
    index_keys: int = INDEX_KEYS,
) -> TokenStore:
    """Tokenize every text, append the EOS token, and write a store to ``folder``, which must not exist yet.

    A shard is closed once it reaches ``shard_tokens`` tokens, and each index file holds about ``index_keys`` keys.
    Documents are never split or truncated. A null or empty text is encoded as just the EOS token. A null ``doc_id`` is
    a valid key and sorts last. Rows with duplicate ids are all stored, as copies 0, 1 and so on, ordered by a hash of
    their text. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    storage.ensure_folder(spark, folder)
    store = TokenStore(
        storage.qualify_path(spark, folder),
        encoder_of(vocabulary).id_type,
        1,
        uuid.uuid4().hex,
    )

    sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
    texts_df = ship_package_to_executors(
        select_id_and_text(docs, F.xxhash64("text").alias("digest"))
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    writer = partial(_write_shards, store, vocabulary, shard_tokens)
    locations_df = storage.materialize(
        sorted_df.mapInArrow(
            writer, _long_columns_ddl("doc_id", "shard", "offset", "n_tokens")
        ),
        "places",
    )

    store = replace(store, n_parts=locations_df.count() // index_keys + 1)
    shard_sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    numbered_df = with_exclusive_cumsum(
        locations_df, ["doc_id"], ["shard", "offset"], F.lit(1), "copy"
    )
    entries_df = numbered_df.join(
        with_exclusive_cumsum(shard_sizes_df, [], ["shard"], "size", "before"), "shard"
    )
    entries_df = store._with_parts(
        entries_df.withColumn("start", F.col("before") + F.col("offset")).drop(
            "size", "before"
        )
    )
    keys_df = entries_df.groupBy("part").applyInArrow(
        lambda group: store._write_index(group), "doc_id long, copy long"
    )
    storage.store(keys_df, f"{store.folder}/keys")
    storage.write_marker(spark, f"{store.folder}/store.json", json.dumps(asdict(store)))
    return store


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back by key, and return its offset, length and checksum."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        storage.new_scratch_folder(spark, "tokens"),
        get_word_bpe_vocabulary(),
    )
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return store.read(store.keys(spark)).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )
