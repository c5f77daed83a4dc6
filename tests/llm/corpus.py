"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block row rows part size key keys node home start bytes shard digest group before identity epochs quality weight
    rest c0 kept rank score range depth place copy offset _range _group asked stored found
""".split()

_SYLLABLES = "ba do fi gu ka le mo ni pu ra se ti vo wu xa ze".split()


def generate_text(seed, n_words):
    """Generate random words. Texts from different seeds have almost no n-gram overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40):x}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, "web"),
    (9003, " \t\r\n\x0b\x0c ", "en", None),
    (9004, "one", None, None),
    (
        9005,
        "Größe, İSTANBUL été ́a b c \x00 \x1c 漢字 🙂🙂 it's <|endoftext|> 12",
        "de",
        "web",
    ),
    (9006, generate_text("long", 30_000), "en", "books"),
    (9007, "x" * 20_000, "en", "web"),
    (9008, "again and " * 3000, "en", "web"),
    (9009, generate_text("twice", 80), "en", "web"),
    (9009, generate_text("twice", 80), "en", "web"),
    (9009, generate_text("same id", 80), "en", "web"),
    (None, generate_text("no id", 70), "en", "web"),
    (None, generate_text("twice", 80), "en", "web"),
    (None, None, None, None),
    (-(2**63), generate_text("least id", 60), "en", ""),
    (2**63 - 1, generate_text("greatest id", 60), "en", "Ωmega"),
]


def make_document_rows(count, sources=("web", "books", "news")):
    return [
        (n, generate_text(n, 5 + n * 37 % 300), "en", sources[n % len(sources)])
        for n in range(count)
    ]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text[, lang, source])`` rows, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def row_counts(df):
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def write_sample_with_extra_rows(output_dir, sample_dir, table_name, rows):
    """Copy a sample table to ``output_dir`` with ``rows`` (dicts) appended, and return the directory path."""
    table = pq.read_table(Path(sample_dir, f"{table_name}.parquet"))
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
        output_dir / f"{table_name}.parquet",
    )
    return str(output_dir)


def assert_matches_sql(result, sql, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        )
        assert_same_rows(result.toArrow(), connection.sql(sql).to_arrow_table())
