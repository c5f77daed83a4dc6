"""Normalize a nested DataFrame into flat tables linked by ids."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stratiform.functions.links import (
    POSITION_BITS,
    LinkCollisionError,
    is_hashed,
    link_id,
)
from stratiform.functions.names import column, make_unique_name
from stratiform.operators.flatten import (
    LeafField,
    iter_struct_leaves,
    iter_schema_leaves,
)
from stratiform.operators.joins import NamedTable
from stratiform.session import overriding
from stratiform.sources.storage import materialize, store

# Target rows per task, summed over all tables, when joining them back. Small enough to sort without spilling.
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LinkedTable(NamedTable):
    """A relationalized table whose ``id`` is a foreign key to the ``link`` column of the ``parent`` table.

    ``traced`` has the same rows plus two lineage columns that identify each row's source without a join:
    ``origin``, its document key, and ``positions``, its index in each enclosing array.
    The root table has no ``parent``, ``link`` or ``traced``.

    ``packed_rows`` is the row count of a stored table with no hashed ids, where every id encodes its document key.
    """

    parent: str | None = None
    link: str | None = None
    traced: DataFrame | None = None
    packed_rows: int | None = None


def _disambiguate_names(leaves: Iterable[LeafField]) -> list[LeafField]:
    """Assign unique names to leaves that flatten to the same name, such as ``{"a.b": 1, "a": {"b": 2}}``."""
    leaves_by_name: dict[str, LeafField] = {}
    for leaf in leaves:
        name = make_unique_name(leaf.name, leaves_by_name)
        leaves_by_name[name] = leaf._replace(name=name)
    return list(leaves_by_name.values())


def _build_flat_columns(leaves: list[LeafField], link: Column) -> list[Column]:
    return [
        (
            F.when(F.size(value) > 0, link)
            if isinstance(data_type, ArrayType)
            else value
        ).alias(name)
        for name, value, data_type in leaves
    ]


def relationalize(
    documents_df: DataFrame,
    key_col: str,
    root_name: str = "root",
    keep_key: bool = True,
    only: Collection[str] | None = None,
) -> dict[str, LinkedTable]:
    """Split ``documents_df`` into a root table and one child table per array, keyed by table name.

    Structs are flattened to dotted names. Each array is replaced by a link id (null for a null or empty array),
    and its elements become the rows of the table ``<root_name>_<path>``, with the columns ``id``, ``index`` and
    ``<path>.val.<field>`` for each field, or ``<path>.val`` for non-struct elements.

    ``key_col`` must be a unique integer column. All link ids are derived from it, so each table is a lazy
    projection of the input that needs no shuffle. ``only`` restricts the result to the named tables and their
    ancestors.
    """
    document_key = column(key_col).cast("bigint")
    child_link = link_id(F.col("id"), F.col("index"))
    positions = F.array_append("above", F.col("index"))
    leaves = _disambiguate_names(
        leaf
        for leaf in iter_schema_leaves(documents_df.schema)
        if keep_key or leaf.name != key_col
    )
    tables = {
        root_name: LinkedTable(
            root_name, documents_df.select(*_build_flat_columns(leaves, document_key))
        )
    }

    def add_child_tables(
        parent_name: str,
        parent_df: DataFrame,
        fields: list[LeafField],
        link: Column,
        origin: Column,
        parent_positions: Column,
    ) -> None:
        for path, value, data_type in fields:
            name = make_unique_name(f"{root_name}_{path}", tables)
            is_selected = only is None or any(
                f"{selected}.".startswith(f"{name}.") for selected in only
            )
            if not (isinstance(data_type, ArrayType) and is_selected):
                continue
            exploded_df = parent_df.select(
                origin.alias("origin"),
                parent_positions.alias("above"),
                link.alias("id"),
                F.posexplode(value).alias("index", "element"),
            )
            child_leaves = _disambiguate_names(
                iter_struct_leaves(
                    f"{path}.val", F.col("element"), data_type.elementType
                )
            )
            traced_df = exploded_df.select(
                "origin",
                positions.alias("positions"),
                "id",
                "index",
                *_build_flat_columns(child_leaves, child_link),
            )
            tables[name] = LinkedTable(
                name,
                traced_df.drop("origin", "positions"),
                parent_name,
                path,
                traced_df,
            )
            add_child_tables(
                name, exploded_df, child_leaves, child_link, F.col("origin"), positions
            )

    add_child_tables(
        root_name,
        documents_df,
        leaves,
        document_key,
        document_key,
        F.array().cast("array<int>"),
    )
    return tables


def _write_and_check_ids(table: LinkedTable, path: str) -> LinkedTable:
    """Write a table, counting hashed ids during the write and checking for collisions only if there are any."""
    if table.parent is None:
        return replace(table, frame=store(table.frame, path))
    observation = Observation()
    is_first_hashed_element = is_hashed(F.col("id")) & (F.col("index") == 0)
    metrics = F.count_if(is_hashed(F.col("id"))).alias("hashed"), F.count("*").alias(
        "rows"
    )
    stored_df = store(table.frame.observe(observation, *metrics), path)
    if hashed_count := observation.get.get("hashed"):
        if (
            collision := stored_df.filter(is_first_hashed_element)
            .groupBy("id")
            .count()
            .filter(F.col("count") > 1)
            .first()
        ):
            raise LinkCollisionError(
                f"several lists of {table.name} have the id {collision.id}; give the documents dense keys"
            )
    is_packed = table.traced is not None and not hashed_count
    return replace(
        table,
        frame=stored_df,
        traced=None,
        packed_rows=observation.get.get("rows") if is_packed else None,
    )


def write_linked_tables(
    tables: Iterable[LinkedTable], output_dir: str
) -> dict[str, LinkedTable]:
    """Write each table as Parquet to a new subdirectory named after it, and return the stored tables.

    Most of the tables are narrow, so they are written concurrently to improve cluster utilization.
    """
    tables = list(tables)
    if not tables:
        return {}

    def write_table(table: LinkedTable) -> LinkedTable:
        # Documents without fields produce a root table with no columns, which Parquet cannot store.
        if not table.frame.columns:
            return table
        return _write_and_check_ids(table, f"{output_dir}/{quote(table.name, safe='')}")

    wrap_thread_target = inheritable_thread_target(tables[0].frame.sparkSession)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(wrap_thread_target(write_table), table) for table in tables
        ]
    return {table.name: future.result() for table, future in zip(tables, futures)}


def _join_subtree(
    tables: Mapping[str, LinkedTable], root_name: str, origin_col: str | None = None
) -> DataFrame:
    df = tables[root_name].frame
    for child in tables.values():
        if child.parent == root_name:
            aliases = {
                name: f"{child.link}.{name}"
                for name in ("id", "index", origin_col)
                if name
            }
            child_df = _join_subtree(tables, child.name, origin_col).withColumnsRenamed(
                aliases
            )
            is_linked = column(child.link) == column(aliases["id"])
            if origin_col:
                is_same_document = column(origin_col) == column(aliases[origin_col])
                df = df.join(child_df.hint("merge"), is_same_document & is_linked).drop(
                    child.link, aliases[origin_col]
                )
            else:
                df = df.join(child_df, is_linked).drop(child.link)
    return df


def _copartition_by_document(
    tables: Mapping[str, LinkedTable], root_name: str, origin_col: str
) -> dict[str, LinkedTable]:
    """Add the document key as ``origin_col`` to the root table and its descendants, and co-partition them by it."""
    parallelism = tables[root_name].frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        sum(table.packed_rows or 0 for table in tables.values()) // _ROWS_PER_TASK,
    )
    partitioned = {}

    def repartition_subtree(table: LinkedTable, depth: int) -> None:
        children = [child for child in tables.values() if child.parent == table.name]
        document_key = (
            F.shiftright("id", (depth - 1) * POSITION_BITS)
            if depth
            else column(children[0].link)
        )
        partitioned[table.name] = replace(
            table,
            frame=table.frame.withColumn(origin_col, document_key).repartition(
                num_partitions, origin_col
            ),
        )
        for child in children:
            repartition_subtree(child, depth + 1)

    repartition_subtree(tables[root_name], 0)
    return partitioned


def join_linked_tables(
    tables: Mapping[str, LinkedTable],
    root_name: str = "root",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Join the table ``root_name`` with all of its descendants in ``tables`` on their link ids.

    These are inner joins, so rows with a null link are dropped. They run bottom-up, which keeps wide rows out of
    all but the last shuffles. Each link column is replaced by ``<link>.id`` and ``<link>.index``.

    This shuffles the deepest rows once per level. If ``columns`` is given, stored tables without hashed ids are
    instead shuffled once each, by document key, and the join is eagerly materialized to scratch storage.
    """
    if columns is None:
        return _join_subtree(tables, root_name)
    selected_cols = list(map(column, columns))
    other_tables = [table for table in tables.values() if table.name != root_name]
    is_root_with_children = tables[root_name].parent is None and any(
        table.parent == root_name for table in other_tables
    )
    if not is_root_with_children or any(
        table.packed_rows is None for table in other_tables
    ):
        return _join_subtree(tables, root_name).select(*selected_cols)
    origin_col = make_unique_name("_origin", tables[root_name].frame.columns)
    # By default Spark would reshuffle for each join, even though the tables are already co-partitioned by document.
    with overriding(
        tables[root_name].frame.sparkSession,
        {"spark.sql.requireAllClusterKeysForCoPartition": "false"},
    ):
        return materialize(
            _join_subtree(
                _copartition_by_document(tables, root_name, origin_col),
                root_name,
                origin_col,
            ).select(*selected_cols),
            "rejoined",
        )
