"""Filter URLs against an arbitrarily large table of allow/block rules, using a sort-merge range join.

With its host reversed, a rule is a prefix of every key it matches: ``example.com/en/`` becomes ``com.example#/en/``.
In sort order those keys form an interval, and any two intervals are either nested or disjoint. A single sweep over
the sorted rules and keys, with a stack of open intervals, therefore finds the longest prefix match for every key.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratiform.llm.runtime import ship_package_to_executors
from stratiform.operators.ranking import top_n_per_group
from stratiform.sources.storage import materialize
from stratiform.sources.tables import create_local_dataframe, read_table

# Rules applied to the pages table, as (verdict, host, path).
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Sample size and key truncation for the range partition bounds. These affect load balancing only, not results.
_SAMPLES_PER_RANGE = 40
_MAX_BOUND_BYTES = 200


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reverse_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return (
        F.concat(F.array_join(labels, "."), F.lit("#"), path)
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(F.col("verdict").isin("allow", "block") & (host != ""))
    grouped_rules = valid_rules.groupBy(
        _key(_reverse_host_labels(host), path),
        F.size(_reverse_host_labels(host)).alias("depth"),
        F.concat(host, path).alias("rule"),
    )
    return grouped_rules.agg(F.max("verdict").alias("verdict"))


def _build_probe_keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build a probe key for each URL's host and parent domains, limited to the depths that have rules."""
    labels = _reverse_host_labels(F.col("host"))
    exploded = urls.withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
    exploded = exploded.filter(F.col("depth") <= F.size(labels))
    return exploded.withColumn(
        "key", _key(F.slice(labels, 1, F.col("depth")), F.col("path"))
    )


def _sample_range_bounds(events: DataFrame, n_ranges: int) -> list[bytes]:
    sample = events.orderBy(F.xxhash64("key", "host")).select(
        F.substring("key", 1, _MAX_BOUND_BYTES)
    )
    keys = sorted(bytes(key) for (key,) in sample.take(n_ranges * _SAMPLES_PER_RANGE))
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _assign_range_partitions(
    bounds: list[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each rule to every range its interval overlaps, and assign each probe to one range covering its key.

    A hot key such as ``com#/`` appears as several consecutive bounds. Its probes are salted across those ranges
    to reduce skew.
    """
    bound_counts = {
        bound: bisect_right(bounds, bound) - index
        for index, bound in reversed(list(enumerate(bounds)))
    }
    for batch in batches:
        row_indices, range_ids = [], []
        for row_index, (key, rule, salt) in enumerate(
            zip(*(batch[name].to_pylist() for name in ("key", "rule", "range")))
        ):
            last_range = bisect_right(bounds, key)
            first_range = last_range - bound_counts.get(key, 0)
            if rule is None:
                target_ranges = [first_range + salt % (last_range - first_range + 1)]
            else:
                target_ranges = range(
                    first_range, bisect_right(bounds, key + b"\xff") + 1
                )
            row_indices += [row_index] * len(target_ranges)
            range_ids += target_ranges
        yield batch.drop_columns("range").take(row_indices).append_column(
            "range", pa.array(range_ids, pa.int64())
        )


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each probe to the innermost rule interval containing it, dropping unmatched probes."""
    stack = []
    for batch in batches:
        matched = []
        for event in batch.to_pylist():
            while stack and not (
                event["range"] == stack[-1]["range"]
                and event["key"].startswith(stack[-1]["key"])
            ):
                stack.pop()
            if event["rule"] is not None:
                stack.append(event)
            elif stack:
                matched.append(
                    event | {"rule": stack[-1]["rule"], "verdict": stack[-1]["verdict"]}
                )
        yield pa.RecordBatch.from_pylist(matched, batch.schema)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each page's ``url``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL path. The longest rule takes precedence; ties go to the longer
    host, then to block over allow. Rules with no host or verdict are ignored, and a null path matches every path.

    A null URL, or one without ``://``, gets an empty host and path. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Every input row is returned once, including duplicates, and existing columns with the four
    output names are overwritten. URLs are never truncated for matching. Empty ``pages`` gives an empty result, and
    empty ``rules`` gives every page the default verdict.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _lower_ascii(host), "path": path}).drop(
        "rule", "verdict"
    )
    intervals = _build_rule_intervals(rules)
    depths = intervals.agg(F.collect_set("depth")).first()[0]
    distinct_urls = materialize(
        parsed_pages.select("host", "path").distinct(), "addresses"
    )
    events = _build_probe_keys(distinct_urls, depths).unionByName(
        intervals, allowMissingColumns=True
    )

    bounds = _sample_range_bounds(
        events, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted = ship_package_to_executors(events.withColumn("range", F.xxhash64("host")))
    schema = salted.schema.toNullable()
    partitioned = salted.mapInArrow(
        partial(_assign_range_partitions, bounds), schema
    ).repartition("range")
    matches = partitioned.sortWithinPartitions(
        "range", "key", F.asc_nulls_last("rule")
    ).mapInArrow(_match_innermost_rules, schema)

    best_matches = top_n_per_group(
        matches,
        ["host", "path"],
        [F.length("rule").desc(), F.desc("depth")],
        1,
        "place",
    )
    joined = parsed_pages.join(
        best_matches.select("host", "path", "rule", "verdict"), ["host", "path"], "left"
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page."""
    rules = create_local_dataframe(
        spark,
        PAGE_RULES,
        StructType.fromDDL("verdict string, host string, path string"),
    )
    verdicts = judge_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
