"""Registry of named queries and lookup of their reference SQL."""

import importlib
import importlib.util

from stratiform.cli import discover_queries

QUERIES = discover_queries()

# These are tested against error bounds and held-out data instead of reference SQL.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_observations",
    "approx_frequent_areas",
    "climate_clusters",
    "condition_classifier",
    "sample_documents",
    "temperature_nowcast_model",
    "unusual_reading_scores",
}


def get_reference_sql(name):
    """Return the SQL constant named after the query from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )
