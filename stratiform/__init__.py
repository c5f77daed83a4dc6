"""Stratiform: ingest, curate and analyse nested weather documents on Apache Spark."""

__version__ = "0.1.0"
