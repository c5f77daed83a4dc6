"""Batch jobs that build the curated table from fetched responses and maintain it."""
