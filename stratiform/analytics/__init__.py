"""Reports on the curated table, the raw documents and the fetch log."""
