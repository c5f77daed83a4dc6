"""Data access for input tables, the landing zone, partitioned directories and the catalog."""
