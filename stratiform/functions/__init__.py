"""Column expressions for fault-tolerant parsing, timezone-naive time arithmetic, JSON and geospatial calculations."""
