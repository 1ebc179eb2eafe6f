"""I/O for raw feeds, the partitioned dataset, upsert tables and scratch storage."""
