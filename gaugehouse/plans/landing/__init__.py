"""Loading, views, validation, monitoring and compaction for the raw landing table."""
