"""Generic DataFrame operators: merges, deduplication, as-of joins, change feeds and data tests."""
