"""Data quality checks for the raw feeds (pre-load) and the star schema (post-load)."""
