"""Data quality checks that validate the feed and raw tables before reporting."""
