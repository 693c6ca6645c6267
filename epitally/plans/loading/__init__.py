"""Jobs that load the raw tables from the feed and the clean table from the raw tables."""
