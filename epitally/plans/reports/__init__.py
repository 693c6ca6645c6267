"""Reports on the clean table: the latest day, calendar months and date ranges."""
