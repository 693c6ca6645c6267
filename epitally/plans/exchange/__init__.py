"""Ingestion and export jobs for feed pages, files, the catalog and SQL databases."""
