"""Readers, writers and persisted state. All paths may be on any Hadoop-compatible file system."""
