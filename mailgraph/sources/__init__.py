"""Readers and writers for the stored tables, the feed and the raw archive."""
