"""Readers and writers for input tables, buckets, the lake and persisted tables."""
