"""Readers and writers for datasets, raw files, saved results and incrementally updated tables."""
