"""Preparing text corpora for language-model training: scans, filters, models, deduplication and packing."""
