"""Preparing text corpora for language-model training: filters, deduplication, extraction and packing."""
