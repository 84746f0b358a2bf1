"""Preparing a text corpus for language-model training: deduplication, filters, scoring, mixing and sharding."""
