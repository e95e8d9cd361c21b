"""Preparation of text corpora for language-model training: deduplication, filtering, scoring, packing."""
