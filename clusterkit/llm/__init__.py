"""Operators that prepare text corpora for language-model training: near-duplicate and
exact deduplication, toxicity and quality scoring, licence scans, source mixing, chat
formatting, vector search, packing and main-text extraction."""
