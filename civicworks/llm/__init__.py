"""Operators for preparing text corpora: deduplication, language and quality filters, extraction, mixing, tokenising."""
