"""Operators that prepare text for training language models: filters, deduplication, rendering, encoding."""
