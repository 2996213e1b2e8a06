"""Preparing text for language-model training: deduplication, filtering, scanning and encoding."""
