"""Preparation of text for training language models: filtering, deduplication, formatting and packing."""
