"""Operators for preparing training text: deduplication, nearest neighbours,
quality and toxicity scores, tokenising, packing and personal data."""
