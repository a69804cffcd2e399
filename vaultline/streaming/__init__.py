"""Structured Streaming feeds of the raw vault and the daily fact."""
