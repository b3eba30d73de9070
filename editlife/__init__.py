"""Spark jobs that measure how long wiki contributions survive, from raw history dumps to contributor scores."""

__version__ = "0.1.0"
