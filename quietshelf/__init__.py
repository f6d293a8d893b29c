"""Quietshelf: Spark jobs that find highly rated but little-known books."""

__version__ = "0.1.0"
