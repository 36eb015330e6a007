"""Geo-analytics for social network events, built on Apache Spark."""

__version__ = "0.1.0"
