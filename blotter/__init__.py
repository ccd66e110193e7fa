"""Incident analytics on Spark: hotspots, weekly risk patterns and clusters of related incidents."""

__version__ = "0.1.0"
