"""Spark jobs for geotagged request logs, points of interest (POIs) and task dependency graphs."""

__version__ = "0.1.0"
