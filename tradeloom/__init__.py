"""Spark jobs that process XML trade reports from a message topic into tables, analyses and files."""

__version__ = "0.1.0"
