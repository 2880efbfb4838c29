"""Spark jobs that load, clean and analyse data on global economic disruption."""

__version__ = "0.1.0"
