"""Ingest, clean, model and report on docked bike-share trips with PySpark."""

__version__ = "0.1.0"
