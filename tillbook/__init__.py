"""Spark pipelines to ingest, enrich, audit and forecast daily item sales for a chain of shops."""

__version__ = "0.1.0"
