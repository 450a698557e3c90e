"""Bus punctuality analytics on Spark: ingestion, warehouse models, reports and streaming jobs."""

__version__ = "0.1.0"
