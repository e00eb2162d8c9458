"""Air-quality analytics on Spark: ingest, clean, roll up, publish, report and monitor."""

__version__ = "0.1.0"
