"""A marketplace order warehouse on Spark: ingestion, modelling, data quality, reporting and ML."""

__version__ = "0.1.0"
