"""A marketplace lakehouse on Spark: ETL from CSV exports to a star schema, plus analytics."""

__version__ = "0.1.0"
