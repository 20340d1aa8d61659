"""Market-data ingestion, microstructure features, signal research and trading reports on PySpark."""

__version__ = "0.2.0"
