"""Tarn: Spark jobs for event streams and the versioned Parquet tables that they feed."""

__version__ = "0.1.0"
