"""Cartilha: a Spark data lake for a school literacy indicator, from ingestion to forecasting."""

__version__ = "0.1.0"
