"""Quantile forecasts of returns for a panel of daily price series, built on Apache Spark."""

__version__ = "0.1.0"
