"""Load, profile and model tables of any size with Apache Spark."""

__version__ = "0.1.0"
