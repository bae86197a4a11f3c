"""A Spark warehouse that builds a star schema and reports from a music service's raw JSON feeds."""

__version__ = "0.1.0"
