"""A retail sales warehouse on Spark: loads, quality checks, reports and analyses."""

__version__ = "0.1.0"
