"""Daily reporting and analytics for a subscription business, on Apache Spark."""

__version__ = "0.1.0"
