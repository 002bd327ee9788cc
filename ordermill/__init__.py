"""Customer and order analytics on Apache Spark: import, audits, dashboard, features and repeat-purchase models."""

__version__ = "0.2.0"
