"""E-mail delivery event analytics on Spark: from signed webhook posts to reports and models."""

__version__ = "0.1.0"
