"""Load, validate and analyse hospital admission records on Apache Spark."""

__version__ = "0.1.0"
