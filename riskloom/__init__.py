"""Card-fraud features, scoring and model monitoring on Spark."""

__version__ = "0.1.0"
