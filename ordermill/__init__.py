"""A sales data lake on Spark with Raw, quarantine, Silver and Gold layers and supporting jobs."""

__version__ = "0.1.0"
