"""Company financial statements on Spark: collect, clean, load, report, stream and model."""

__version__ = "0.1.0"
