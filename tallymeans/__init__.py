"""Word statistics, mean-centred rating rankings and clustering evaluation on PySpark."""

__version__ = "0.1.0"
