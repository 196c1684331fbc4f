"""Load, maintain and query temporal tables with PySpark."""

__version__ = "0.1.0"
