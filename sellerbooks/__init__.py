"""Bookkeeping and advertising analytics for marketplace sellers, on PySpark."""

__version__ = "0.1.0"
