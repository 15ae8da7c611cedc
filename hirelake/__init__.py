"""Hiring analytics on Spark: load CSV feeds into keyed tables, clean them and report on them."""

__version__ = "0.1.0"
