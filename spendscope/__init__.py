"""spendscope: spend analytics for public purchase records on Spark.

The package slices and cleans raw tender lines, builds a per-group price
reference, assembles a star schema and answers three questions: where the
spend is, where the price is high and how much could be saved.  Every step
is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
