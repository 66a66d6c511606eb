"""A card-transaction warehouse with fraud rules, built on Spark DataFrames."""

__version__ = "0.1.0"
