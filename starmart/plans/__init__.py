"""The crime warehouse and the jobs built on it.

Each job is a function of ``(spark, source_dir)`` that reads the four feeds
from ``source_dir`` and returns a DataFrame; the building blocks below them
take and return DataFrames so they compose inside one Catalyst plan.
"""
