"""Spark jobs that aggregate raw time-use diary CSV files into hours per day by employment status, sex and age."""

__version__ = "0.1.0"
