"""Hospital stay analytics on Spark: cleaning, reports, dashboard tables and readmission models."""

__version__ = "0.1.0"
