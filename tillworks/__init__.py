"""Sales reporting and job-operations analytics on PySpark."""

__version__ = "0.1.0"
