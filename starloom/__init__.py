"""A data lake and warehouse for customer product reviews, built on PySpark.

Transforms raw TSV files into a typed curated zone, pre-aggregated analytics tables and a star
schema, and provides the reports, data quality checks, streaming jobs and models that run on them.
"""

__version__ = "0.1.0"
