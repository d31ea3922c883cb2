"""Forum-archive analytics on PySpark.

Monthly JSON dumps of posts and comments are validated, quarantined,
cleaned and deduplicated into Parquet tables; on those tables the package
computes activity counts, rankings, reply trees, integrity audits and
English full-text search, all as DataFrame / Spark SQL jobs.
"""

__all__ = ["session", "tables", "schemas"]
