"""starshape: reshape a relational grades warehouse into query-ready forms on Spark.

The library joins grade facts to their dimensions, pivots them into sparse wide
tables stored under several partition and clustering keys, builds nested and
flat JSON documents, and answers lookups, grouped averages and data-quality
reports, all as Spark DataFrame jobs.

Subpackages:

- ``sources``: declared table schemas, Parquet, JDBC and JSON Lines I/O.
- ``functions``: column expressions (names, dates, grade tests, documents).
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: the jobs, each a function of ``(spark, source_dir)``.
- ``streaming``: Structured Streaming jobs over the fact table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
