"""playlens: media-engagement analytics on Spark.

The package ingests media metadata, daily statistics and play events from a
paginated stats API into partitioned raw JSON, builds a star schema (two
dimensions, two facts) in Parquet, serves it through SQL views and answers
engagement reports on top of it.

Layout:

* ``functions``  Column expressions (parsing, metrics, JSON, paths).
* ``sources``    Readers: raw JSON trees, gold Parquet, the stats API.
* ``sinks``      Writers: partition-scoped raw landing, gold tables.
* ``operators``  DataFrame -> DataFrame building blocks and reports.
* ``plans``      End-to-end jobs: gold refresh, ingest, serving, merges.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``jobs``       One ``(spark, root)`` entry per named job, reading the
                 input tables from ``root``.
"""

__version__ = "0.1.0"
