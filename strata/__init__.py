"""strata: bronze, silver and gold data pipelines as composable Spark DataFrame jobs.

Subpackages:

* ``functions``  – column expressions (strict ISO time parsing, change hashes, masks, CSV field splitting).
* ``sources``    – readers for landed tables, CSV text lines, JSON API pages and a custom polling feed.
* ``operators``  – DataFrame -> DataFrame building blocks (quality rules, deduplication, SCD2, as-of joins,
  upserts, snapshots, window metrics, profiles).
* ``plans``      – the jobs a data team runs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  – Structured Streaming forms of the ingestion and metric jobs.
"""

__version__ = "0.1.0"
