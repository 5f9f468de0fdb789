"""heliogrid: Spark-native building blocks for an hourly solar forecasting dataset.

The package turns three raw feeds (national generation payloads, per-site
irradiance payloads and regional semicolon-separated export lines) into one
hourly UTC table, and offers data-quality reports, profiling statistics,
a boosted-tree production model and incremental / streaming maintenance of
the same results.

Layout:

- ``functions``  column expressions (time arithmetic, value cleaning, CSV fields)
- ``sources``    readers that turn landed tables or raw files into typed feeds
- ``operators``  reusable DataFrame -> DataFrame steps (dedup, resample, bounds, stats)
- ``plans``      complete jobs composed from the above, each runnable as
                 ``job(spark, data_dir)`` over a folder of landed tables
- ``streaming``  Structured Streaming versions of the ingest and hourly jobs
"""

__version__ = "0.1.0"
