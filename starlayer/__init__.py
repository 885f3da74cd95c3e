"""starlayer: turn raw foreign-trade export statistics into query-ready star schemas on Spark.

The package is organised by role:

* ``sources``   -- readers for the landed tables and the statistics-service data source.
* ``functions`` -- column expressions (lenient casts, JSON body parsing, calendar helpers).
* ``operators`` -- DataFrame-in/DataFrame-out building blocks (conform, filters, dense keys,
                   star build, ingest, quality checks, incremental maintenance, sinks).
* ``plans``     -- ready-made jobs and reports of the export warehouse, each a function of
                   ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"
