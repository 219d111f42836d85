"""tallyspark: weekly business reports as Spark jobs.

SQL scripts run as of a chosen date over Parquet or JDBC tables; their
results are cleaned and aggregated with declarative specs, laid out as
tables of spreadsheet cells, and exported as one XLSX workbook per report
key, in parallel on the executors.  Weekly reports run as one batch, as a
backfill over many weeks, or incrementally with Structured Streaming.

Subpackages:

* ``sources``   -- table loading with declared schemas, JDBC, file listings,
                   XLSX decoding.
* ``functions`` -- column expressions: calendar weeks, text normalisation,
                   the transform rules, dated output names.
* ``operators`` -- DataFrame -> DataFrame building blocks: latest delivery,
                   grouped aggregation specs, rank statistics, cell layouts.
* ``plans``     -- the reports themselves, each a function of
                   ``(spark, root)`` where ``root`` holds one Parquet file
                   per table.
* ``sinks``     -- XLSX export, one workbook per report key.
* ``streaming`` -- incremental forms of the weekly reports and upserts.
"""

__version__ = "0.1.0"
