"""Batch jobs.

Every job is a function `(spark, source, ...)` that returns a DataFrame. `source` locates the input
tables (see `Source`). Jobs that write take an output directory `out` (see `Outputs`) and return rows read
back from their output. A `.sql` file named after a job is an independent reference query used in tests.
"""
