"""Named queries over a data lake folder. Each is a function of ``(spark, folder)``.

A query that wraps a job writes the job's output to a new folder under ``spark.checkpoint.dir`` and
returns that output. Most queries have a matching ``*_SQL`` constant: a DuckDB reference
implementation written for clarity rather than performance. The tests compare the two results.
"""
