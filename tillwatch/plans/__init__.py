"""Ready-to-run jobs: functions of `(spark, data_dir)` that return a DataFrame.

A job only chooses tables and parameters; the logic lives in `operators`, `models` and
`streaming`. Jobs that write output take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.

Where a job can be expressed in SQL, `<job>.sql` beside it is a simple, unoptimized reference
query in DuckDB's dialect. The tests compare each job's result with its reference query.
"""
