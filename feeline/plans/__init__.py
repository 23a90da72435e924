"""Job definitions. Each reads inputs from a directory, applies operators and returns a DataFrame.

Every job is called as ``job(spark, input_dir, ...)``. Jobs that write tables also take
``output_dir`` and return the written data. When rerun with the same ``output_dir``, a batch job
overwrites its tables and a streaming job resumes. If ``output_dir`` is omitted, the job writes to
a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules hold equivalent DuckDB queries, which the tests use as reference results.
"""
