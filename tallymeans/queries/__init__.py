"""Named queries that run operators and jobs on the standard tables with preset parameters.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also
take a ``path``, which defaults to a new directory under ``spark.checkpoint.dir``. Incremental,
resumable and streaming queries resume from their saved state when rerun with the same path.

The ``*_sql`` modules implement the same queries in plain DuckDB SQL as an independent check.
"""
