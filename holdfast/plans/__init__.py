"""Batch jobs. Each takes a SparkSession and the export directory, and returns a DataFrame.

Jobs that write output also take ``work_dir``. They read upstream stages from it, build any that
are missing, and overwrite their own output. If ``work_dir`` is omitted, they use a new directory
under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the matching jobs.
"""
