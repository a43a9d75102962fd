"""End-to-end jobs over a directory of ledger tables.

A job takes ``(spark, data_dir)``, or a database URL in place of the directory, and returns its
result. A job that writes output also takes ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference implementations that
the tests compare against.
"""
