"""Runnable queries and jobs.

Every plan is a function ``(spark, data_dir, output_dir=None, **options) -> DataFrame``. It reads
the source tables in ``data_dir`` and any upstream job outputs in ``output_dir``, and writes only to
``output_dir``. Where a result can be expressed in SQL, the sibling module ``<name>_sql`` provides a
DuckDB reference query that the tests compare the plan against.
"""
