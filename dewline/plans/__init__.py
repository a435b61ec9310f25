"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only wires tables to operators and jobs. Plans that write output use a new directory under
``spark.checkpoint.dir``, and streaming plans process the stored feed as a backlog.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the plan provides a DuckDB reference query,
written for clarity rather than scale. The tests compare the two results.
"""
