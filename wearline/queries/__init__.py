"""Predefined queries: functions that take ``(spark, data_dir)`` and read the Parquet tables in that directory.

Queries that write files use ``output_dir``, defaulting to a new directory under ``spark.checkpoint.dir``.
Queries that fit a random forest accept ``settings`` (default ``QUICK_FOREST``) and save it there as ``model``.
Inference-only queries skip training when given the ``model_dir`` of a saved model.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a DuckDB reference
implementation, which is not designed to scale. The tests compare the two.
"""
