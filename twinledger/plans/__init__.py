"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take ``warehouse_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains the equivalent SQL queries; see
:mod:`twinledger.definitions`.
"""
