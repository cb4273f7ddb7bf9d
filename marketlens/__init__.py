"""Marketplace growth analytics on Spark.

Every analysis is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst plans it and executors run it.  ``marketlens.queries``
exposes each analysis as ``fn(spark, data_dir)`` over the seven shop tables
stored as Parquet in ``data_dir``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
