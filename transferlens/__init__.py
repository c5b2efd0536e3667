"""transferlens: money-transfer processing and fraud analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Table readers
live in :mod:`transferlens.sources`, column helpers in
:mod:`transferlens.functions`, table-level operators in
:mod:`transferlens.operators`, whole jobs of ``(spark, data_dir)`` in
:mod:`transferlens.plans` and streaming jobs in
:mod:`transferlens.streaming`.
"""

__version__ = "0.1.0"
