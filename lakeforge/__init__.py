"""lakeforge: warehouse, change-capture, forecasting and document-search jobs on Spark.

Every operator is a function from DataFrames to a DataFrame; planning and
execution are left to Spark (Catalyst, adaptive execution, whole-stage codegen).
Only the modules in ``sources``, ``streaming`` and ``storage`` write data.
"""

__version__ = "0.1.0"
