"""Jobs: each reads the pipeline's tables from a folder and composes operators into one plan.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
tables (``sensor_messages.parquet``, ``master_state.parquet``, ...), and
returns a DataFrame. Jobs that keep state or write tables put them under the
session's shared ``spark.checkpoint.dir``.
"""
