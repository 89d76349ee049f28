"""Built-in jobs for a customer and claims warehouse, grouped by the tables they process.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame. It reads its inputs from
``<data_dir>/<table>.parquet`` and never modifies them. Jobs that write tables accept a ``work_dir``
and resume from the stored state when the same directory is reused. If it is omitted, they use
a new directory under ``spark.checkpoint.dir``.
"""
