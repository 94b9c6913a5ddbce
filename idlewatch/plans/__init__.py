"""Job entry points. Each job is a function ``(spark, source, ...)`` that returns its main result.

``source`` is a directory of Parquet tables or CSV logs. Jobs that also write datasets take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
