"""Batch queries and jobs that read tables, apply operators and return a DataFrame.

Each takes ``(spark, source)``, where ``source`` is the directory of input tables. Jobs that write
output also take a ``target`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
