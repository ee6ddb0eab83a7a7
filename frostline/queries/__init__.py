"""Predefined queries and jobs over a snapshot directory, each a function of ``(spark, data_dir)``.

They use the default settings; to override them, create ``Layers`` and call the operators directly. Jobs that write
tables accept a ``warehouse_dir``, which defaults to a new directory under the session's ``spark.checkpoint.dir``.
"""
