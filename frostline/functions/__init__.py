"""Scalar Spark SQL expression helpers.

Each takes and returns SQL expression strings, so they can be nested, passed to ``selectExpr`` and ``where``, and
compiled to built-in JVM functions. None of them raises on bad data, whether or not ANSI mode is on.
"""
