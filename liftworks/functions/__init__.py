"""Scalar SQL expression builders.

Except for ``kernels``, these functions take and return Spark SQL expression strings. The
expressions work in ``selectExpr``, ``where`` and ``spark.sql``, and are evaluated in the JVM.
"""
