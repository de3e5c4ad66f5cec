"""Spark SQL expression builders.

Each function takes SQL expressions, usually plain column names, and returns an expression for use
with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. The feature and log tables have
dozens of derived columns. A SQL string needs one JVM call per column instead of a dozen per
operator, and Catalyst compiles it the same way.
"""
