"""Spark SQL expression builders.

Each function takes and returns expressions as SQL strings, ready for ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``. A whole formula then reaches the JVM in one call
instead of one call per ``Column`` operator, which keeps plan construction fast.
"""
