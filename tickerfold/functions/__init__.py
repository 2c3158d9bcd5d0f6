"""Row-level transformations, written as Spark SQL expressions.

Every function here takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``expr``. The tables are
wide, and a projection passed as SQL needs one JVM call per column instead of one per operator.
"""
