"""Column expressions.

Except for the JSON functions, they take and return Spark SQL strings, so they can be composed in
``selectExpr``, ``where`` and lambda functions, and a whole projection needs only one JVM call.
"""
