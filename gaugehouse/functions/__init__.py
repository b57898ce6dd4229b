"""Scalar expression builders based on Spark's built-in functions.

Each function takes and returns Spark SQL expression strings, so the same logic can be reused in
`selectExpr`, `where` and catalog view definitions.
"""
