"""Column expressions: code normalisation, time arithmetic, text and SQL-source helpers.

Every function here returns a native Spark ``Column``, so it runs inside
whole-stage code generation with no Python in the hot path.
"""
