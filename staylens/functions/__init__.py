"""Column expressions: cleaning, exact rounding, geometry and hashing.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""
