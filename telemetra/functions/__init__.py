"""Column expressions used by the operators.

Everything here builds built-in Catalyst expressions, so it runs inside
whole-stage code generation on the executors; nothing is a Python UDF.
"""
