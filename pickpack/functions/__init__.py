"""Column expressions: time arithmetic and business rules.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""
