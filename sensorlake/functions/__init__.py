"""Column-level functions: parsing, grading, JSON checks and tokens.

Each returns a ``Column`` built from Spark's built-in expressions, so it
stays inside whole-stage code generation.
"""
