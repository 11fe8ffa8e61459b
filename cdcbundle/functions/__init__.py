"""Column expressions: JSON value coercion, dates, encoding and rendering.

Everything here is built from Spark's own expressions, so it runs inside
whole-stage code generation without Python in the data path.
"""
