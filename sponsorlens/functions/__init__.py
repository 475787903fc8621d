"""Column expressions for string parsing, case conversion and exact arithmetic.

Arguments are column names or Spark SQL expressions, and everything runs in the JVM.
"""
