"""Column expressions. Each classification rule is defined once in this package, using Spark's built-in functions.

The rules are SQL expressions rather than chains of column operators, because every operator is a call into the JVM
and nearly every job, and every streaming micro-batch, builds them all.
"""
