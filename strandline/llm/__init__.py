"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface and, beside it, the
job that applies the operator to a whole table as ``job(spark, root)``.  Nothing
else in the library imports this package.
"""
