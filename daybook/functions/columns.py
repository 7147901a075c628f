"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ids of every product are compared as text of at most this many characters;
# two ids equal in their first 80 characters are one user.
ID_WIDTH = 80


def user_key(column: str | Column) -> Column:
    """An id as text (integers in plain digits), cut to its first 80 characters."""
    col = F.col(column) if isinstance(column, str) else column
    return F.substring(col.cast(T.StringType()), 1, ID_WIDTH)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    double = T.DoubleType()
    return F.when(den.isNull() | (den == 0), F.lit(None).cast(double)).otherwise(num.cast(double) / den.cast(double))
