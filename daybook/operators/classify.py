"""Ordered classification rules: the first matching rule gives the label.

Rules are (condition, label) pairs of Spark SQL, so the same rule list can be
used as a ``Column`` in the DataFrame API and as text inside a product's row
filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, str]


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def classify_sql(rules: Sequence[Rule], default: str | None) -> str:
    """A ``CASE WHEN`` expression: first matching condition wins, else ``default``."""
    branches = " ".join(f"WHEN {condition} THEN {_quote(label)}" for condition, label in rules)
    fallback = "NULL" if default is None else _quote(default)
    return f"(CASE {branches} ELSE {fallback} END)"


def classify(rules: Sequence[Rule], default: str | None) -> Column:
    """The label column of the ordered rules; a NULL condition does not match."""
    return F.expr(classify_sql(rules, default))


def sql_string(text: str) -> str:
    """A string literal of Spark SQL."""
    return _quote(text)


def sql_in(column: str, values: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(_quote(v) for v in values)})"
