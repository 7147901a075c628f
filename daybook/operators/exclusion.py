"""Removing held-back ids with SQL ``NOT IN`` semantics.

``key NOT IN (list)`` keeps a row only when the key is non-null and equals no
listed id. One NULL in the list makes the predicate unknown for every row, so
nothing passes; an empty list lets every row pass, NULL keys included. This is
not what a left anti join does (it keeps NULL keys and ignores NULLs in the
list), so the two list facts are read first and the join is planned to match.

Scale: Spark can only run a null-aware anti join as a broadcast; once the list
outgrows the broadcast limit it falls back to a nested loop over both sides.
The form here is an ordinary equi anti join, which Spark broadcasts when the
list is small (by its measured size) and shuffles when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ListFacts:
    entries: int
    nulls: int

    @property
    def blocks_everything(self) -> bool:
        return self.nulls > 0

    @property
    def empty(self) -> bool:
        return self.entries == 0


def list_facts(blocked: DataFrame, column: str) -> ListFacts:
    """Entry and NULL counts of the list: one small aggregate, two numbers back."""
    row = blocked.agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col(column).isNull()).alias("nulls"),
    ).first()
    return ListFacts(int(row["entries"]), int(row["nulls"]))


def exclude_ids(
    rows: DataFrame,
    key: str,
    blocked: DataFrame,
    blocked_column: str,
    facts: ListFacts | None = None,
) -> DataFrame:
    """Rows whose ``key`` is NOT IN the ``blocked_column`` values (exact, case-sensitive)."""
    facts = facts or list_facts(blocked, blocked_column)
    if facts.empty:
        return rows
    if facts.blocks_everything:
        return rows.where(F.lit(False))
    listed = blocked.select(F.col(blocked_column).alias("_listed_id"))
    kept = rows.where(F.col(key).isNotNull())
    return kept.join(listed, kept[key] == listed["_listed_id"], "left_anti")
