"""The activity set as a stored table that follows the source files.

The set is written once under the session's shared folder, and all later jobs and sessions read it
from there. Before each read, the source files are listed: the set is brought up to date
by reading only files that are new, and only for days that are asked for. When a file was
changed or removed, a new set is begun.

The table is a list of parts, each holding the set's rows of some days that only some
files account for. Every published version names its parts and their files, so a reader
always sees a whole set, also while two jobs bring it up to date at once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.calendar import Window
from daybook.operators.activity import ActivityFeed, unify_activity
from daybook.operators.table import VersionedTable
from daybook.session import lasting_dir, names_shared_dir
from daybook.sources.schemas import ACTIVITY_SCHEMA, source_schema
from daybook.sources.tables import Sources, read_files, table_path

MANIFEST = (
    T.StructType().add("part", "string").add("lo", "date").add("hi", "date")
    .add("name", "string").add("path", "string").add("changed", "long").add("length", "long")
)
DAY = dt.timedelta(days=1)


class SourceFile(NamedTuple):
    name: str
    path: str
    changed: int
    length: int


class Part(NamedTuple):
    """A folder with the rows of ``days`` that ``files`` account for and earlier parts lack."""

    path: str
    days: Window
    files: frozenset[SourceFile]


def list_files(spark: SparkSession, root: str, names: Iterable[str]) -> frozenset[SourceFile]:
    """All data files of the named source tables, with time of change and length."""
    listed = [
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(table_path(root, name))
        .select(F.lit(name), "path", F.unix_micros("modificationTime"), "length")
        for name in sorted(set(names))
    ]
    return frozenset(SourceFile(*row) for row in reduce(DataFrame.union, listed).collect())


def gaps(parts: Sequence[Part], files: frozenset[SourceFile], window: Window) -> Iterator[tuple[Window, frozenset[SourceFile]]]:
    """Stretches of ``window`` with the files that no part has read for them."""
    edges = {window.lo, window.hi + DAY}
    edges |= {day for p in parts for day in (p.days.lo, p.days.hi + DAY) if window.lo < day <= window.hi}
    edges = sorted(edges)
    lo = edges[0]
    missing = None
    for day, after in zip(edges, edges[1:]):
        read = frozenset().union(*[p.files for p in parts if p.days.lo <= day <= p.days.hi])
        if missing is not None and files - read != missing:
            yield Window(lo, day - DAY), missing
            lo = day
        missing = files - read
    yield Window(lo, window.hi), missing


class ActivityStore:
    """The stored activity set of the feeds' tables under one source folder."""

    def __init__(self, spark: SparkSession, tables: Sources, feeds: Sequence[ActivityFeed]):
        self.spark, self.tables, self.feeds = spark, tables, tuple(feeds)
        key = hashlib.sha256(f"{tables.root} {self.feeds}".encode()).hexdigest()[:32]
        self.root = f"{lasting_dir(spark)}/daybook/activity/{key}"
        self.versions = VersionedTable(spark, f"{self.root}/parts", MANIFEST)

    def parts(self) -> list[Part]:
        """The parts of the newest version."""
        files, days = defaultdict(set), {}
        for row in self.versions.read().collect():
            days[row.part] = Window(row.lo, row.hi)
            files[row.part].add(SourceFile(*row[3:]))
        return [Part(path, days[path], frozenset(files[path])) for path in sorted(files)]

    def rows(self, parts: Sequence[Part], window: Window) -> DataFrame:
        paths = [p.path for p in parts if p.days.lo <= window.hi and window.lo <= p.days.hi]
        if not paths:
            return self.spark.createDataFrame([], ACTIVITY_SCHEMA)
        return self.spark.read.schema(ACTIVITY_SCHEMA).parquet(*paths).where(window.contains(F.col("event_day")))

    def built(self, parts: Sequence[Part], days: Window, files: frozenset[SourceFile]) -> Part:
        """A new part: the rows of ``days`` in ``files`` that ``parts`` lack."""
        by_table = defaultdict(list)
        for file in files:
            by_table[file.name].append(file.path)
        frames = {}
        for name in {feed.table for feed in self.feeds}:
            self.tables[name]  # checks the columns of all files
            paths = by_table.get(name)
            frames[name] = (
                read_files(self.spark, self.tables.root, name, paths) if paths
                else self.spark.createDataFrame([], source_schema(name))
            )
        rows = unify_activity(frames, self.feeds, days)
        if any(p.days.lo <= days.hi and days.lo <= p.days.hi for p in parts):
            rows = rows.subtract(self.rows(parts, days))
        path = f"{self.root}/rows/{uuid.uuid4().hex}"
        # sorted by day, so that readers skip the pages of other days
        rows.sortWithinPartitions("event_day", "app").write.parquet(path)
        return Part(path, days, files)

    def read(self, window: Window) -> DataFrame:
        """The set's rows of ``window``, after reading what is new."""
        files = list_files(self.spark, self.tables.root, [feed.table for feed in self.feeds])
        parts = self.parts()
        if not all(p.files <= files for p in parts):
            parts = []
        new = [self.built(parts, days, missing) for days, missing in gaps(parts, files, window) if missing]
        if new:
            parts = parts + new
            named = [(p.path, p.days.lo, p.days.hi, *file) for p in parts for file in sorted(p.files)]
            self.versions.publish(self.spark.createDataFrame(named, MANIFEST), attempt=True)
        return self.rows(parts, window)


def can_store(spark: SparkSession, tables: Mapping[str, DataFrame], feeds: Sequence[ActivityFeed]) -> bool:
    """True if the feeds' tables are the files of a source folder and the session names a shared folder."""
    return isinstance(tables, Sources) and tables.from_files(feed.table for feed in feeds) and names_shared_dir(spark)


def activity_of(
    spark: SparkSession, tables: Mapping[str, DataFrame], feeds: Sequence[ActivityFeed], window: Window
) -> DataFrame:
    """The activity set of ``window``: the stored one where possible, else computed from ``tables``."""
    if can_store(spark, tables, feeds):
        return ActivityStore(spark, tables, feeds).read(window)
    return unify_activity(tables, feeds, window)
