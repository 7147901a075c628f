"""First-seen counts from a stored index instead of all history.

The index holds each id's earliest day among the rows that a measure counts. It is brought up to date by
reading only files that have arrived since; an earlier day that arrives late corrects it. Each version is a
new table that becomes visible together with the list of files it accounts for.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import Window
from daybook.operators.activity_store import MANIFEST, SourceFile, list_files
from daybook.operators.measure import Measure
from daybook.operators.table import VersionedTable
from daybook.session import lasting_dir, names_shared_dir
from daybook.sources.tables import Sources, read_files


def first_days(rows: DataFrame, measure: Measure) -> DataFrame:
    """``key`` and its ``first_day`` among the rows that count."""
    counted = rows.where(measure.where).select(F.expr(measure.key).alias("key"), F.expr(measure.day).alias("first_day"))
    return counted.where("key is not null").groupBy("key").agg(F.min("first_day").alias("first_day"))


def can_index(tables: Mapping[str, DataFrame], measure: Measure) -> bool:
    """True if the measure's table is the files of a source folder and the session names a shared folder."""
    return isinstance(tables, Sources) and tables.from_files([measure.table]) and names_shared_dir(tables.spark)


class FirstDayIndex:
    """The stored first days of one measure over the files of its table."""

    def __init__(self, tables: Sources, measure: Measure):
        self.spark, self.tables, self.measure = tables.spark, tables, measure
        key = hashlib.sha256(f"{tables.root} {measure}".encode()).hexdigest()[:32]
        self.root = f"{lasting_dir(self.spark)}/daybook/first_days/{key}"
        self.versions = VersionedTable(self.spark, f"{self.root}/versions", MANIFEST)

    def read(self) -> DataFrame:
        """The index after merging in the files that have arrived since the last version."""
        files = list_files(self.spark, self.tables.root, [self.measure.table])
        version = self.versions.read().collect()
        known = {SourceFile(*row[3:]) for row in version}
        if version and known == files:
            return self.spark.read.parquet(version[0].part)
        history = self.tables[self.measure.table]  # checks the columns of all files
        if known and known < files:
            new = [file.path for file in files - known]
            merged = self.spark.read.parquet(version[0].part).unionByName(
                first_days(read_files(self.spark, self.tables.root, self.measure.table, new), self.measure)
            )
            index = merged.groupBy("key").agg(F.min("first_day").alias("first_day"))
        else:
            index = first_days(history, self.measure)
        path = f"{self.root}/index/{uuid.uuid4().hex}"
        index.write.parquet(path)
        named = [(path, None, None, *file) for file in sorted(files)]
        self.versions.publish(self.spark.createDataFrame(named, MANIFEST), attempt=True)
        return self.spark.read.parquet(path)

    def counts(self, window: Window) -> DataFrame:
        """How many ids have their first day on each day of ``window``."""
        first = self.read().where(window.contains(F.col("first_day")))
        return first.groupBy(F.col("first_day").alias("event_day")).agg(F.count("*").alias("value"))
