"""The KPI table as a series of immutable versions, and scoped row replacement.

Plain Parquet cannot delete rows in place, and overwriting a folder that a
reader (or the same job) is reading loses data. So every change is computed
as kept rows plus fresh rows and written to a *new* version folder
``<root>/v=<n>``. A version is visible only once Spark's commit protocol has
written its ``_SUCCESS`` marker, so readers always see a whole table: the
switch to the new version is the commit itself. A stopped write leaves an
uncommitted folder that no reader picks, and the next run writes a newer one.

The folders are listed with the Hadoop file system client of the session, so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.schemas import KPI_SCHEMA

_VERSION = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class VersionedTable:
    """A table stored as numbered, write-once versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = KPI_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[tuple[int, bool, str]]:
        """(number, committed, path) of every version folder, oldest first.

        A folder may carry an attempt suffix (``v=<n>-<id>``) when a write of
        version n is retried after a stop; the committed attempt is the version.
        """
        found = []
        for name in list_children(self.spark, self.root):
            match = _VERSION.match(name)
            if match:
                path = f"{self.root}/{name}"
                found.append((int(match.group(1)), committed(self.spark, path), path))
        return sorted(found)

    def path(self, number: int) -> str:
        return f"{self.root}/v={number:06d}"

    def attempt_path(self, number: int) -> str:
        return f"{self.path(number)}-{uuid.uuid4().hex}"

    def committed_path(self, number: int) -> str | None:
        for n, ok, path in self.versions():
            if n == number and ok:
                return path
        return None

    def current(self) -> str | None:
        done = [path for _, ok, path in self.versions() if ok]
        return done[-1] if done else None

    def read(self) -> DataFrame:
        """The newest committed version, or an empty table before the first publish."""
        current = self.current()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(current)

    def publish(self, frame: DataFrame, attempt: bool = False) -> str:
        """Write ``frame`` as the next version; it becomes current when the write commits.

        As an ``attempt`` it may be written beside another job's version of the same number.
        """
        numbers = [n for n, _, _ in self.versions()]
        number = (numbers[-1] + 1) if numbers else 1
        target = self.attempt_path(number) if attempt else self.path(number)
        frame.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "errorifexists"
        ).parquet(target)
        return target


def _dropped(day: Column, lo, hi=None) -> Column:
    cond = day >= F.lit(lo)
    if hi is not None:
        cond = cond & (day <= F.lit(hi))
    return cond


def replace_window(stored: DataFrame, fresh: DataFrame, lo, hi=None, apps=None) -> DataFrame:
    """Stored rows outside the window, plus the fresh rows.

    Rows dated ``lo`` or later (up to ``hi`` when given, only of ``apps`` when
    given) are dropped for every product, even days the fresh rows do not
    cover; rows with a NULL day are kept, as a delete keeps rows its condition
    does not hold for. Applying it again with the same fresh rows changes nothing.
    """
    drop = _dropped(F.col("event_day"), lo, hi)
    if apps is not None:
        drop = drop & F.col("app_name").isin(list(apps))
    kept = stored.where(~F.coalesce(drop, F.lit(False)))
    return kept.unionByName(fresh.select(*stored.columns))


def replace_product(stored: DataFrame, fresh: DataFrame, app: str) -> DataFrame:
    """Every stored row of other products (NULL names included), plus ``app``'s fresh rows."""
    kept = stored.where(~F.col("app_name").eqNullSafe(F.lit(app)))
    return kept.unionByName(fresh.where(F.col("app_name") == F.lit(app)).select(*stored.columns))
