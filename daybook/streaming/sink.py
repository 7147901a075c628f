"""Streaming inputs and an exactly-once upsert sink.

Sources are read with their declared schemas by Spark's file stream source,
in arrival order and at most ``FILES_PER_BATCH`` in a micro-batch, so new files
dropped into a table folder flow through the same jobs.

``UpsertSink`` is used from ``foreachBatch``: every micro-batch's rows
replace the stored rows with the same key (NULL keys match NULL keys) and the
result is published as a new version of a :class:`VersionedTable` numbered by
the batch id. A batch replayed after a restart finds its version already
committed and is skipped, so rows are neither lost nor counted twice; the
query's own checkpoint holds the source offsets and the aggregation state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.table import VersionedTable, path_exists
from daybook.session import STATE_CONF, settings
from daybook.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS
from daybook.sources.tables import check_schema, stored_schema, table_path


#: Waiting files that one micro-batch takes. Each batch restates its result table once,
#: so a long backlog is worked off in few, large batches.
FILES_PER_BATCH = 1000


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A source table as a stream of its files, oldest first."""
    path = table_path(root, name)
    declared = SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
    if path_exists(spark, path):
        # Files already there must carry the declared columns and types, as for a batch read.
        check_schema(name, stored_schema(spark, path, declared), declared)
    reader = spark.readStream.schema(declared).option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as a single file: stream it through a pattern that matches it.
    return reader.option("basePath", root).parquet(path[:-1] + "[" + path[-1] + "]")


class UpsertSink:
    """Keeps a versioned result table upserted by ``keys`` from micro-batches."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.table = VersionedTable(spark, root, schema)
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        if self.table.committed_path(number):
            return
        fresh = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.table.schema.fields])
        stored = self.table.read()
        match = None
        for key in self.keys:
            cond = stored[key].eqNullSafe(fresh[key])
            match = cond if match is None else match & cond
        kept = stored.join(fresh, match, "left_anti")
        # A write stopped halfway leaves an uncommitted folder that no reader
        # picks; the retry writes a new attempt folder of the same version.
        kept.unionByName(fresh).write.mode("errorifexists").parquet(self.table.attempt_path(number))

    def read(self) -> DataFrame:
        return self.table.read()


def run_to_end(query_builder, checkpoint: str):
    """Start a streaming write with ``availableNow`` (read all that has arrived, then stop)."""
    # A stream copies the session's settings when it starts.
    with settings(SparkSession.active(), STATE_CONF):
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
