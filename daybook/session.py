"""Session settings and the shared work folder.

Jobs that must survive lost executors or a stopped driver write their
intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session, never invented, except
that :func:`ensure_checkpoint_dir` fills it in where it is unset (local runs and
tests).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the engine relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, skewed shuffle partitions are split, and
# all timestamps are zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Let adaptive execution size the shuffles inside persisted plans (the
    # activity set) too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Streaming deduplication keeps every key it has seen (no row is dropped
# for lateness), so state lives in RocksDB on local disk, not on the heap, and
# an executor's stores share one limit of memory. A batch saves its changes only.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Settings that hold for a while, except where the session has its own."""
    missing = {key: value for key, value in defaults.items() if spark.conf.get(key, None) is None}
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def names_shared_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only if none is set."""
    if not names_shared_dir(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return checkpoint_dir(spark)


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder as the cluster names it, where a later session finds it again.

    Spark's own checkpoint folder lies below it and is another one in each session.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/daybook/{purpose}/{uuid.uuid4().hex}"
