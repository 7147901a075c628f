"""Reading the raw source tables.

``Sources`` is the one place the engine gets input from. It reads each table
from ``<root>/<name>.parquet`` with the declared schema of
:mod:`daybook.sources.schemas`, after checking the files still carry every
declared column with its declared type. Tables can be replaced by any
DataFrame of the same schema, which is how a replay limits a source to the rows
that had arrived, and how tests feed hand-built rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS, source_schema


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has every declared column and type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Schemas already read in this process, by path and the version of its files.
_CHECKED: dict[tuple[str, str], T.StructType] = {}


def files_version(spark: SparkSession, path: str) -> str:
    """A text that changes when a file of ``path`` is added, removed or replaced."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    files = sorted(spark.read.schema("_ int").parquet(path).inputFiles())
    listed = hashlib.sha256("\n".join(files).encode()).hexdigest()
    return f"{status.getModificationTime()} {status.getLen()} {listed}"


def columns_of_all(spark: SparkSession, files: list[str]) -> set[str]:
    """The columns that every one of the Parquet files has.

    Tasks read the footers. Files in a store that pyarrow can't open are left to Spark's reader, one by one.
    """

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for file in batch["file"]:
                try:
                    store, inner = fs.FileSystem.from_uri(file)
                    with store.open_input_file(inner) as source:
                        found += [(None, name) for name in pq.read_schema(source).names]
                except (OSError, pa.ArrowException):
                    found.append((file, None))
            yield pd.DataFrame(found, columns=["unread", "name"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
    counts = listed.mapInPandas(footers, "unread string, name string").groupBy("unread", "name").count().collect()
    unread = [unquote(r["unread"]) for r in counts if r["unread"] is not None]
    shared = {r["name"] for r in counts if r["unread"] is None and r["count"] == len(files) - len(unread)}
    with ThreadPoolExecutor(8) as pool:
        others = [set(names) for names in pool.map(lambda file: spark.read.parquet(file).columns, unread)]
    return set.intersection(*([shared] if len(unread) < len(files) else []), *others)


def folder_columns(path: str, file: str) -> list[str]:
    """Columns that stand in the names of the folders between a table and its file, as in ``event_day=2026-12-31/``."""
    below = file.rpartition(f"/{path.rstrip('/').rpartition('/')[2]}/")[2]
    return re.findall(r"([^/=]+)=[^/]*/", below)


def stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> T.StructType:
    """The columns that all files of ``path`` share; files that differ in a type are an error.

    Columns that come from folder names have no stored type, so they take the declared one.
    """
    key = (path, files_version(spark, path))
    if key not in _CHECKED:
        try:
            frame = spark.read.option("mergeSchema", "true").parquet(path)
            schema, files = frame.schema, frame.inputFiles()
        except (PySparkException, Py4JJavaError) as error:
            raise SchemaMismatch(f"{path}: the files' columns don't fit together") from error
        if files:
            in_folders = folder_columns(path, files[0])
            # The merged columns of a single file are its own.
            shared = columns_of_all(spark, files) | set(in_folders) if len(files) > 1 else set(schema.names)
            types = {f.name: f.dataType for f in declared.fields if f.name in in_folders}
            schema = T.StructType(
                [T.StructField(f.name, types.get(f.name, f.dataType)) for f in schema.fields if f.name in shared]
            )
        _CHECKED[key] = schema
    return _CHECKED[key]


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one source with its declared schema.

    The check reads only the Parquet footers, of every file (once per version of
    the files in a process); the scan itself uses the declared schema, so Catalyst prunes
    columns and pushes filters as usual.
    """
    declared, path = source_schema(name), table_path(root, name)
    if validate:
        check_schema(name, stored_schema(spark, path, declared), declared)
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


def read_files(spark: SparkSession, root: str, name: str, files: Sequence[str]) -> DataFrame:
    """Rows of some of a source's files only, folder columns included."""
    declared, path = source_schema(name), table_path(root, name)
    reader = spark.read.schema(declared)
    if any(folder_columns(path, file) for file in files):
        reader = reader.option("basePath", path)
    return reader.parquet(*files).select(*declared.fieldNames())


class Sources(Mapping[str, DataFrame]):
    """Lazily read source tables under one root folder, each at most once."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        overrides: Mapping[str, DataFrame] | None = None,
        validate: bool = True,
    ):
        self.spark = spark
        self.root = root
        self.validate = validate
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._given = set(self._frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS and name not in OPTIONAL_SCHEMAS:
                raise KeyError(name)
            if self.root is None:
                raise KeyError(f"no table {name} was given and no root folder is set")
            self._frames[name] = read_table(self.spark, self.root, name, self.validate)
        return self._frames[name]

    def from_files(self, names: Iterable[str]) -> bool:
        """True if the named tables are those under the root folder, none replaced by another DataFrame."""
        return self.root is not None and not self._given.intersection(names)

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def replace(self, **frames: DataFrame) -> Sources:
        """A copy in which the named tables are the given DataFrames."""
        given = {name: self._frames[name] for name in self._given}
        return Sources(self.spark, self.root, given | frames, self.validate)

    def version(self) -> str:
        """A text that changes when a file of any source under the root changes."""
        paths = [table_path(self.root, name) for name in SCHEMAS]
        return "\n".join(f"{path} {files_version(self.spark, path)}" for path in paths)
