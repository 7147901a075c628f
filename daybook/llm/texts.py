"""Text columns inside Arrow tasks: bounded blocks, words and stored tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import work_dir

#: Bytes of text handled at once by one task. A longer text is a block of its own.
BLOCK_BYTES = 8 << 20

#: The six ASCII white-space characters that separate words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read fixed rows: a lost executor costs a reread, not a
    recomputation, and task-dependent columns keep their values.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into slices of at most ``limit`` bytes of text.

    Yields (slice, bytes, offsets): row ``i``'s UTF-8 text is
    ``bytes[offsets[i]:offsets[i + 1]]``. A null text counts as empty. The column may be binary too.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        texts = texts.cast(pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            own = offsets[first : last + 1]
            yield batch.slice(first, last - first), everything[own[0] : own[-1]], own - own[0]
            first = last


def segments(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Consecutive stretches of ``data`` between ``offsets``, without copying it."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    )


class Words:
    """The words of a block of texts: runs of characters other than ASCII white space.

    ``codes[i]`` is the index of word ``i`` in ``distinct`` (bytes), and the words
    of text ``t`` are ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(data)
        inside = ~SPACE[data]
        breaks = np.zeros(n + 1, bool)
        breaks[offsets] = True
        before = np.empty(n, bool)
        if n:
            before[0] = False
            before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | breaks[:-1]))
        after = np.empty(n, bool)
        if n:
            after[-1] = False
            after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
        edges = np.empty(2 * len(starts) + 1, np.int64)
        edges[:-1:2], edges[1::2], edges[-1] = starts, ends, n
        encoded = segments(data, edges).take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode()
        self.starts, self.ends = starts, ends
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.distinct = encoded.dictionary
        self.bounds = np.searchsorted(starts, offsets)

    def hashes(self) -> np.ndarray:
        """A fixed 64-bit hash for each distinct word."""
        if not len(self.distinct):
            return np.zeros(0, np.uint64)
        # surrogateescape keeps unequal bytes unequal, should a text not be valid UTF-8
        values = [w.decode("utf-8", "surrogateescape") for w in self.distinct.to_pylist()]
        return pd.util.hash_array(np.array(values, object), categorize=False)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each of the stretches between ``bounds``."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def numbered(df: DataFrame) -> DataFrame:
    """Each row as one column ``doc``, with a stored number ``row`` of its own."""
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")
