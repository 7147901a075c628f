"""Token ids as Arrow files of equal-length sequences, readable without copying.

Documents are laid end to end in ascending ``doc_id`` order. Each partition of
that order writes one Arrow file whose record batches hold fixed-size lists:
``ids`` and ``mask`` (false only where the file's last sequence is padded). Any
sequence is found by arithmetic in a memory-mapped file. A second small file
beside it tells where each document starts. A file counts only once its task has
succeeded, so retried or speculative tasks leave no trace in the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.encode import encoder, id_type, tokenizer_file
from daybook.llm.texts import blocks, read_table, stored
from daybook.session import work_dir

SEQUENCE_TOKENS = 1024
SEQUENCES_A_BATCH = 512
END_ID = 2


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Appends ids to one Arrow file of fixed-size lists, a record batch at a time."""

    def __init__(self, path: str, kind: str, length: int = SEQUENCE_TOKENS):
        store, inner = open_store(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        ids = pa.list_(pa.from_numpy_dtype(np.dtype(kind)), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.out = store.open_output_stream(inner)
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.length, self.kind, self.rest = length, kind, np.zeros(0, kind)

    def write(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids.astype(self.kind)])
        step = self.length * SEQUENCES_A_BATCH
        for first in range(0, len(ids) - step + 1, step):
            self._batch(ids[first : first + step], step)
        self.rest = ids[len(ids) // step * step :]

    def _batch(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < real)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            padded = np.zeros(-(-len(self.rest) // self.length) * self.length, self.kind)
            padded[: len(self.rest)] = self.rest
            self._batch(padded, len(self.rest))
        self.file.close()
        self.out.close()


class SequenceReader:
    """Random access to the sequences of one file; local files are memory-mapped."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(inner) if local else store.open_input_file(inner))
        self.length = self.file.schema.field("ids").type.list_size
        self.at, self.batch = -1, None

    def _ids(self, at: int) -> np.ndarray:
        if at != self.at:
            self.at, self.batch = at, self.file.get_batch(at)
        return self.batch.column("ids").flatten().to_numpy()

    def __getitem__(self, sequence: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, mask) of one sequence; the ids are a view of the file."""
        at, row = divmod(sequence, SEQUENCES_A_BATCH)
        own = slice(row * self.length, (row + 1) * self.length)
        ids = self._ids(at)[own]
        return ids, self.batch.column("mask").slice(row, 1).flatten().to_numpy(zero_copy_only=False)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, counted over the whole file."""
        step, found = self.length * SEQUENCES_A_BATCH, []
        while start < stop:
            at, first = divmod(start, step)
            found.append(self._ids(at)[first : first + stop - start])
            start += len(found[-1])
        return np.concatenate(found) if found else np.zeros(0, np.uint32)


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids under ``folder``; returns one row for each file.

    The rows hold ``file``, its number of ids and documents, its smallest
    ``doc_id``, and ``start``, the ids in all files before it. ``end_id`` follows
    every document, also an empty or null text. Rows that repeat a ``doc_id`` are all
    written; other columns of ``docs`` play no part; an empty table gives no files.
    """
    kind = id_type(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, total = f"{folder}/{uuid.uuid4().hex}.arrow", None, 0
        doc_ids, starts = [], []
        for rows, data, offsets in blocks(batches):
            out = out or SequenceWriter(path, kind)
            ids, bounds = encoder(tokenizer).encode(data, offsets)
            out.write(np.insert(ids, bounds[1:], end_id))
            doc_ids.append(rows.column("doc_id").cast(pa.int64()))
            starts.append(total + bounds[:-1] + np.arange(rows.num_rows))
            total += len(ids) + rows.num_rows
        if out is None:
            return
        out.close()
        index = pa.table({"doc_id": pa.chunked_array(doc_ids), "start": np.concatenate(starts)})
        store, inner = open_store(f"{path}.docs")
        with store.open_output_stream(inner) as sink, pa.ipc.new_file(sink, index.schema) as file:
            file.write_table(index)
        yield pa.RecordBatch.from_pylist(
            [{"file": path, "n_tokens": total, "n_docs": len(index), "first_id": index["doc_id"][0].as_py()}],
            schema=pa.schema(
                [("file", pa.string()), ("n_tokens", pa.int64()), ("n_docs", pa.int64()), ("first_id", pa.int64())]
            ),
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "file string, n_tokens long, n_docs long, first_id long"
    files = stored(ordered.mapInArrow(write, schema), "sequence-files").orderBy("first_id").collect()
    starts = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()  # one row a file
    rows = [(*f, start) for f, start in zip(files, starts, strict=False)]
    return docs.sparkSession.createDataFrame(rows, f"{schema}, start long")


def read_documents(files: DataFrame) -> DataFrame:
    """Every document's ids, read back from the files that ``write_sequences`` listed.

    ``start`` counts the ids of all documents before it and ``ids`` holds its own
    as little-endian 32-bit integers, the end id included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            reader = SequenceReader(file["file"])
            store, inner = open_store(f"{file['file']}.docs")
            with store.open_input_file(inner) as source:
                index = pa.ipc.open_file(source).read_all()
            starts = np.append(index["start"].to_numpy(), file["n_tokens"])
            for first in range(0, len(index), 500):
                last = min(first + 500, len(index))
                ids = [reader.tokens(starts[i], starts[i + 1]).astype("<u4").tobytes() for i in range(first, last)]
                yield pa.RecordBatch.from_arrays(
                    [
                        index["doc_id"].slice(first, last - first).combine_chunks(),
                        pa.array(file["start"] + starts[first:last]),
                        pa.array(np.diff(starts[first : last + 1])),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as sequence files and read back, with a checksum of each one's ids."""
    docs = read_table(spark, sf_dir, "documents")
    files = write_sequences(docs, tokenizer_file("word_bpe_49k.json"), work_dir(spark, "sequences"))
    return read_documents(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
