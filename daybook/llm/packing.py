"""Concatenate-and-cut packing: documents laid end to end and cut into equal sequences.

Pass one encodes every document once and stores its ids with a running token
total inside its partition. Prefix sums over the partitions' totals (one number
each) turn those into global offsets. Pass two cuts each document at the
multiples of the sequence length that fall inside it. No document is moved or
sorted, and a very long one is just many pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.encode import encoder, id_type, tokenizer_file
from daybook.llm.texts import blocks, read_table, stored

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id`` appended, stored in the shared work folder.

    ``part`` names the partition that encoded the document and ``before`` counts
    the ids that precede it there. A null text is an empty one.
    """
    kind = id_type(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, width = TaskContext.get().partitionId(), 0, np.dtype(kind).itemsize
        for rows, data, offsets in blocks(batches):
            ids, bounds = encoder(tokenizer).encode(data, offsets)
            n = rows.num_rows
            bounds = bounds + np.arange(n + 1)  # room for each end id
            ids = np.insert(ids, bounds[1:] - np.arange(1, n + 1), end_id).astype(kind)
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), n, [None, pa.py_buffer(bounds * width), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(np.full(n, part, np.int32)),
                    pa.array(total + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    packed.cast(pa.binary()),
                ],
                names=["doc_id", "part", "before", "n_tokens", "ids"],
            )
            total += int(bounds[-1])

    schema = "doc_id long, part int, before long, n_tokens long, ids binary"
    return stored(docs.select("doc_id", "text").mapInArrow(encode, schema), "encoded")


def part_starts(tokens: DataFrame) -> dict[int, int]:
    """Global offset of each partition's first id: prefix sums over one total a partition."""
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    ends = np.cumsum([0, *(r.n for r in totals)]).tolist()
    return {r.part: start for r, start in zip(totals, ends, strict=False)}


def pack(
    docs: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    The ids of all documents, each followed by ``separator_id``, form one long
    row that is cut every ``sequence_tokens`` ids, so every sequence but the last
    is full. ``start`` is the piece's place in its document, ``offset`` its place in
    the sequence and ``ids`` its ids as little-endian 32-bit integers.

    A document with empty or null text is its separator alone; repeated rows are
    packed as often as they occur; an empty table gives no rows. Other columns of
    ``docs`` play no part.
    """
    kind = id_type(tokenizer)
    tokens = encoded(docs, tokenizer, separator_id)
    starts = part_starts(tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for row in batch.to_pylist():
                at = starts[row["part"]] + row["before"]
                ids = np.frombuffer(row["ids"], kind).astype("<u4")
                first = 0
                while first < len(ids):
                    sequence, offset = divmod(at + first, sequence_tokens)
                    last = min(len(ids), first + sequence_tokens - offset)
                    own = ids[first:last].tobytes()
                    pieces.append((row["doc_id"], first, last - first, len(ids), sequence, offset, own))
                    first = last
            columns = zip(*pieces, strict=True) if pieces else [[]] * 7
            types = [pa.int64()] * 6 + [pa.binary()]
            names = [c.split()[0] for c in PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
            )

    return tokens.mapInArrow(cut, PIECE)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and where each document begins.

    A group holds at most one sequence's ids, whatever the corpus looks like.
    ``boundaries`` lists (offset, doc_id) of the pieces in order.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p.ids))
    bounds = F.transform("parts", lambda p: F.struct(p.offset.alias("offset"), p.doc_id.alias("doc_id")))
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("parts"))
        .select("sequence_id", joined.alias("ids"), bounds.alias("boundaries"))
    )


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pack(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level ids, one row a piece."""
    return packed_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
