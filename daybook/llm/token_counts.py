"""Token counts by a finite-state transducer whose chunk results compose.

The transducer reads bytes. Its state is the unit read so far (see
:class:`~daybook.llm.encode.Cuts`), and the transition that ends a unit emits the
number of tokens the library gives for it. Transitions are compiled as units are
first met. What a chunk of text does to any state it is entered in then has a
short form: a ``head`` that completes the entering unit, the ``inner`` tokens emitted
after that, and a ``tail`` left as the next state. Two such maps compose into one,
so chunks of one long text are read by different tasks. One task then joins the maps
of a text in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.encode import KEPT_UNITS, Cuts, tokenizer_file
from daybook.llm.texts import blocks, read_table, segments

#: Characters a task reads as one chunk. Longer texts are dealt out in several.
CHUNK_CHARS = 1_000_000

TOKEN_LIMIT = 1024


class Transducer:
    """Byte transducer of a tokenizer file, compiled unit by unit."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cuts = Cuts("".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.emits: dict[bytes, int] = {}

    def emitted(self, units: list[bytes]) -> np.ndarray:
        """Tokens that the transitions ending these units emit."""
        if len(self.emits) > 2 * KEPT_UNITS:
            self.emits.clear()
        new = [u for u in units if u not in self.emits]
        for first in range(0, len(new), 50_000):
            part = new[first : first + 50_000]
            got = self.tokenizer.encode_batch_fast([u.decode() for u in part], add_special_tokens=False)
            self.emits.update(zip(part, map(len, got), strict=True))
        return np.fromiter(map(self.emits.__getitem__, units), np.int64, len(units))

    def maps(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first, last, inner) of each chunk: where its first and last unit ends lie, and the tokens between.

        Ends at a chunk's own edges don't count: whether a unit ends there depends
        on the neighbour. A chunk without an end is all head: ``first`` is its length.
        """
        edges = self.cuts.units(data, offsets)
        units = segments(data, edges).dictionary_encode()
        tokens = self.emitted(units.dictionary.to_pylist())[units.indices.to_numpy(zero_copy_only=False)]
        total = np.concatenate([[0], np.cumsum(tokens)])
        at = np.searchsorted(edges, offsets)
        first = np.minimum(at[:-1] + 1, at[1:])
        last = np.maximum(at[1:] - 1, first)
        return edges[first], edges[last], total[last] - total[first]


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    return Transducer(path)


MAP = "row long, chunk int, doc_id long, n_bytes long, head string, inner long, tail string, ends boolean"


def chunk_maps(docs: DataFrame, tokenizer: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The state map of every chunk of every text; ``ends`` is false if no unit ends inside it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            first, last, inner = transducer(tokenizer).maps(data, offsets)
            text = data.tobytes()
            cut = lambda starts, stops: pa.array(
                [text[a:b].decode() for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.string()
            )
            columns = {
                "row": rows.column("row"),
                "chunk": rows.column("chunk"),
                "doc_id": rows.column("doc_id").cast(pa.int64()),
                "n_bytes": pa.array(np.diff(offsets)),
                "head": cut(offsets[:-1], first),
                "inner": pa.array(inner),
                "tail": cut(last, offsets[1:]),
                "ends": pa.array(first < offsets[1:]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    n_chunks = F.greatest(F.ceil(F.length("text") / chunk_chars), F.lit(1)).cast("int")
    chunks = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
        .withColumn("text", F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars)))
    )
    return chunks.mapInArrow(read, MAP)


def compose(a: tuple, b: tuple, emitted) -> tuple:
    """The map of a chunk followed by another; each is (head, inner, tail, ends)."""
    if not a[3]:
        return a[0] + b[0], b[1], b[2], b[3]
    if not b[3]:
        return a[0], a[1], a[2] + b[0], True
    return a[0], a[1] + emitted(a[2] + b[0]) + b[1], b[2], True


def count_tokens(docs: DataFrame, tokenizer: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, without added tokens.

    A null or empty text has neither bytes nor tokens. Repeated rows are counted
    one by one, an empty table gives no rows, and other columns play no part.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compose each text's maps in chunk order; its texts begin and end in the empty state."""
        machine = transducer(tokenizer)
        emitted = lambda unit: int(machine.emitted([unit.encode()])[0])
        open_text: list | None = None  # row, doc_id, bytes and map of a text that may go on

        def finished(texts: list[list]) -> pa.RecordBatch:
            maps = [t[3] for t in texts]
            outer = machine.emitted([m[k].encode() for m in maps for k in (0, 2)]).reshape(-1, 2).sum(1)
            columns = {
                "doc_id": pa.array([t[1] for t in texts], pa.int64()),
                "n_bytes": pa.array([t[2] for t in texts], pa.int64()),
                "n_tokens": pa.array(outer + np.array([m[1] for m in maps], np.int64)),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            done = []
            for row, _, doc_id, n_bytes, *own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_text and open_text[0] == row:
                    open_text[2:] = open_text[2] + n_bytes, compose(open_text[3], tuple(own), emitted)
                else:
                    if open_text:
                        done.append(open_text)
                    open_text = [row, doc_id, n_bytes, tuple(own)]
            if done:
                yield finished(done)
        if open_text:
            yield finished([open_text])

    maps = chunk_maps(docs, tokenizer, chunk_chars)
    in_order = maps.repartition("row").sortWithinPartitions("row", "chunk")
    return in_order.mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level token counts of all documents, and whether they exceed one sequence of 1024."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
