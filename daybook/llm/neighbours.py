"""Approximate nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised by a codebook of their own, so ``K`` centroids
a half make ``K * K`` cells. A query visits cells by rising sum of its two half
distances, taken from a heap, until they hold its quota of entries, and reranks
these by their exact cosine. The quota is a share of all entries, found by brute
force on the training sample so that the recall asked for is reached.

Every vector is indexed. Equal vectors are one entry with their smallest ids. Entries
lie in blocks of bounded size, ordered by cell, and a query goes once to each block
that it visits. A block is copied only if many queries visit it, so the data shuffled
grows with the entries and the visits, not with their product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.texts import read_table, stored

NEIGHBOURS = 5
RECALL = 0.95

#: Vectors that codebooks and quota are fitted on, and how many of them are tried as queries.
SAMPLE = 10_000
SAMPLE_QUERIES = 300

MOST_CENTROIDS = 256
BLOCK_ENTRIES = 16_384
BLOCK_QUERIES = 4_096


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced points of the (randomly ordered) sample."""
    found = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = distances(points, found).argmin(1)
        counts = np.bincount(own, minlength=k)
        totals = np.zeros_like(found)
        np.add.at(totals, own, points)
        found[counts > 0] = totals[counts > 0] / counts[counts > 0, None]
    return found


class MultiIndex:
    """Codebooks of both halves, and the order in which a query visits the cells."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = max(1, sample.shape[1] // 2)
        self.books = [centroids(part, k) for part in self.halves(sample)]
        self.k = k

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, : self.half], vectors[:, self.half :]]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = (distances(p, c).argmin(1) for p, c in zip(self.halves(vectors), self.books, strict=True))
        return a * self.k + b

    def visits(self, vectors: np.ndarray) -> Iterator[Iterator[int]]:
        """For each vector its cells, nearest centroid pair first."""
        a, b = (distances(p, c) for p, c in zip(self.halves(vectors), self.books, strict=True))
        for one, other in zip(a, b, strict=True):
            yield self._pairs(one, other)

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> Iterator[int]:
        first, second = a.argsort().tolist(), b.argsort().tolist()
        a, b = np.sort(a).tolist(), np.sort(b).tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i] * self.k + second[j]
            if j + 1 < self.k:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < self.k:
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def visited(cells: Iterator[int], counts: np.ndarray, quota: int) -> list[int]:
    """The first non-empty cells that together hold ``quota`` entries."""
    found, held = [], 0
    for cell in cells:
        if counts[cell]:
            found.append(cell)
            held += int(counts[cell])
            if held >= quota:
                break
    return found


def quota_share(index: MultiIndex, sample: np.ndarray, k: int, recall: float) -> float:
    """Share of the entries to visit so that ``recall`` of the true neighbours in the sample are met."""
    queries = np.arange(min(SAMPLE_QUERIES, len(sample)))
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    true = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    own = index.cells(sample)
    counts = np.bincount(own, minlength=index.k**2)
    needed = []
    for cells, near in zip(index.visits(sample[queries]), true, strict=True):
        order = np.fromiter(cells, np.int64, index.k**2)
        met = np.zeros(index.k**2)
        met[order] = np.cumsum(counts[order])
        needed += (met[own[near]] / len(sample)).tolist()
    return float(np.quantile(needed, recall)) if needed else 1.0


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` in double precision of the rows that can take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))  # -0.0 equals 0.0
    return (
        vectors.where("vec_id is not null and size(embedding) > 0")
        .select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    )


def dealt(held: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries and queries of each ``block``, with the ``part`` of the block in which they meet.

    A part has about ``BLOCK_QUERIES`` queries and a copy of all entries of its block. Blocks
    without queries are left out.
    """
    visits = F.count(F.lit(1))
    parts = asked.groupBy("block").agg(F.ceil(visits / BLOCK_QUERIES).alias("parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    one = F.pmod(F.xxhash64("query"), F.col("parts"))
    return tuple(side.join(parts, "block").withColumn("part", part).drop("parts") for side, part in ((held, every), (asked, one)))


def nearest(vectors: DataFrame, every: int, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest others found.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates are all rows but the
    query's own. Nearest is the largest cosine, ties go to the smaller ``vec_id``. A
    null, empty or zero vector, one with null or non-finite components, or one of another
    length than the first of the sample takes no part. Other columns play no part, and an
    empty table gives no rows. With ``k`` candidates or fewer, all are returned.
    """
    spark, rows = vectors.sparkSession, usable(vectors)
    schema = "query_id long, rank int, vec_id long, score double"
    sample = [r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    sample = unit(np.array([v for v in sample if len(v) == len(sample[0])])) if sample else None
    if sample is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sample.shape[1])

    # more than k equal vectors can't all be neighbours: keep each vector's k + 1 smallest ids
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    equal = rows.withColumn("place", first).where(F.col("place") <= k + 1)
    entries = equal.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    entries = stored(entries, "vectors")
    n = entries.count()
    index = MultiIndex(sample, int(np.clip(round((n / 64) ** 0.5), 2, MOST_CENTROIDS)))
    quota = int(np.ceil(quota_share(index, sample, k, recall) * n)) + k + 1

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(index.cells(unit(np.stack(vectors))), dtype="int32")

    entries = stored(entries.withColumn("cell", cell("vector")), "vector-cells")
    counts = np.zeros(index.k**2, np.int64)  # one number a cell: at most MOST_CENTROIDS squared
    for row in entries.groupBy("cell").count().collect():
        counts[row.cell] = row["count"]
    first_block = np.concatenate([[0], np.cumsum(counts)[:-1]]) // BLOCK_ENTRIES
    n_blocks = np.maximum(1, -(-counts // BLOCK_ENTRIES))  # a larger cell is spread over several

    @F.pandas_udf("int")
    def block(cells: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(first_block[cells] + ids % n_blocks[cells], dtype="int32")

    queries = rows.where(F.col("vec_id") % every == 0)
    distinct = stored(queries.groupBy("vector").agg(F.min("vec_id").alias("query")), "query-vectors")

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            vectors = unit(np.stack(batch["vector"])) if len(batch) else np.zeros((0, sample.shape[1]))
            for query, vector, cells in zip(batch["query"], batch["vector"], index.visits(vectors), strict=True):
                own = np.array(visited(cells, counts, quota))
                width = n_blocks[own]
                blocks = np.repeat(first_block[own], width) + np.concatenate([np.arange(w) for w in width])
                own = np.repeat(own, width)
                found += [(query, vector, b, own[blocks == b]) for b in np.unique(blocks)]
            yield pd.DataFrame(found, columns=["query", "vector", "block", "cells"])

    def rerank(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            cells, at = np.unique(held["cell"], return_inverse=True)
            open_cells = np.stack([np.isin(cells, own) for own in asked["cells"]])
            units = unit(np.stack(held["vector"])).T
            for first in range(0, len(asked), 256):
                part = slice(first, first + 256)
                scores = unit(np.stack(asked["vector"][part])) @ units
                scores[~open_cells[part][:, at]] = -np.inf
                most = min(k + 1, len(held))
                least = -np.partition(-scores, most - 1, axis=1)[:, most - 1]
                for query, own, low in zip(asked["query"][part], scores, least, strict=True):
                    best = np.flatnonzero((own >= low) & (own > -np.inf))
                    near = [(-own[i], vec_id) for i in best for vec_id in held["ids"].iat[i]]
                    found += [(query, vec_id, -score) for score, vec_id in sorted(near)[: k + 1]]
        return pd.DataFrame(found, columns=["query", "vec_id", "score"])

    asked = distinct.mapInPandas(probe, "query long, vector array<double>, block int, cells array<int>")
    held = entries.withColumn("block", block("cell", F.get("ids", F.lit(0))))
    held, asked = dealt(held, stored(asked, "query-visits"))
    near = (
        held.groupBy("block", "part")
        .cogroup(asked.groupBy("block", "part"))
        .applyInPandas(rerank, "query long, vec_id long, score double")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)

    # hand each distinct vector's result to all its queries, leaving out their own rows
    named = queries.join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "query")
    others = named.join(near, "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return nearest(read_table(spark, sf_dir, "embeddings"), every=50)
