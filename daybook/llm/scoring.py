"""Masked pseudo-likelihood of documents under a small bidirectional network.

Each word is predicted from the two words on either side of it; the sum of the
words' conditional log-probabilities is the document's score. The vocabulary is the
table of all words of all documents with their counts. The most frequent ones have an
id of their own in the network. The others share ids, and a shared id's probability is
split among its words by their counts. The network trains on all documents too, whose words are stored as ids once: every
partition takes gradient steps on its own texts from a common start, and the
partitions' weights are averaged, once for each half of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import Words, blocks, read_table, segments, stored, sums

#: Words are in ``GROUPS`` groups of ``GROUPS`` ids; a word is predicted as its group, then as itself in it.
GROUPS = 32
VOCABULARY = GROUPS * GROUPS
#: The last ids are shared by all other words, by a hash. Id 0 is the edge of a text.
RARE = 64
#: Most frequent words whose shares every task holds in memory. Those of the others are joined.
HELD = 200_000

#: Words whose contexts a task holds at once. A longer text is a block of its own.
BLOCK_IDS = 1 << 20

SIDES = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 4096
RATE = 0.5
SEED = 7


def word_ids(words: Words, distinct: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """The id of each word; ``distinct`` lists ``words.distinct``. Short numbers sort fastest."""
    rare = VOCABULARY - RARE
    ids = np.fromiter((known.get(w) or rare + sum(w) % RARE for w in distinct), np.int16, len(distinct))
    return ids[words.codes] if len(distinct) else ids


def id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their stored ids, and the bounds of each text among them."""
    for rows, data, offsets in blocks(batches, "ids", BLOCK_IDS * 2):
        yield rows, data.view(np.int16), offsets // 2


def contexts(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Ids of the words around each word; 0 beyond the edges of its text."""
    padded = np.concatenate([np.zeros(2, ids.dtype), ids, np.zeros(2, ids.dtype)])
    at, text = np.arange(len(ids)), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = [(at + s >= bounds[text]) & (at + s < bounds[text + 1]) for s in SIDES]
    return np.stack([padded[at + s + 2] * ok for s, ok in zip(SIDES, inside, strict=True)], 1)


class Network:
    """Context vectors summed over the sides, a tanh layer, and a softmax in two steps."""

    def __init__(self, weights: np.ndarray | None = None):
        shapes = [(len(SIDES), VOCABULARY, WIDTH), (WIDTH + 1, GROUPS), (GROUPS, WIDTH + 1, GROUPS)]
        sizes = [math.prod(s) for s in shapes]
        if weights is None:
            weights = np.random.default_rng(SEED).normal(0, 0.1, sum(sizes)).astype(np.float32)
        self.weights = weights
        parts = np.split(weights, np.cumsum(sizes)[:-1])
        self.sides, self.group, self.member = (p.reshape(s) for p, s in zip(parts, shapes, strict=True))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        total = sum(self.sides[k][around[:, k]] for k in range(len(SIDES)))
        return np.concatenate([np.tanh(total), np.ones((len(total), 1), np.float32)], 1)

    @staticmethod
    def softmax(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def log_probabilities(self, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log-probability of each word given the words around it."""
        found = np.zeros(len(ids))
        for first in range(0, len(ids), 1 << 17):
            own, near = ids[first : first + (1 << 17)], around[first : first + (1 << 17)]
            hidden, groups = self.hidden(near), own // GROUPS
            chance = self.softmax(hidden @ self.group)[np.arange(len(own)), groups]
            order = np.argsort(groups, kind="stable")
            edges = np.searchsorted(groups[order], np.arange(GROUPS + 1))
            for g in np.flatnonzero(np.diff(edges)):
                rows = order[edges[g] : edges[g + 1]]
                chance[rows] *= self.softmax(hidden[rows] @ self.member[g])[np.arange(len(rows)), own[rows] % GROUPS]
            found[first : first + len(own)] = np.log(np.maximum(chance, 1e-30))
        return found

    def train(self, ids: np.ndarray, around: np.ndarray) -> None:
        """One gradient step on a batch of words."""
        n, groups = len(ids), ids // GROUPS
        hidden = self.hidden(around)
        error = self.softmax(hidden @ self.group)
        error[np.arange(n), groups] -= 1
        back = error @ self.group.T
        self.group -= RATE / n * (hidden.T @ error)
        order = np.argsort(groups, kind="stable")
        edges = np.searchsorted(groups[order], np.arange(GROUPS + 1))
        for g in np.flatnonzero(np.diff(edges)):
            rows = order[edges[g] : edges[g + 1]]
            error = self.softmax(hidden[rows] @ self.member[g])
            error[np.arange(len(rows)), ids[rows] % GROUPS] -= 1
            back[rows] += error @ self.member[g].T
            self.member[g] -= RATE / n * (hidden[rows].T @ error)
        back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
        for k in range(len(SIDES)):
            order = np.argsort(around[:, k], kind="stable")
            own = around[order, k]
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            # rare words learn as fast as frequent ones: each moves by its own mean error
            counts = np.diff(np.append(starts, n))[:, None]
            self.sides[k][own[starts]] -= RATE * np.add.reduceat(back[order], starts) / np.sqrt(counts * n)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, how often it occurs (``n``), and which shared id it has if it is rare (``shared``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches):
            words = Words(data, offsets)
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([words.distinct.cast(pa.binary()), pa.array(counts)], names=["word", "n"])

    @F.pandas_udf("int")
    def shared(words: pd.Series) -> pd.Series:
        return words.map(lambda w: sum(w) % RARE).astype("int32")

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counts.withColumn("shared", shared("word")), "scoring-words")


def vocabulary(counts: DataFrame) -> tuple[dict[bytes, int], dict[bytes, float], np.ndarray]:
    """Ids of the most frequent words, log shares of the ``HELD`` most frequent, and the count of each shared id.

    A word's id follows its rank. Its share is the part of its id's probability that it gets.
    """
    totals = np.zeros(RARE)
    for r in counts.groupBy("shared").agg(F.sum("n").alias("n")).collect():
        totals[r.shared] = r.n
    most = counts.orderBy(F.desc("n"), "word").limit(HELD).toArrow()
    words, n, shared = most["word"].to_pylist(), most["n"].to_numpy(), most["shared"].to_numpy()
    own = VOCABULARY - RARE - 1
    np.subtract.at(totals, shared[:own], n[:own])
    shares = np.zeros(len(words))
    shares[own:] = np.log(n[own:] / totals[shared[own:]])
    return {w: i for i, w in enumerate(words[:own], 1)}, dict(zip(words, shares.tolist(), strict=True)), totals


def averaged(models: DataFrame) -> np.ndarray | None:
    """Mean of the partitions' weights by words seen, summed in groups until few rows are left."""

    def total(table: pa.Table) -> pa.Table:
        n = table["n"].to_numpy()
        weights = [np.frombuffer(w.as_py(), np.float64) for w in table["weights"]]
        return pa.table({"part": table["part"][:1], "n": [int(n.sum())], "weights": pa.array([sum(weights).tobytes()])})

    while (left := models.count()) > 32:
        grouped = models.withColumn("part", F.pmod("part", F.lit(math.isqrt(left))))
        models = stored(grouped.groupBy("part").applyInArrow(total, models.schema), "scoring-models")
    rows = models.collect()
    words = sum(r.n for r in rows)
    return (sum(np.frombuffer(r.weights, np.float64) for r in rows) / words).astype(np.float32) if words else None


def encoded(docs: DataFrame, known: dict[bytes, int], shares: dict[bytes, float]) -> DataFrame:
    """``row``, ``doc_id``, ``n_words``, the words' ``ids``, the sum of their shares, and the words without one."""
    held = docs.sparkSession.sparkContext.broadcast(shares)  # a bounded number of words

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows, data, offsets in blocks(batches):
            words = Words(data, offsets)
            distinct, bounds = words.distinct.to_pylist(), words.bounds
            share = np.fromiter((held.value.get(w, np.nan) for w in distinct), float, len(distinct))
            share = share[words.codes] if len(distinct) else share
            left = np.isnan(share)
            ends = np.concatenate([[0], np.cumsum(left)])[bounds]
            others = words.distinct.cast(pa.binary()).take(pa.array(words.codes[left]))
            columns = {
                "row": pa.array(np.arange(row, row + rows.num_rows)),
                "doc_id": rows.column("doc_id").cast(pa.int64()),
                "n_words": pa.array(np.diff(bounds)),
                "ids": segments(word_ids(words, distinct, known).view(np.uint8), bounds * 2).cast(pa.binary()),
                "share": pa.array(sums(np.where(left, 0, share), bounds)),
                "others": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), others),
            }
            row += rows.num_rows
            yield pa.RecordBatch.from_pydict(columns)

    schema = "row long, doc_id long, n_words long, ids binary, share double, others array<binary>"
    return stored(docs.select("doc_id", "text").mapInArrow(encode, schema), "scoring-ids")


def trained(texts: DataFrame) -> Network:
    """The network after one pass over all encoded texts, averaged after each half."""
    network = Network()
    for half in (0, 1):
        start = network.weights

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, n, random = Network(start.copy()), 0, np.random.default_rng(SEED)
            for _, ids, bounds in id_blocks(batches):
                around, order = contexts(ids, bounds), random.permutation(len(ids))
                for first in range(0, len(ids), BATCH):
                    batch = order[first : first + BATCH]
                    own.train(ids[batch], around[batch])
                n += len(ids)
            if n:
                packed = (own.weights.astype(np.float64) * n).tobytes()
                part = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "n": [n], "weights": [packed]})

        own_half = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half).select("ids")
        models = stored(own_half.mapInArrow(learn, "part long, n long, weights binary"), "scoring-models")
        weights = averaged(models)
        network = network if weights is None else Network(weights)
    return network


def pseudo_likelihoods(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum over its words) and ``mean_log_likelihood``.

    Words are runs of characters other than ASCII white space. A null or empty text
    has no words and scores 0. Repeated rows score alike, an empty table gives no rows,
    and other columns of ``docs`` play no part.
    """
    counts = word_counts(docs)
    known, shares, totals = vocabulary(counts)
    texts = encoded(docs, known, shares)
    weights = trained(texts).weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights)
        for rows, ids, bounds in id_blocks(batches):
            total = sums(network.log_probabilities(ids, contexts(ids, bounds)), bounds)
            yield pa.RecordBatch.from_pydict({**{c: rows.column(c) for c in ("row", "doc_id", "n_words", "share")}, "chance": total})

    scored = texts.drop("others").mapInArrow(score, "row long, doc_id long, n_words long, share double, chance double")
    share = F.log(F.col("n") / F.get(F.lit(totals), F.col("shared")))
    others = texts.select("row", F.explode("others").alias("word")).join(counts, "word")
    found = scored.join(others.groupBy("row").agg(F.sum(share).alias("rest")), "row", "left")
    total = F.col("chance") + F.col("share") + F.coalesce("rest", F.lit(0.0))
    mean = total / F.greatest("n_words", F.lit(1))
    return found.select("doc_id", "n_words", total.alias("log_likelihood"), mean.alias("mean_log_likelihood"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihoods(read_table(spark, sf_dir, "documents"))
