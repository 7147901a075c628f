"""Mixing documents so that the expected tokens of each domain match target totals.

A classifier fitted on the labelled table gives every document a probability for each
domain, in steps of 1 / 400. A document's rate is how often it should occur in the mixed corpus. Rates
start at 1 and follow projected gradient steps on the squared gap between expected and target
tokens, each domain's gap measured against the larger of its size and its target. Documents of equal probabilities have equal
gradients and so equal rates. Their tokens are summed once over the whole corpus, to a table whose size the
steps of the probabilities bound, and each gradient is taken from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import Words, blocks, numbered, read_table, stored

#: Domains made of the labelled table's two marks.
DOMAINS = ["clean", "poor", "toxic"]

#: Each domain's share of the mixed corpus, in tokens.
WEIGHTS = {"clean": 0.93, "poor": 0.02, "toxic": 0.05}

#: Labelled documents that the classifier is fitted on, chosen by a hash of their id.
TRAINING_DOCS = 10_000
FEATURES = 1 << 16
TELLING = 512
PREFIXES = (4, 5)
PUNCTUATION = ".,;:!?\"'()[]"
GRID = 400
STEPS = 20_000
CLOSE = 0.001

#: No document is to occur more often than this, however few its domain has.
MOST = 4.0


def domain() -> Column:
    """The domain of a labelled row, as its place in ``DOMAINS``; null if its marks are."""
    return F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)


def features(data: np.ndarray, offsets: np.ndarray, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature) of what each text holds, and the texts' word counts.

    Features are hashes of lower-case words without punctuation around them, of their first
    letters, and of the last three bytes of words as they are. Each has a second number for texts
    that hold it more than once. With ``useful``, only features marked there are looked for.
    """
    words = Words(data, offsets)
    counts = np.diff(words.bounds)
    if not len(words.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), counts
    distinct = words.distinct.to_pylist()
    bare = [w.decode("utf-8", "surrogateescape").strip(PUNCTUATION).lower() for w in distinct]
    kinds = [bare, [w[-3:].decode("latin-1") for w in distinct]] + [[w[:n] if len(w) > n else "" for w in bare] for n in PREFIXES]
    owners, found = np.repeat(np.arange(len(counts)), counts) * (2 * FEATURES), []
    for k, kind in enumerate(kinds):
        hashed = pd.util.hash_array(np.array(kind, object), hash_key=f"kind of feature{k}", categorize=False)
        own = (hashed % np.uint64(FEATURES)).astype(np.int64)
        kept = np.array([w != "" for w in kind])
        if useful is not None:
            kept &= useful[own] | useful[own + FEATURES]
        some = kept[words.codes]
        found.append(owners[some] + own[words.codes[some]])
    pairs, times = np.unique(np.concatenate(found), return_counts=True)
    pairs = np.sort(np.concatenate([pairs, pairs[times > 1] + FEATURES]))
    return pairs // (2 * FEATURES), pairs % (2 * FEATURES), counts


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


class Classifier:
    """Softmax regression on the presence of the features that tell domains apart best."""

    def __init__(self, texts: np.ndarray, found: np.ndarray, labels: np.ndarray, rounds: int = 300):
        k, n = len(DOMAINS), len(labels)
        wanted = np.eye(k)[labels]
        shares = wanted.mean(0) if n else np.full(k, 1 / k)
        counts = np.stack([np.bincount(found[labels[texts] == d], minlength=2 * FEATURES) for d in range(k)], 1)
        expected = counts.sum(1, keepdims=True) * shares
        telling = ((counts - expected) ** 2 / (expected + 1)).sum(1)
        self.place = np.full(2 * FEATURES, -1)
        chosen = np.argsort(-telling, kind="stable")[:TELLING]
        self.place[chosen[telling[chosen] > 0]] = np.arange((telling[chosen] > 0).sum())
        self.weights, self.bias = np.zeros((TELLING, k)), np.log(shares + 1e-3)
        has, moment = np.zeros((n, TELLING), np.float32), np.zeros_like(self.weights)
        known = self.place[found] >= 0
        has[texts[known], self.place[found[known]]] = 1
        for _ in range(rounds if n else 0):
            error = (softmax(has @ self.weights + self.bias) - wanted) / n
            moment = 0.9 * moment + has.T @ error + 1e-3 * self.weights
            self.weights -= 0.5 * moment
            self.bias -= 0.5 * error.sum(0)

    def posteriors(self, texts: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
        at = self.place[found]
        texts, at = texts[at >= 0], at[at >= 0]
        logits = self.bias + np.stack([np.bincount(texts, w[at], n) for w in self.weights.T], 1)
        return softmax(logits)


def fitted(docs: DataFrame, labels: DataFrame) -> Classifier:
    """The classifier, trained on at most ``TRAINING_DOCS`` labelled documents."""
    known = labels.select("doc_id", domain().alias("domain")).dropna().dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            texts, found, _ = features(data, offsets)
            bounds = np.searchsorted(texts, np.arange(rows.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column("domain"), lists], names=["domain", "found"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = chosen.mapInArrow(read, "domain int, found array<int>").toArrow()
    found = sample["found"].combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    texts = np.repeat(np.arange(len(sizes)), sizes)
    return Classifier(texts, found.flatten().to_numpy(), sample["domain"].to_numpy().astype(np.int64))


def memberships(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``posterior`` of every document, in the order of ``DOMAINS``."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)  # a fixed number of weights

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            texts, found, counts = features(data, offsets, model.value.place >= 0)
            posteriors = np.rint(model.value.posteriors(texts, found, rows.num_rows) * GRID)
            posteriors[:, 0] = GRID - posteriors[:, 1:].sum(1)
            posteriors = np.maximum(posteriors, 0) / GRID
            ends = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * len(DOMAINS))
            lists = pa.ListArray.from_arrays(ends, pa.array(posteriors.reshape(-1)))
            doc_ids = rows.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(counts), lists], names=["doc_id", "n_tokens", "posterior"])

    return docs.select("doc_id", "text").mapInArrow(classify, "doc_id long, n_tokens long, posterior array<double>")


def cell() -> Column:
    """The place of a document's probabilities among all possible ones."""
    parts = [F.round(F.get("posterior", F.lit(i)) * GRID).cast("int") for i in range(1, len(DOMAINS))]
    return sum(part * (GRID + 1) ** i for i, part in enumerate(parts))


def with_rates(members: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add each row's ``rate``, and ``on_target``: are all expected totals within ``CLOSE`` of their targets?

    ``CLOSE`` is a share of all tokens. The targets keep the tokens of the domain with the largest weight as they are.
    A domain with too few tokens for its target is repeated up to ``MOST`` times and leaves the others as they should be.
    """
    members = members.withColumn("cell", cell())
    rows = members.groupBy("cell").agg(F.sum("n_tokens").alias("n"), F.any_value("posterior").alias("p")).collect()
    tokens = np.array([r.n for r in rows], float)
    if not tokens.sum():
        return members.drop("cell").withColumns({"rate": F.lit(1.0), "on_target": F.lit(True)})
    p = np.array([r.p for r in rows])
    totals, wanted = tokens @ p, np.array([weights[d] for d in DOMAINS], float)
    target = wanted * totals[wanted.argmax()] / wanted.max()
    size = np.maximum(np.maximum(totals, target), 1e-9)
    length = 1 / np.linalg.eigvals((p.T * tokens) @ p / size[:, None]).real.max()
    rates = np.ones(len(rows))
    for _ in range(STEPS):
        gap = (tokens * rates) @ p - target
        if (np.abs(gap) <= CLOSE * totals.sum()).all():
            break
        before, rates = rates, np.clip(rates - p @ (length * gap / size), 0, MOST)
        if np.abs(rates - before).max() < 1e-7:  # the closest that the documents allow
            break
    found = pd.DataFrame({"cell": [r.cell for r in rows], "rate": rates})
    found["on_target"] = bool((np.abs(gap) <= CLOSE * totals.sum()).all())
    by_cell = members.sparkSession.createDataFrame(found, "cell int, rate double, on_target boolean")
    return members.join(F.broadcast(by_cell), "cell").drop("cell")  # at most (GRID + 1) ** 2 rows


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """``doc_id``, ``n_tokens``, a probability ``p_<domain>`` for each domain, ``rate`` and ``on_target``.

    ``on_target`` is false in all rows if the corpus can't reach the targets at any rates found.

    Tokens are words. A null or empty text has none, and the domains' prior
    probabilities. Repeated rows get equal rates, an empty table gives no rows, other
    columns of ``docs`` play no part, and labels with null marks are not learnt from.
    """
    members = stored(memberships(docs, fitted(docs, labels)), "memberships")
    named = [F.get("posterior", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(DOMAINS)]
    return with_rates(members, weights).select("doc_id", "n_tokens", *named, "rate", "on_target")


def mixed(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says and unchanged.

    The fraction of a rate is decided by a hash of ``doc_id``, or of the text without one.
    """
    rows = numbered(docs)
    classifier = fitted(rows.select("doc.doc_id", "doc.text"), labels)
    members = stored(memberships(rows.select(F.col("row").alias("doc_id"), "doc.text"), classifier), "memberships")
    rates = with_rates(members, weights).select(F.col("doc_id").alias("row"), "rate")
    own = F.xxhash64("doc.doc_id", F.when(F.col("doc.doc_id").isNull(), F.col("doc.text")))
    times = F.floor(F.col("rate") + F.pmod(own, F.lit(1 << 20)) / (1 << 20)).cast("int")
    taken = rows.join(rates, "row").select("doc", times.alias("times")).where("times > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mixing rates of all documents: nearly all tokens from clean text."""
    return mixing_rates(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
