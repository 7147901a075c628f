"""Similarity join of texts on the Jaccard index of their word n-grams.

MinHash signatures are cut into bands; texts that agree in a whole band are
candidates. The number of bands and of rows in each follow from the recall asked
for at the threshold. Candidates are then verified on their full n-gram sets.

Equal sets are collapsed to one first, so exact copies cost one row each. Texts
linked by candidates form groups, and each text's set is sent to its group once,
not once a band or pair. A large group is dealt out as pairs of blocks of bounded
size. A task returns sums and a spanning forest of the links it finds, never the
pairs, so a group of thousands of near copies stays as small as its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.texts import Words, blocks, read_table, stored

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MOST_HASHES = 128

#: N-grams and texts in one block of a large group; a task compares two blocks at most.
BLOCK_NGRAMS = 1_000_000
BLOCK_TEXTS = 1024

SEED = 20_240_611

#: Names one text: rows that repeat a ``doc_id`` may hold different ones. Null ids come last.
TEXT_ID = "struct<none:boolean,doc_id:long,text_hash:long>"


def text_id() -> Column:
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull().alias("none"), doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def banding(threshold: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands that still reach ``recall`` for a pair exactly at ``threshold``."""
    for rows in range(most_hashes, 0, -1):
        shared = threshold**rows  # chance that such a pair agrees in a band
        bands = math.ceil(math.log(1 - recall) / math.log1p(-shared)) if shared < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall} at {threshold}")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits count."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of each text's word n-grams; a text of fewer words is one n-gram."""
    words = Words(data, offsets)
    hashes = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts = np.diff(words.bounds)
    sizes = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    starts = words.bounds[text] + np.arange(bounds[-1]) - bounds[text]
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    keys = np.random.default_rng(SEED).integers(1 << 63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(len(starts), np.uint64)
    for k in range(n):
        total += np.where(starts + k < words.bounds[text + 1], padded[starts + k], np.uint64(0)) * keys[k]
    return mixed(total), bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's n-grams sorted and without repeats."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate([hashes[:0], *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """For each text with a word: a 128-bit fingerprint of its n-gram set and a hash for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.random.default_rng(SEED + 1).integers(1 << 63, size=bands * rows + 2, dtype=np.uint64)
        keys = keys * np.uint64(2) + np.uint64(1)
        for own, data, offsets in blocks(batches):
            hashes, bounds = distinct(*ngrams(data, offsets, n))
            full = np.flatnonzero(np.diff(bounds))
            starts = bounds[full]
            if not len(full):
                continue
            prints = [np.add.reduceat(mixed(hashes * k), starts).view(np.int64) for k in keys[-2:]]
            found = np.zeros((bands, len(full)), np.uint64)
            for k in range(bands * rows):
                lowest = np.minimum.reduceat(hashes * keys[k], starts)
                found[k // rows] = mixed(found[k // rows] + lowest)
            flat = pa.array(np.ascontiguousarray(found.T).reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("id").take(pa.array(full)),
                    *map(pa.array, prints),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands), flat),
                ],
                names=["id", "print_a", "print_b", "bands"],
            )

    schema = f"id {TEXT_ID}, print_a long, print_b long, bands array<long>"
    return docs.select(text_id().alias("id"), "text").mapInArrow(sign, schema)


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the groups in which some band's hash is shared."""
    hashes = sets.select(F.col("id").alias("a"), F.posexplode("bands").alias("band", "hash"))
    shared = hashes.groupBy("band", "hash").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    return components(hashes.join(shared.drop("last"), ["band", "hash"]).select("a", "b"))


def linked(sizes: np.ndarray, owners: np.ndarray, hashes: np.ndarray, threshold: float) -> np.ndarray:
    """Square matrix: do texts ``i`` and ``j`` reach the threshold on their full sets?"""
    m = len(sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    gram = np.cumsum(new) - 1
    shared = np.bincount(gram)[gram] > 1
    gram, owners = np.unique(gram[shared], return_inverse=True)[1], owners[shared]
    both = np.zeros((m, m), np.float32)  # counts stay exact below 2**24
    width = max(64, (4 << 20) // m)
    edges = np.searchsorted(gram, np.arange(0, (gram[-1] if len(gram) else 0) + width + 1, width))
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        has = np.zeros((m, width), np.float32)
        has[owners[first:last], gram[first:last] % width] = 1
        both += has @ has.T
    links = both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-6
    np.fill_diagonal(links, False)
    return links


def roots(links: np.ndarray) -> np.ndarray:
    """Index of the first member of each row's connected component."""
    found = np.arange(len(links))
    while True:
        low = np.minimum(found, np.where(links, found[None, :], len(links)).min(1, initial=len(links)))
        low = low[low]
        if (low == found).all():
            return found
        found = low


def verified(docs: DataFrame, sets: DataFrame, groups: DataFrame, n: int, threshold: float) -> DataFrame:
    """``id``, a linked ``root`` and the number of ``links`` that each compared pair of blocks gives it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, data, offsets in blocks(batches):
            hashes, bounds = distinct(*ngrams(data, offsets, n))
            packed = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [own.column(c) for c in ("id", "copies", "group")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(bounds)), pa.array(packed, pa.binary())],
                names=["id", "copies", "group", "size", "grams"],
            )

    def compare(table: pa.Table) -> pa.Table:
        sizes, block = table["size"].to_numpy().astype(np.float32), table["block"].to_numpy()
        hashes = np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint64)
        links = linked(sizes, np.repeat(np.arange(len(sizes)), sizes.astype(np.int64)), hashes, threshold)
        if table["one"][0].as_py() != table["other"][0].as_py():
            links &= block[:, None] != block[None, :]  # links inside a block are found where it meets itself
        ids, some = table["id"].combine_chunks(), links.any(1)
        return pa.table(
            {
                "id": ids.filter(pa.array(some)),
                "root": ids.take(pa.array(roots(links)[some])),
                "links": (links @ table["copies"].to_numpy().astype(np.float64)).astype(np.int64)[some],
            }
        )

    ids = groups.select("node", "root").unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    members = sets.select("id", "copies").join(ids.select(F.col("node").alias("id"), F.col("root").alias("group")), "id")
    texts = docs.select(text_id().alias("id"), "text").join(members, "id").dropDuplicates(["id"])
    grams = stored(texts.mapInArrow(read, f"id {TEXT_ID}, copies long, group {TEXT_ID}, size long, grams binary"), "ngram-sets")
    large = grams.groupBy("group").agg(F.sum("size").alias("n"), F.count("*").alias("m"))
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK_NGRAMS, F.col("m") / BLOCK_TEXTS)).cast("int")
    # few groups need several blocks; stored, their size is known and decides how they are joined
    several = stored(large.select("group", n_blocks.alias("n_blocks")).where("n_blocks > 1"), "large-groups")
    own, other = F.col("block"), F.col("meets")
    dealt = (
        grams.join(several, "group", "left")
        .withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("*", F.least(own, other).alias("one"), F.greatest(own, other).alias("other"))
    )
    # dealt by pairs of blocks, or all pairs of a group would stay in the group's task
    pairs = dealt.repartition("group", "one", "other").groupBy("group", "one", "other")
    return pairs.applyInArrow(compare, f"id {TEXT_ID}, root {TEXT_ID}, links long")


def near_copies(docs: DataFrame, n: int = WORDS, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two texts are linked if the sets of their word n-grams have a Jaccard index of
    at least ``threshold``. ``n_links`` counts a text's links to all others, exact
    copies included, and ``class_id`` is the smallest ``doc_id`` that links lead to.

    Words are runs of characters other than ASCII white space. A text of fewer
    than ``n`` words is one n-gram. A null text, or one without words, is linked to
    none. Rows that repeat a ``doc_id`` are texts of their own, linked like others. Other
    columns of ``docs`` play no part, and an empty table gives no rows.
    """
    bands, rows = banding(threshold, recall)
    signed = stored(signatures(docs, n, bands, rows), "signatures")
    prints = ["print_a", "print_b"]
    collapsed = signed.groupBy(*prints).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")
    )
    sets = stored(collapsed, "ngram-prints")
    found = stored(verified(docs, sets, candidate_groups(sets), n, threshold), "links")
    classes = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_sets = (
        sets.select(*prints, "id", "copies")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .join(links, "id", "left")
        .select(
            *prints,
            F.coalesce("root", "id").getField("doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    with_words = signed.select("id.doc_id", *prints).join(of_sets, prints).select("doc_id", "class_id", "n_links")
    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    without = docs.where(~has_word).select(F.col("doc_id").cast("long").alias("doc_id"))
    return with_words.unionByName(without.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).alias("n_links")))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of near copies among all documents: five-word n-grams, similarity of 0.8 or more."""
    return near_copies(read_table(spark, sf_dir, "documents"))
