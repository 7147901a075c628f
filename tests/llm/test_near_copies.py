"""The similarity join against a brute-force comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from daybook.llm import near_copies
from daybook.llm.components import components


def brute_force(texts, n=5, threshold=0.8):
    def grams(text):
        words = "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ")
        words = [w for w in words if w]
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {i: grams(t) for i, t in texts}
    links = {i: set() for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and len(a & b) >= threshold * len(a | b):
                links[i].add(j)
                links[j].add(i)
    classes = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in classes:
                classes[x] = i
                todo += links[x]
    return {i: (classes[i], len(links[i])) for i in sets}


@pytest.fixture(scope="module")
def texts():
    """Made-up word salads: copies, edited copies, a long chain of small edits, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(1, 6)))
    found = [None, "", " \n", "one", "one", "one two", "é x y", "one two three four five"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 300))]
        found.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            found.append("\n".join(copy))
            if rng.random() < 0.3:
                base = copy
    return list(enumerate(found))


@pytest.mark.parametrize("block_texts", [1024, 7])
def test_equals_brute_force_for_any_block_size(spark, texts, monkeypatch, block_texts):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block_texts)
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, id int").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copies(docs).collect()}
    assert got == brute_force(texts)


def test_repeated_ids_with_different_texts(spark):
    """Made-up texts: each of two texts with id 7 has a near copy of its own."""
    a, b = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(7, a), (7, b), (8, a + " end"), (9, b + " end"), (7, a), (3, "other words"), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.class_id, r.n_links) for r in near_copies.near_copies(docs).collect())
    assert got == [(-1, 7, 2), (3, 3, 0), (7, 7, 2), (7, 7, 2), (7, 7, 2), (8, 7, 2), (9, 7, 2)]


def test_pairs_of_blocks_are_dealt_apart(spark, monkeypatch):
    """A large group of made-up near copies is compared in as many tasks as it has pairs of blocks."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 10)
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i, f"{text} {i}") for i in range(60)], "doc_id long, text string")
    sets = near_copies.signatures(docs, 5, 24, 5).withColumn("copies", F.lit(1).cast("long")).persist()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = near_copies.verified(docs, sets, near_copies.candidate_groups(sets), 5, 0.8)
        assert found.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        for name in settings:
            spark.conf.unset(name)
        sets.unpersist()


def test_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.9999), (0.9, 0.99), (0.5, 0.9)):
        bands, rows = near_copies.banding(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall and bands * rows <= 128


def test_components_of_a_path_a_ring_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    ring = [(100 + i, 100 + (i + 1) % 9) for i in range(9)]
    star = [(250, i) for i in range(200, 230)]
    edges = spark.createDataFrame(path + ring + star + [(300, 300)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 109)}
    assert got == expected | {i: 200 for i in (*range(201, 230), 250)}
