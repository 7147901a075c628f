"""The multi-index against brute force: exact scores, order and ties, and its recall."""

import numpy as np

from daybook.llm import neighbours


def brute_force(rows, every, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for i, a in usable:
        if i % every == 0:
            near = [(-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12), j) for j, b in usable if j != i]
            found[i] = sorted(near)[:k]
    return found


def answers(found):
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_small_table_with_odd_rows_and_many_equal_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(60)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, -1.0, 0.5]) for i in range(60, 100)]
    rows += [(100, None), (110, []), (120, [0.0] * 6), (130, [1.0, None] * 3), (140, [float("nan")] * 6), (150, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, 0.0) for r in rows], "vec_id long, embedding array<double>, score double")
    got = answers(neighbours.nearest(table, every=10, recall=1.0))
    assert got == brute_force(rows, 10, 5)
    assert neighbours.nearest(table.limit(0), every=10).count() == 0
    assert answers(neighbours.nearest(table.where("vec_id < 3"), every=10)) == brute_force(rows[:3], 10, 5)


def test_recall_on_held_out_vectors(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 300)
    monkeypatch.setattr(neighbours, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got, true = answers(neighbours.nearest(table, every=10)), brute_force(rows, 10, 5)
    met = [len({j for _, j in got[i]} & {j for _, j in near}) for i, near in true.items()]
    assert sum(met) >= 0.9 * 5 * len(true)


def test_only_busy_blocks_are_copied(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    held = spark.createDataFrame([(b, e) for b in range(3) for e in range(4)], "block int, entry int")
    visits = spark.createDataFrame([(0, q) for q in range(45)] + [(1, 7)], "block int, query long")
    entries, queries = neighbours.dealt(held, visits)
    copies = {(r.block, r.part): r["count"] for r in entries.groupBy("block", "part").count().collect()}
    assert copies == {(0, 0): 4, (0, 1): 4, (0, 2): 4, (1, 0): 4}
    met = queries.collect()
    assert len(met) == 46 and {(r.block, r.part) for r in met} <= set(copies)
