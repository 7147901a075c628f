"""The tree of shared beginnings against a plain loop over small conversations."""

import hashlib
import random
import re
import zlib

from daybook.llm import prefix_tree


def brute_force(rows, share):
    talks = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    if share:
        rebuilt = {}
        for c, own in talks.items():
            h = zlib.crc32(str(c).encode()) % 4
            rebuilt[c] = talks.get(c - c % 20, [])[:h] + own[h:]
        talks = rebuilt
    nodes = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            nodes.setdefault(tuple(talk[:d]), []).append(c)
    words = lambda key: len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
    found = set()
    for key, members in nodes.items():
        below = [k for k in nodes if k[: len(key)] == key]
        parents = {k[:-1] for k in nodes if k}
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(key))
        found.add((
            min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members),
            sum(len(k) == len(key) + 1 for k in below), sum(k not in parents for k in below),
            sum((len(nodes[k]) - 1) * words(k) for k in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def answers(found):
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


# chat turns made up for the test
def made_up_talks(seed, n):
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(3 * n), n):
        for turn in range(rng.choice([1, 2, 2, 3, 5])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "hi there", "well  then\n", ""])))
    return rows


def test_small_conversations_with_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = made_up_talks(1, 60)
    rows += [(20, None, None, None), (21, 0, "user", "hi"), (21, 0, "user", "hi"), (22, 1, None, "x"), (2000, 0, "", "hi")]
    table = spark.createDataFrame(rows, schema)
    extra = table.selectExpr("*", "1 as node", "2 as depth", "3 as parent")
    assert answers(prefix_tree.shared_beginnings(extra, share_openings=True)) == brute_force(rows, True)
    assert answers(prefix_tree.shared_beginnings(table)) == brute_force(rows, False)
    assert prefix_tree.shared_beginnings(table.limit(0)).count() == 0


def test_long_chains_and_many_ends(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "IDS_A_PIECE", 7)
    # one conversation of 60 turns, others that follow it for a while, and 40 equal ones (made up for the test)
    rows = [(0, t, "user", f"turn {t}") for t in range(60)]
    rows += [(c, t, "user", f"turn {t}" if t < 10 * c else f"own {t}") for c in (1, 2, 4) for t in range(10 * c + 5)]
    rows += [(c, 0, "user", "the same words") for c in range(100, 140)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert answers(prefix_tree.shared_beginnings(table)) == brute_force(rows, False)
