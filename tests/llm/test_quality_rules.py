"""Quality measures against a plain reimplementation, and the verdict against known labels."""

import random
from collections import Counter

import pytest

from daybook.llm import quality_rules

SPACES = "\t\n\v\f\r "

# Made-up texts: repeats, symbols, odd white space, few words.
TEXTS = [
    None,
    "",
    " \n ",
    "one",
    "a b a b a b c",
    "x x x x",
    "line one\nline one\n\n  \nline two\nline one",
    "é # $ ü | <b> a&b *** 漢字  x y",
    "t h e  c a t\rs a t \x0b t h e c a t",
    " ".join("abcdefg"[i % 7] * (i % 3 + 1) for i in range(200)),
]


def measured(text):
    text = text or ""
    words = [w for w in "".join(" " if c in SPACES else c for c in text).split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs, labels).collect()}
    for i, text in enumerate(TEXTS):
        n_words, *_, repeated = expected = measured(text)
        assert tuple(got[i][m] for m in quality_rules.MEASURES) == expected
        assert got[i].base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (got[i].kept and got[i].base_failed)


@pytest.fixture(scope="module")
def mixed_docs(spark):
    """Made-up prose in two vocabularies; half of each is labelled."""
    rng = random.Random(3)
    vocabulary = [["".join(rng.choices(letters, k=5)) for _ in range(300)] for letters in ("abcdefgh", "stuvwxyz")]
    rows = [(i, " ".join(rng.choices(vocabulary[i % 4 == 3], k=400))) for i in range(400)]
    docs = spark.createDataFrame([(*r, "kept as it is") for r in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 != 3), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_held_out_verdicts(mixed_docs, monkeypatch):
    monkeypatch.setattr(quality_rules, "PRIOR", 1000)
    docs, labels = mixed_docs
    rows = quality_rules.quality_rules(docs, labels).where("doc_id >= 200").collect()
    assert all(r.kept == (r.doc_id % 4 != 3) for r in rows)


def test_passing_rows_keep_all_their_columns(mixed_docs, monkeypatch):
    monkeypatch.setattr(quality_rules, "PRIOR", 1000)
    docs, labels = mixed_docs
    kept = quality_rules.passing(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 300
    assert kept.where("score != 'kept as it is'").count() == 0
    assert quality_rules.passing(docs.limit(0), labels).count() == 0


def test_few_labels_reject_what_many_do(mixed_docs):
    """With the module's own settings, a tenth of the labels gives the same verdicts."""
    docs, labels = mixed_docs
    for most in (200, 60):
        rows = quality_rules.quality_rules(docs, labels.where(f"doc_id < {most}")).where("doc_id >= 200").collect()
        assert sum(r.kept for r in rows if r.doc_id % 4 == 3) == 0
        assert sum(r.kept for r in rows if r.doc_id % 4 != 3) >= 145
