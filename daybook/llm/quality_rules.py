"""Quality rules for documents: simple counts, and likeness to trusted text.

Likeness is the log-likelihood ratio of a text's hashed word n-grams under two
multinomials, one of trusted documents and one of the whole corpus, divided by the
number of n-grams. The least score that passes follows from the scores of trusted
documents held out of the fit. Everything is a Spark SQL expression over one row; only the
counts of the fixed number of hash buckets are gathered.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import read_table

#: Hash buckets of word unigrams and bigrams.
BUCKETS = 10_000

#: Labelled documents, chosen by a hash of their id, that the trusted multinomial is fitted on.
TRUSTED_DOCS = 20_000

#: Trusted n-grams spread like the whole corpus that are added to those counted.
PRIOR = 1_000

#: One in so many trusted documents is held out of the fit, to see how trusted text scores.
HELD_OUT = 5

#: How far below the median a score may lie, in distances from the median to the lowest hundredth of held-out scores.
REACH = 1.5

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW = 3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def trusted_ids(labels: DataFrame, most: int = TRUSTED_DOCS) -> DataFrame:
    """At most ``most`` documents labelled good and not toxic."""
    good = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def with_words(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc``, with the array of its ``words`` and their ``hashes``."""
    text = F.coalesce("doc.text", F.lit(""))
    return (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    )


def grams(h: Column, i: Column) -> tuple[Column, Column]:
    """The hash buckets of word ``i``, whose hash is ``h``, and of it with the next word."""
    pair = F.xxhash64(h, F.coalesce(F.get("hashes", i + 1), F.lit(0)))
    return F.pmod(h, F.lit(BUCKETS)).cast("int"), F.pmod(pair, F.lit(BUCKETS)).cast("int")


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in the trusted documents to its share in all of ``docs``.

    The prior only keeps buckets without trusted n-grams finite.
    """
    marked = docs.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    both = F.concat(F.transform("hashes", lambda h, i: grams(h, i)[0]), F.transform("hashes", lambda h, i: grams(h, i)[1]))
    found = with_words(marked.select("text", "trusted")).select("doc.trusted", F.explode(both).alias("bucket"))
    counts = found.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("good")).collect()
    n, good = sum(r.n for r in counts), sum(r.good for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts:
        weights[r.bucket] = math.log((r.good * n / r.n + PRIOR) / (good + PRIOR))
    return weights


def likeness(ratios: Column) -> Column:
    """Mean of the log ratios of a text's n-grams; 0 without words."""
    total = F.aggregate(ratios, F.lit(0.0), lambda t, ratio: t + ratio)
    return F.coalesce(F.try_divide(total, 2 * F.size("words")), F.lit(0.0))


def log_ratios(weights: list[float]) -> Column:
    """For each word, the summed weights of its two n-grams."""
    table = F.lit(np.array(weights))
    return F.transform("hashes", lambda h, i: sum(F.get(table, bucket) for bucket in grams(h, i)))


def fitted(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """The buckets' weights, and the least score of a text that reads like trusted ones."""
    trusted = trusted_ids(labels)
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(HELD_OUT)) == 0
    weights = bucket_weights(docs, trusted.where(~held_out))
    unseen = with_words(docs.join(F.broadcast(trusted.where(held_out)), "doc_id", "left_semi").select("text"))
    scores = unseen.where(F.size("words") >= LEAST_WORDS).select(likeness(log_ratios(weights)).alias("score"))
    low, middle = scores.agg(F.percentile("score", F.lit(0.01)), F.percentile("score", F.lit(0.5))).first()
    return weights, -math.inf if low is None else middle - REACH * (middle - low)


def repeated_words() -> Column:
    """Words covered by windows that occur more than once, given the sorted ``repeats`` of their places."""
    places = F.col("repeats")
    covered = lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW)))
    return F.aggregate(F.transform(places, covered), F.lit(0), lambda total, n: total + n)


def judged(docs: DataFrame, weights: list[float], least_score: float) -> DataFrame:
    """``doc`` (the row itself), its measures, ``score``, ``base_failed`` and ``kept``."""
    text, words, hashes = F.coalesce("doc.text", F.lit("")), F.col("words"), F.col("hashes")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    window = lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
    n_windows = F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))
    # most texts repeat no window; only the others' windows are sorted to find equal neighbours
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    sorted_windows = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed))
    same = lambda w, other: F.coalesce(w.hash == F.get("sorted", other).hash, F.lit(False))
    twice = F.filter("sorted", lambda w, k: same(w, k - 1) | same(w, k + 1))
    repeats = F.coalesce(F.sort_array(F.transform(twice, lambda w: w["at"])), F.array().cast("array<int>"))

    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        with_words(docs)
        .withColumn("windows", F.slice(F.transform(hashes, window), F.lit(1), n_windows))
        .withColumn("sorted", sorted_windows)
        .withColumns({"repeats": repeats, "ratios": log_ratios(weights), "lines": lines})
        .select(
            "doc",
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words().cast("long").alias("n_repeat_words"),
            likeness(F.col("ratios")).alias("score"),
        )
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )


def quality_rules(docs: DataFrame, labels: DataFrame, least_score: float | None = None) -> DataFrame:
    """``doc_id``, the measures, ``score``, ``base_failed`` and ``kept`` for each row of ``docs``.

    Words are runs of characters other than ASCII white space. ``n_repeat_words``
    counts the words in three-word windows that occur more than once in their text,
    and ``n_dup_lines`` the lines with a word that equal an earlier one. A null text
    counts as empty, so it fails the base rules. Repeated rows are judged alike, an
    empty table gives no rows, other columns of ``docs`` play no part, and without
    trusted labels all scores are near zero.
    """
    own = docs.select("doc_id", "text")
    weights, least = fitted(own, labels)
    return judged(own, weights, least if least_score is None else least_score).select("doc.doc_id", *MEASURES, "score", "base_failed", "kept")


def passing(docs: DataFrame, labels: DataFrame, least_score: float | None = None) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, unchanged."""
    weights, least = fitted(docs.select("doc_id", "text"), labels)
    # not a filter: the optimizer would copy all measures into it, once for each use
    verdicts = judged(docs, weights, least if least_score is None else least_score)
    return verdicts.select(F.inline(F.when(F.col("kept"), F.array("doc"))))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_rules(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
