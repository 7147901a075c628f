"""URL filters: site rules first, then boosted trees on how the URL is written.

A rule blocks or allows a host with its subdomains below a path; the longest that fits
decides. Every other URL is judged by gradient-boosted trees on lexical features: lengths, depth, digits,
entropy, parameters, hyphens, and how often labelled URLs of the same suffix are unwanted.
All work is done by Spark SQL expressions and Spark ML.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import read_table

#: Most labelled URLs of each kind (wanted, unwanted) that the trees are fitted on.
SAMPLE = 20_000

#: URLs as unwanted as the average that are added to those counted for each suffix.
SUFFIX_PRIOR = 20

#: Host names made up of these words mark a URL as unwanted when no labelled list is at hand.
UNWANTED_WORDS = (
    "adult", "ads", "bet", "bets", "casino", "malware", "phishing", "pills", "poker", "porn", "sex", "spam",
    "torrent", "track", "tracker", "viagra", "warez", "xxx",
)

#: Characters counted apart for a host's entropy; all others count as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789-."

FEATURES = (
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "hyphens", "entropy",
    "parameters", "suffix_share",
)


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        own = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return own & F.col("path").startswith(self.path)


#: Rules for the example domains of the sample tables.
SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null or a URL without ``://``."""
    url = F.coalesce("url", F.lit(""))
    part = lambda group: F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group)
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": part(2)})


def suffix() -> Column:
    return F.substring_index("host", ".", -1)


def entropy(text: Column) -> Column:
    """Bits a character of ``text``, by the shares of its characters; 0 when empty."""
    counts = [F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in ALPHABET]
    rest = F.length(F.translate(text, ALPHABET, ""))
    shares = F.transform(F.array(*counts, rest), lambda n: F.try_divide(n, F.length(text)))
    return F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda bits, p: bits - p * F.log2(p))


def with_features(urls: DataFrame, suffix_shares: dict[str, float], usual_share: float) -> DataFrame:
    """Add the lexical features of the URL; suffixes that no labelled URL has count as usual."""
    url = F.coalesce("url", F.lit(""))
    shares = F.create_map(*[F.lit(x) for pair in suffix_shares.items() for x in pair])
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    found = {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": F.regexp_count("host", F.lit(r"\.")),
        "path_depth": F.regexp_count("path", F.lit("/")),
        "digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), F.length(url)), F.lit(0.0)),
        "hyphens": F.regexp_count("host", F.lit("-")),
        "entropy": entropy(F.col("host")),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "suffix_share": F.coalesce(F.try_element_at(shares, suffix()), F.lit(usual_share)) if suffix_shares else F.lit(usual_share),
    }
    return urls.withColumns({name: found[name].cast("double") for name in FEATURES})


def labelled_by_words(pages: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """``url`` and ``unwanted`` (1 if the host is made up of any of the words, else 0)."""
    parts = F.split("host", "[.-]")
    return split_urls(pages.select("url")).select("url", F.arrays_overlap(parts, F.lit(list(words))).cast("int").alias("unwanted"))


def sample_of(labelled: DataFrame, most: int) -> DataFrame:
    """At most ``most`` different URLs of each kind, chosen by a hash."""
    rows = labelled.where("url is not null and unwanted is not null").select("url", F.col("unwanted").cast("int").alias("unwanted"))
    counts = {r.unwanted: r["count"] for r in rows.groupBy("unwanted").count().collect()}
    place = F.xxhash64("url")
    kinds = []
    for kind in (0, 1):
        # thin out by the URL's hash first, so that only a few times the sample is sorted
        every = max(1, counts.get(kind, 0) // (8 * most))
        thinned = rows.where((F.col("unwanted") == kind) & (F.pmod(place, F.lit(every)) == 0)).distinct()
        kinds.append(thinned.orderBy(place, "url").limit(most))
    return kinds[0].unionByName(kinds[1])


class UrlModel:
    """Boosted trees and the suffix shares they were fitted with."""

    def __init__(self, labelled: DataFrame, most: int = SAMPLE):
        sample = split_urls(sample_of(labelled, most)).persist()
        try:
            # one row a suffix of the bounded sample
            rows = sample.groupBy(suffix().alias("suffix")).agg(F.count("*").alias("n"), F.sum("unwanted").alias("bad")).collect()
            n, bad = sum(r.n for r in rows), sum(r.bad for r in rows)
            self.usual = bad / n if n else 0.0
            self.shares = {r.suffix: (r.bad + SUFFIX_PRIOR * self.usual) / (r.n + SUFFIX_PRIOR) for r in rows}
            self.trees = None
            if 0 < bad < n:
                weight = F.when(F.col("unwanted") == 1, n / bad).otherwise(n / (n - bad))
                trees = GBTClassifier(
                    labelCol="unwanted", weightCol="weight", maxIter=10, maxDepth=4, stepSize=0.5, seed=1, checkpointInterval=-1
                )
                self.trees = trees.fit(self.vectors(sample.withColumn("weight", weight)))
        finally:
            sample.unpersist()

    def vectors(self, urls: DataFrame) -> DataFrame:
        rows = with_features(urls, self.shares, self.usual)
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).drop(*FEATURES)

    def judged(self, urls: DataFrame) -> DataFrame:
        """Add ``unwanted``: 1.0 or 0.0."""
        if self.trees is None:
            return urls.withColumn("unwanted", F.lit(float(self.usual == 1.0)))
        found = self.trees.transform(self.vectors(urls))
        return found.withColumnRenamed("prediction", "unwanted").drop("features", "rawPrediction", "probability")


def url_verdicts(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = SITE_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict`` of every row of ``pages``.

    ``labelled`` holds ``url`` and ``unwanted`` (0 or 1); its nulls play no part. A null URL
    and one without ``://`` have an empty host and path, fit no rule and are judged by
    the trees. Repeated rows are judged alike, an empty table gives no rows, and other
    columns of ``pages`` play no part. If all labelled URLs are of one kind, so are the
    verdicts of the trees; without any, all URLs are allowed.
    """
    found = UrlModel(labelled).judged(split_urls(pages.select("page_id", "url")))
    longest_first = sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host)), reverse=True)
    decide = lambda value, last: reduce(lambda other, r: F.when(r.fits(), value(r)).otherwise(other), longest_first[::-1], last)
    return found.select(
        "page_id",
        "host",
        "path",
        decide(lambda r: F.lit(r.host + r.path), F.lit(None).cast("string")).alias("rule"),
        decide(lambda r: F.lit(r.verdict), F.when(F.col("unwanted") == 1, "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for every page's URL, with trees fitted on URLs labelled by the words of their hosts."""
    pages = read_table(spark, sf_dir, "pages")
    return url_verdicts(pages, labelled_by_words(pages))
