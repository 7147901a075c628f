"""Secrets in documents: fixed patterns, and a linear-chain conditional random field.

The field tags the tokens of a text as the beginning, the inside or the outside of a
secret, from their shape, the words before them and features of the whole text, and
is decoded by Viterbi. Tokens that are short and without a digit are outside by
definition unless a credential word or an assignment sign stands before them, so a text's chain falls into short ones that are decoded on their own.
It is trained on a bounded sample of documents: tokens that the patterns find are
secrets, all others aren't, and made-up secrets are set into sampled sentences.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "field"]

#: Words that may hold a secret: with a digit, or long.
SUSPECT = re.compile(r"(?<!\S)(?=\S*[0-9]|\S{24})\S+", re.ASCII)
#: Words that follow a credential word or an assignment sign, whatever they are made of.
LED = re.compile(
    r"""(?:\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api[_-]?)?key)\b["']?(?:\s++is\b)?\s*+[:=]?|[:=])\s*+(?=[^\s:=])(\S+)""",
    re.IGNORECASE | re.ASCII,
)
TOKEN = re.compile(r"[A-Za-z0-9+/_.=~-]{8,}")

BEGIN, INSIDE, OUTSIDE = range(3)
FEATURES = 1 << 14
TRAINING_DOCS = 2_000
TRAINING_CHAINS = 20_000
MADE_UP = 1_500
SEED = 11

Span = tuple[int, int, int]  # start, place in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def shape(token: str) -> list[str]:
    """What a token looks like, without its own characters."""
    digits = sum(c.isdigit() for c in token) / len(token)
    kinds = "".join(k for k, s in (("a", string.ascii_lowercase), ("A", string.ascii_uppercase), ("9", string.digits), ("-", "+/_.=~-")) if any(c in s for c in token))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:], strict=False))
    is_hex = all(c in "0123456789abcdef" for c in token)
    return [f"kinds {kinds}", f"size {min(len(token) // 4, 12)} {kinds}", f"digits {digits:.1f}", f"changes {min(changes, 8)}", f"hex {is_hex} {len(token) >= 16}"]


def chains(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[int]]]]:
    """(spans, features) of each run of neighbouring tokens that may be secret."""
    words = {m.end(): m.start() for m in SUSPECT.finditer(text)}
    for m in LED.finditer(text):
        words.setdefault(m.end(), m.start(1))
    suspects = [(start + t.start(), start + t.end()) for end, start in sorted(words.items()) for t in TOKEN.finditer(text[start:end])]
    if not suspects:
        return
    whole = [f"text {min(len(suspects), 20) // 4}", f"assigns {min(text.count('=') , 9) // 3}"]
    run: list[tuple[int, int]] = []
    for span in [*suspects, None]:
        if run and (span is None or text[run[-1][1] : span[0]].strip(" \n\"'")):
            yield run, [[hash_of(f) for f in token_features(text, *s, whole)] for s in run]
            run = []
        if span:
            run.append(span)


def token_features(text: str, start: int, end: int, whole: list[str]) -> list[str]:
    before = text[max(0, start - 40) : start]
    words = re.findall(r"[^\W\d_]+", before.lower())[-2:]
    near = before.rstrip(" \"'")[-1:]
    mark = near if near in ":=@(/" else "-"
    after = text[end : end + 1].strip() or "-"
    return ["bias", *shape(text[start:end]), *whole, *(f"word {w}" for w in words), f"mark {mark}", f"after {after}"]


def hash_of(feature: str) -> int:
    return int.from_bytes(hashlib.blake2b(feature.encode(), digest_size=4).digest(), "big") % FEATURES


class Field:
    """Weights of each feature and tag, and of each step from tag to tag."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, 3))
        self.steps = np.zeros((3, 3))
        self.steps[OUTSIDE, INSIDE] = -1e3  # an inside needs a beginning

    def scores(self, features: list[list[int]]) -> np.ndarray:
        found = np.stack([self.weights[f].sum(0) for f in features])
        found[0, INSIDE] = -1e3
        return found

    def train(self, features: list[list[int]], tags: list[int], rate: float) -> None:
        """A gradient step on the log-likelihood of one chain, by forward and backward sums."""
        own, n = self.scores(features), len(tags)
        forward, back = np.empty((n, 3)), np.zeros((n, 3))
        forward[0] = own[0]
        for i in range(1, n):
            forward[i] = own[i] + np.logaddexp.reduce(forward[i - 1][:, None] + self.steps, axis=0)
        for i in range(n - 2, -1, -1):
            back[i] = np.logaddexp.reduce(self.steps + own[i + 1] + back[i + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        for i in range(n):
            error = -np.exp(forward[i] + back[i] - total)
            error[tags[i]] += 1
            self.weights[features[i]] += rate * error
            if i:
                both = np.exp(forward[i - 1][:, None] + self.steps + own[i] + back[i] - total)
                self.steps -= rate * both
                self.steps[tags[i - 1], tags[i]] += rate

    def decode(self, features: list[list[int]]) -> list[int]:
        """The likeliest tags of a chain (Viterbi)."""
        own, came = self.scores(features), []
        best = own[0]
        for row in own[1:]:
            paths = best[:, None] + self.steps
            came.append(paths.argmax(0))
            best = paths.max(0) + row
        tags = [int(best.argmax())]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[Span]:
        found: list[Span] = []
        for run, features in chains(text):
            for (start, end), tag in zip(run, self.decode(features), strict=True):
                if tag == BEGIN:
                    found.append((start, 3, end))
                elif tag == INSIDE:
                    found[-1] = (found[-1][0], 3, end)
        return found


def tagged(text: str) -> Iterator[tuple[list[list[int]], list[int]]]:
    """Chains of a text with the tags that the fixed patterns give."""
    known = pattern_spans(text)
    for run, features in chains(text):
        tags = []
        for start, end in run:
            held = next((s for s in known if s[0] < end and start < s[2]), None)
            same = held and tags and tags[-1][1] == held
            tags.append((OUTSIDE if not held else INSIDE if same else BEGIN, held))
        yield features, [t for t, _ in tags]


def made_up_texts(rng: random.Random, plain: list[str]) -> Iterator[tuple[str, int, int, bool]]:
    """Sentences with an invented credential or an ordinary number or name: where it stands, and whether it is secret."""
    draw = lambda letters, k: "".join(rng.choices(letters, k=k))
    digits, letters, low = string.digits, string.ascii_letters + string.digits, string.ascii_lowercase
    credentials = [
        lambda: draw("0123456789abcdef", rng.choice([16, 18, 24, 32, 40, 64])),
        lambda: draw(letters, rng.randint(16, 48)),
        lambda: "AKIA" + draw(string.ascii_uppercase + digits, 16),
        lambda: draw(low, 3) + "_" + draw(letters, 36),
    ]
    name = lambda: draw(low, rng.randint(4, 9))
    phrases = [lambda: name().title() + name().title(), lambda: name() + name(), lambda: draw(string.ascii_letters, rng.randint(10, 23))]
    leads = ["passphrase: {}", "pwd={}", "pwd: {}", "password is {}", "passcode = {}", "credential {}", "secret: '{}'"]
    settings = ["password={}", 'token = "{}"', "secret: {}", "api_key='{}'", "{}", "credential {}", "passphrase: {}", "key={}"]
    ordinary = [
        lambda: f"+1 ({draw(digits, 3)}) {draw(digits, 3)}-{draw(digits, 4)}",
        lambda: draw(digits, rng.randint(8, 19)),
        lambda: ".".join(str(rng.randint(10, 255)) for _ in range(4)),
        lambda: f"{draw(low, rng.randint(2, 14))}.{draw(digits, 2)}@{draw(low, 5)}{draw(digits, 1)}.example.com",
        lambda: f"20{draw(digits, 2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
        lambda: f"https://{draw(low, 8)}.example.com/{draw(low, 7)}/{draw(digits, 5)}",
        lambda: f"{draw(low, 12)}-{draw(low, 14)}{draw(digits, 1)}",
    ]
    remarks = ["{}: {}", "{}={}", "{} = {}"]
    for _ in range(MADE_UP):
        words = [w for w in rng.choice(plain).split() if not SUSPECT.match(w)] if plain else []
        at = rng.randint(0, len(words))
        examples = [
            (True, rng.choice(settings).format(rng.choice(credentials)())),
            (True, rng.choice(leads).format(rng.choice(phrases)())),
            (False, rng.choice(ordinary)()),
            (False, rng.choice(remarks).format(name(), rng.choice(phrases)())),
        ]
        for secret, found in examples:
            before = "".join(f"{w} " for w in words[max(0, at - 5) : at])
            if not secret and any(m.end() > len(before) for m in LED.finditer(before + "x")):
                before = ""  # what follows a credential word isn't ordinary
            yield " ".join([before + found, *words[at : at + 5]]), len(before), len(before + found), secret


def fitted(docs: DataFrame) -> Field:
    """The field, trained on chains of at most ``TRAINING_DOCS`` documents and on made-up secrets."""
    ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(text[:200], f, t) for text in batch["text"].dropna() for f, t in tagged(text)]
            yield pd.DataFrame(found, columns=["plain", "features", "tags"])

    schema = "plain string, features array<array<int>>, tags array<int>"
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").mapInPandas(read, schema)
    rows = sample.orderBy(F.xxhash64("features", "plain"), "plain").limit(TRAINING_CHAINS).collect()
    rng, field = random.Random(SEED), Field()
    examples = [(r.features, r.tags) for r in rows]
    for text, first, last, secret in made_up_texts(rng, [r.plain for r in rows]):
        for run, features in chains(text):
            own = [start < last and first < end for start, end in run]
            if any(own):
                tags = [OUTSIDE if not (secret and o) else INSIDE if i and own[i - 1] else BEGIN for i, o in enumerate(own)]
                examples.append((features, tags))
    for rate in (0.1, 0.05, 0.02):
        rng.shuffle(examples)
        for features, tags in examples:
            field.train(features, tags, rate)
    return field


def all_spans(text: str, field: Field) -> list[Span]:
    """Pattern spans, and those of the field that overlap none of them."""
    fixed = pattern_spans(text)
    more = [s for s in field.spans(text) if not any(f[0] < s[2] and s[0] < f[2] for f in fixed)]
    return sorted([*fixed, *more])


def named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` and ``n_<kind>`` for each kind, for every whole text.

    ``spans`` lists kind:start:end in code points, by start. A null or empty text has
    none. Repeated rows get equal spans, an empty table gives no rows, and other columns
    of ``docs`` play no part.
    """
    field = docs.sparkSession.sparkContext.broadcast(fitted(docs))  # a fixed number of weights

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [all_spans(text or "", field.value) for text in batch["text"]]
            columns = {"doc_id": batch["doc_id"], "spans": [named(s) for s in found]}
            columns |= {f"n_{k}": [sum(s[1] == i for s in own) for own in found] for i, k in enumerate(KINDS)}
            yield pd.DataFrame(columns)

    schema = "doc_id long, spans string, " + ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scan, schema)


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; all else stays."""
    field = docs.sparkSession.sparkContext.broadcast(fitted(docs))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            parts, done = [], 0
            for start, _, end in all_spans(text or "", field.value):
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            return "".join([*parts, text[done:]]) if parts else text

        return texts.map(one, na_action="ignore")

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of all documents, with a checksum of what the fixed patterns found."""
    found = secret_spans(read_table(spark, sf_dir, "documents"))
    fixed = F.filter(F.split("spans", ","), lambda s: ~s.startswith("field:"))
    return found.withColumn("base_sha256", F.sha2(F.array_join(fixed, ","), 256))
