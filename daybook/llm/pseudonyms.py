"""Personal numbers, dates and mail names replaced by others of the same format.

Each kind of value is an integer range. A keyed Feistel network permutes the range,
and values that land on an invalid one are permuted again until they are valid, so
the replacement is one-to-one. Equal values get equal replacements in every
document, however they are punctuated, and the key's holder can reverse them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import read_table

ROUNDS = 8

#: Longest piece of a mail name that is permuted as one number.
PIECE = 64

NUMBERS = re.compile(
    r"""(?<![\w.+-])(?:
      (?P<address>\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
    | (?P<date>\d{4}-\d\d-\d\d|\d\d([./])\d\d\3\d{4})
    | (?P<social>\d{3}-\d\d-\d{4})
    | (?P<phone>(?:\+?1[ .-]?)?(?:\(\d{3}\)\ ?|\d{3}[ .-])\d{3}[ .-]\d{4})
    | (?P<card>\d(?:[ -]?\d){12,18})
    )(?:(?!\w)|(?<=\d-\d\d-\d\d)(?=[Tt]\d))""",
    re.VERBOSE | re.ASCII,
)
#: Card numbers in one piece or in the usual groups, whatever numbers stand beside them.
CARD = re.compile(
    r"""(?<![\w.+])(?<!\D-)(?<!^-)(?=(
      \d{13,19} | \d{4}([ -])\d{4}\2\d{4}\2\d{4} | \d{4}([ -])\d{6}\3\d{4,5}
    )(?!\w))\d""",
    re.VERBOSE | re.ASCII,
)
MAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+(?=@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})", re.ASCII)

KINDS = ["address", "date", "social", "phone", "card", "mail"]

FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


class Permutation:
    """Keyed one-to-one maps of ``range(size)`` onto itself, one for each name and size."""

    def __init__(self, key: bytes):
        self.key = key

    def _noise(self, name: str, step: int, half: int, below: int) -> int:
        seed = self.key + f"|{name}|{step}|{half}".encode()
        return int.from_bytes(hashlib.shake_256(seed).digest(below.bit_length() // 8 + 9), "big") % below

    def _once(self, name: str, value: int, left: int, right: int, back: bool) -> int:
        a, b = divmod(value, right)
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if step % 2:
                a = (a + sign * self._noise(name, step, b, left)) % left
            else:
                b = (b + sign * self._noise(name, step, a, right)) % right
        return a * right + b

    def __call__(self, name: str, value: int, size: int, valid=lambda value: True, back: bool = False) -> int:
        """The image of a valid ``value`` among the valid ones below ``size``."""
        left = math.isqrt(size - 1) + 1
        right = -(-size // left)
        while True:
            value = self._once(f"{name}|{size}", value, left, right, back)
            if value < size and valid(value):
                return value


def check_digit(digits: str) -> int:
    """The last digit that makes a card number pass the Luhn test."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return -(sum(doubled) + sum(map(int, digits[-2::-2]))) % 10


def refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def valid_social(number: int) -> bool:
    area, rest = divmod(number, 1_000_000)
    return 0 < area < 900 and area != 666 and rest // 10_000 > 0 and rest % 10_000 > 0


class Pseudonyms:
    """Replacements under one key. A value that fails its kind's test is ``None``: it stays as it is."""

    def __init__(self, key: bytes, back: bool = False):
        permute, self.back = Permutation(key), back
        self.permute: Callable = lambda *a, **b: permute(*a, **b, back=back)

    def address(self, found: str) -> str | None:
        parts = [int(p) for p in found.split(".")]
        if max(parts) > 255 or found != ".".join(map(str, parts)):
            return None
        return ".".join(map(str, self.permute("address", int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))

    def date(self, found: str) -> str | None:
        """Day first, or month first if that gives no date.

        Days up to the 12th stay among themselves, so the new date is read in the same order.
        """
        mark = found[2]
        for order in ["%Y-%m-%d"] if found[4] == "-" else [f"%d{mark}%m{mark}%Y", f"%m{mark}%d{mark}%Y"]:
            try:
                day = dt.datetime.strptime(found, order).date()
            except ValueError:
                continue
            if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
                return None
            alike = lambda value: (dt.date.fromordinal(FIRST_DAY + value).day > 12) == (day.day > 12)
            new = self.permute("date", day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, alike)
            return dt.date.fromordinal(FIRST_DAY + new).strftime(order)
        return None

    def social(self, found: str) -> str | None:
        number = int(found.replace("-", ""))
        if not valid_social(number):
            return None
        return refill(found, f"{self.permute('social', number, 10**9, valid_social):09d}")

    def phone(self, found: str) -> str | None:
        digits = re.sub(r"\D", "", found)
        return refill(found, digits[:-10] + f"{self.permute('phone', int(digits[-10:]), 10**10):010d}")

    def card(self, found: str) -> str | None:
        digits = re.sub(r"\D", "", found)
        if check_digit(digits[:-1]) != int(digits[-1]):
            return None
        n = len(digits) - 1
        new = f"{self.permute('card', int(digits[:-1]), 10**n):0{n}d}"
        return refill(found, f"{new}{check_digit(new)}")

    def mail(self, found: str) -> str | None:
        """The name before the @: letters stay letters and digits digits.

        A long name is replaced piece by piece, each under a name that holds a hash of all clear text before it.
        """
        if len(found) <= PIECE:
            return self.mail_piece(found, "mail")
        parts, before = [], hashlib.sha256()
        for first in range(0, len(found), PIECE):
            piece = found[first : first + PIECE]
            parts.append(self.mail_piece(piece, f"mail|{before.hexdigest()}"))
            before.update((parts[-1] if self.back else piece).lower().encode())
        return "".join(parts)

    def mail_piece(self, found: str, name: str) -> str:
        sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in found]
        shape = "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in found)
        value = 0
        for c, size in zip(found.lower(), sizes, strict=True):
            value = value * size + (int(c) if size == 10 else ord(c) - 97 if size == 26 else 0)
        value, new = self.permute(f"{name}|{shape}", value, math.prod(sizes)), []
        for c, size in zip(reversed(found), reversed(sizes), strict=True):
            value, at = divmod(value, size)
            letter = chr(97 + at).upper() if c.isupper() else chr(97 + at)
            new.append(str(at) if size == 10 else letter if size == 26 else c)
        return "".join(reversed(new))

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with every valid value replaced, and how many of each kind there were."""
        counts = dict.fromkeys(KINDS, 0)

        def put(match: re.Match) -> str:
            kind = match.lastgroup or "mail"
            new = getattr(self, kind)(match[0])
            counts[kind] += new is not None
            return match[0] if new is None else new

        if "@" in text:
            text = MAIL.sub(put, text)
        parts, done = [], 0
        for match in CARD.finditer(text):
            if match.start() >= done and (new := self.card(match[1])) is not None:
                parts += [NUMBERS.sub(put, text[done : match.start()]), new]
                done = match.end(1)
                counts["card"] += 1
        return "".join([*parts, NUMBERS.sub(put, text[done:])]), counts


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with personal values replaced, and their number ``n_<kind>`` for each kind.

    Replaced are network addresses, dates from 1900 to 2099, social security
    numbers, phone numbers, card numbers that pass the Luhn test, and the names in mail
    addresses. Other text, repeated rows and empty texts stay as they are; a null text
    stays null with counts of 0. Other columns of ``docs`` play no part.
    """

    @F.pandas_udf("text string, " + ", ".join(f"n_{kind} int" for kind in KINDS))
    def replaced(texts: pd.Series) -> pd.DataFrame:
        names = Pseudonyms(key)
        rows = [names.replace(text) if text else (text, dict.fromkeys(KINDS, 0)) for text in texts]
        found = pd.DataFrame([counts for _, counts in rows], columns=KINDS).add_prefix("n_")
        found.insert(0, "text", pd.Series([text for text, _ in rows], dtype=object))
        return found

    return docs.select("doc_id", replaced("text").alias("new")).select("doc_id", "new.*")


def private_documents(spark: SparkSession, sf_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal values replaced; without a ``key``, one is made for this run alone."""
    return pseudonymised(read_table(spark, sf_dir, "documents"), key or secrets.token_bytes(32))
