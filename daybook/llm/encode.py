"""Whole texts to token ids with the ``tokenizers`` library, each distinct unit once.

A byte-pair tokenizer first splits a text into pieces and then merges within
each piece, so a text may be cut wherever a piece always ends without changing
its ids. :class:`Cuts` finds such places as a two-symbol automaton over bytes.
Words repeat so much that encoding each distinct unit once and gathering the
ids is several times faster than encoding running text.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from daybook.llm.texts import segments

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already

#: Distinct units whose ids a worker process keeps between blocks.
KEPT_UNITS = 300_000


class Cuts:
    """Places in UTF-8 text where a piece always ends.

    They lie before white space that follows a character which is surely not
    white space, and before one of ``. , ; : ! ?`` that follows an ASCII letter.
    This holds for split patterns whose pieces are an optional space with a run
    of letters, digits or other characters, or white space alone. Special tokens
    are found before splitting; characters they hold never start a unit, and if
    one holds white space, texts aren't cut at all.
    """

    OTHER, SPACE, MARK, LETTER, GRAPHIC, LEAD, TAIL = range(7)

    def __init__(self, special: str = ""):
        self.kinds = np.full(256, self.OTHER, np.uint8)
        self.kinds[0x21:0x7F] = self.GRAPHIC
        self.kinds[[b for b in range(0x80) if chr(b).isalpha()]] = self.LETTER
        self.kinds[[ord(c) for c in ".,;:!?" if c not in special]] = self.MARK
        self.kinds[0xC3:0xE0] = self.LEAD  # two-byte characters from U+00C0 on: none is white space
        self.kinds[0x80:0xC0] = self.TAIL
        self.kinds[[0x20, 0x09, 0x0A, 0x0D]] = self.SPACE
        self.ends = np.zeros((7, 7), bool)
        if not any(c.isspace() for c in special):
            self.ends[[self.MARK, self.LETTER, self.GRAPHIC, self.LEAD], self.SPACE] = True
            self.ends[self.LETTER, self.MARK] = True

    def units(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Offsets of the units of all texts; every text's own start is among them."""
        kinds = self.kinds[data]
        starts = np.zeros(len(data) + 1, bool)
        if len(data):
            states = kinds.copy()
            # the second byte of a two-byte character is a state like its first
            states[1:][(kinds[1:] == self.TAIL) & (kinds[:-1] == self.LEAD)] = self.LEAD
            starts[1:-1] = self.ends[states[:-1], kinds[1:]]
        starts[offsets] = True
        return np.flatnonzero(starts)


class Encoder:
    """Encodes blocks of texts; one per worker process and tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.cuts = Cuts("".join(t.content for t in added))
        self.known: dict[bytes, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text ``i`` has the ids ``ids[bounds[i]:bounds[i + 1]]`` (uint32)."""
        edges = self.cuts.units(data, offsets)
        units = segments(data, edges).dictionary_encode()
        found = self.lookup(units.dictionary.to_pylist())
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = np.zeros(len(found) + 1, np.int64)
        np.cumsum(lengths, out=ends[1:])
        values = pa.array(np.frombuffer(b"".join(found), np.uint32))
        ids = pa.LargeListArray.from_arrays(pa.array(ends), values).take(units.indices).flatten()
        bounds = np.zeros(len(edges), np.int64)
        np.cumsum(lengths[units.indices.to_numpy(zero_copy_only=False)], out=bounds[1:])
        return ids.to_numpy(zero_copy_only=False), bounds[np.searchsorted(edges, offsets)]

    def lookup(self, units: list[bytes]) -> list[bytes]:
        """The ids of each unit as 32-bit integers."""
        if len(self.known) > KEPT_UNITS:
            self.known.clear()
        known = self.known
        new = [u for u in units if u not in known]
        for first in range(0, len(new), 50_000):
            part = new[first : first + 50_000]
            got = self.tokenizer.encode_batch_fast([u.decode() for u in part], add_special_tokens=False)
            known.update((u, array("I", e.ids).tobytes()) for u, e in zip(part, got, strict=True))
        return [known[u] for u in units]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_type(path: str) -> str:
    """The narrowest unsigned type that holds every id of a tokenizer file."""
    return "<u2" if encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
