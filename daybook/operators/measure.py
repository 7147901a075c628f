"""What a daily measure counts or sums, stated in Spark SQL over one source table."""

from __future__ import annotations

from dataclasses import dataclass

KINDS = ("sum", "rows", "distinct", "first_seen")


@dataclass(frozen=True)
class Measure:
    table: str
    day: str
    kind: str = "sum"
    value: str | None = None
    key: str | None = None
    where: str = "true"
    exclude_key: bool = False

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown measure kind {self.kind}")
        if self.kind == "sum" and self.value is None:
            raise ValueError("a sum measure needs a value")
        if self.kind in ("distinct", "first_seen") and self.key is None:
            raise ValueError(f"a {self.kind} measure needs a key")
        if self.exclude_key and self.key is None:
            raise ValueError("excluding listed ids needs a key")
