"""Products as data.

A ``ProductSpec`` says, for one published product, where each KPI comes from.
Each metric is one of:

* a :class:`~daybook.operators.metrics.Measure` over a source table,
* ``ACTIVITY``: distinct users of the product's label in the activity set
  (daily for ``daily_active_users``, trailing 30 days for ``monthly_active_users``),
* ``ZERO``: tracked but without a source, always 0,
* ``None``: not tracked, always NULL.

A tracked metric with no rows on a day is 0, an untracked one is NULL.

Rows: a product without ``driver`` gets one row per report day (a calendar
product); with a ``driver`` measure, only days on which that feed has rows.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from daybook.operators.measure import Measure

ACTIVITY = "activity"
ZERO = "zero"

METRICS = (
    "transactional_bookings",
    "daily_active_users",
    "monthly_active_users",
    "installs",
    "user_acquisition_spend",
    "advertising_revenue",
)


@dataclass(frozen=True)
class ProductSpec:
    name: str
    activity_label: str | None = None
    transactional_bookings: Measure | str | None = None
    daily_active_users: Measure | str | None = ACTIVITY
    monthly_active_users: str | None = ACTIVITY
    installs: Measure | str | None = None
    user_acquisition_spend: Measure | str | None = None
    advertising_revenue: Measure | str | None = None
    driver: Measure | None = None
    # "window": refresh replaces the report window; "product": the product's
    # whole stored history is replaced by the fresh rows.
    refresh: str = "window"

    def __post_init__(self):
        for metric in METRICS:
            source = getattr(self, metric)
            if source == ACTIVITY and self.activity_label is None:
                raise ValueError(f"{self.name}: {metric} counts activity but no activity label is set")
            if metric == "monthly_active_users" and isinstance(source, Measure):
                raise ValueError("trailing-window actives cannot be summed from a feed")
        if self.refresh not in ("window", "product"):
            raise ValueError(f"unknown refresh policy {self.refresh}")

    def source(self, metric: str):
        return getattr(self, metric)

    @property
    def calendar(self) -> bool:
        return self.driver is None

    @property
    def uses_activity(self) -> bool:
        return any(self.source(m) == ACTIVITY for m in METRICS)

    def measures(self):
        """(metric, Measure) pairs of this product."""
        return [(m, self.source(m)) for m in METRICS if isinstance(self.source(m), Measure)]

    def tables(self) -> set[str]:
        names = {m.table for _, m in self.measures()}
        if self.driver is not None:
            names.add(self.driver.table)
        return names


def spec_fields() -> list[str]:
    return [f.name for f in fields(ProductSpec)]
