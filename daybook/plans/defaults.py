"""Run parameters of the standard job definitions over the portfolio tables.

The tables hold activity from 2026-10-01 to 2026-12-31. The daily job runs as
of the day after the last complete day; the history jobs cover the span, and
the backfill its last two months. Every job function takes these as keyword
arguments, so other runs only pass other dates.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2027, 1, 1)
SPAN_LO = dt.date(2026, 10, 1)
SPAN_HI = dt.date(2026, 12, 31)
BACKFILL_LO = dt.date(2026, 11, 1)
BACKFILL_HI = dt.date(2026, 12, 31)
REPLAY_FIRST = dt.date(2026, 11, 1)
REPLAY_LAST = dt.date(2027, 1, 1)
# Days after which a site event misses its day's last restatement.
RESTATED_DAYS = 3
