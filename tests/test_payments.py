"""Ledger, purchase matching and attribution on small rows against plain loops."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from daybook.plans import attribution, ledger
from daybook.sources.schemas import SCHEMAS

DAY = dt.date(2026, 12, 1)
NOON = dt.datetime(2026, 12, 1, 12)


def write(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def purchase(n, amount, device="d"):
    return {"event_id": n, "event_time": NOON, "event_day": DAY, "event_type_id": 10, "attr9": amount, "attr24": device}


def test_each_transaction_is_in_one_of_both_tables(spark, tmp_path):
    mobile = {"transaction_id": "m1", "event_day": DAY, "event_time": NOON, "synthetic_id": "d", "amount_paid_usd": Decimal("1.50")}
    folder = write(
        spark, tmp_path,
        server_events=[purchase(n, a) for n, a in enumerate(["2.50", None, "free", "", "-1", "1e2", "99999999999999999999"])],
        mobile_payments=[mobile, mobile, mobile | {"transaction_id": "m2", "app": "SpinWheel App"}, mobile | {"transaction_id": "m3", "amount_paid_usd": None}],
    )
    root = str(tmp_path / "ledger")
    paid = {(r.source, r.transaction_id): r.amount for r in ledger.payment_ledger(spark, folder, root).collect()}
    assert paid == {("server", "0"): Decimal("2.50"), ("server", "4"): -1, ("server", "5"): 100, ("mobile", "m1"): Decimal("1.50")}
    aside = {(r.source, r.transaction_id): r.reason for r in ledger.Ledger(spark, root).set_aside().collect()}
    assert aside == {
        ("server", "1"): "no amount", ("server", "2"): "not a number", ("server", "3"): "not a number",
        ("server", "6"): "not a number", ("mobile", "m3"): "no amount",
    }


def test_greatest_matching_of_equal_purchases(spark, tmp_path):
    rng = random.Random(2)
    some = lambda: (rng.choice(["a", "b", None]), rng.choice(["1.00", "2.00", None]))
    client, server = [some() for _ in range(40)], [some() for _ in range(30)]
    rows = [
        {"transaction_id": str(i), "event_day": DAY, "event_time": NOON, "app": "SpinWheel App", "synthetic_id": d, "amount_paid_usd": a and Decimal(a)}
        for i, (d, a) in enumerate(client)
    ]
    folder = write(spark, tmp_path, mobile_payments=rows + rows[:5], server_events=[purchase(i, a, d) for i, (d, a) in enumerate(server)])
    free, pairs = list(server), 0
    for p in client:  # equal purchases are interchangeable, so taking any free one is best
        if None not in p and p in free:
            free.remove(p)
            pairs += 1
    total = lambda side: sum(Decimal(a) for _, a in side if a)
    assert [tuple(r) for r in ledger.wheel_purchase_match(spark, folder).collect()] == [(DAY, 40, 30, pairs, total(client), total(server))]


def test_last_touch_of_one_busy_visitor(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["s", None]), "v", NOON + dt.timedelta(minutes=30 * rng.randrange(2000)), i, rng.choice([None, "x", "y"]) if i % 4 == 0 else None)
        for i in range(600)
    ]
    events = spark.createDataFrame(rows, "site string, visitor string, at timestamp_ntz, event_id long, campaign string")
    found = {r.event_id: r.found and r.found.event_id for r in attribution.last_touches(events, hours=24).collect()}
    assert len(found) == len(rows)
    for site, _, at, event_id, campaign in rows:
        if campaign is None:
            near = [(t, i) for s, _, t, i, c in rows if c and s == site and at - dt.timedelta(hours=24) <= t <= at]
            assert found[event_id] == (max(near)[1] if near else None)
    assert Counter(v is None for v in found.values())[True] > 0


def test_campaign_of_an_address(spark):
    cases = {
        "/a?cid=x&cid=y": "x", "/a?b=1&cid=a%20b?c": "a%20b?c", "/a?cid=&cid=y": None, "/a": None, "/cid=x": None, None: None,
        "/a?xcid=1": None, "/a?" + "b=1&" * 50_000 + "cid=z": "z",
    }
    table = spark.createDataFrame([(k, v) for k, v in cases.items()], "address string, expected string")
    assert table.where(~attribution.campaign("address").eqNullSafe(F.col("expected"))).count() == 0
