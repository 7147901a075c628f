"""The physical plans the daily report runs: pushed filters, pruned columns, no Python,
no Cartesian products over fact data."""

import re

import pytest

from daybook.functions.calendar import report_window
from daybook.plans.report import build_report
from daybook.sources.tables import Sources


@pytest.fixture(scope="module")
def plan(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # given as frames, so that the plan reads all feeds instead of the stored activity set and first days
        tables = Sources(spark, None, dict(Sources(spark, sf_dir)))
        rows = build_report(spark, tables, report_window("2027-01-01"))
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        yield rows._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def scans(plan_text):
    found = {}
    for block in plan_text.split("\n\n"):
        if "Scan parquet" not in block:
            continue
        location = re.search(r"Location: .*?\[file:([^\]]*)\]", block)
        if location is None:
            continue
        pushed = re.search(r"PushedFilters: (.*)", block)
        schema = re.search(r"ReadSchema: (.*)", block)
        name = location.group(1).rstrip("/").split("/")[-1].removesuffix(".parquet")
        found.setdefault(name, []).append((pushed.group(1) if pushed else "", schema.group(1) if schema else ""))
    return found


DATED = {
    "site_events": "event_day",
    "mobile_activity": "event_day",
    "canvas_activity": "event_day",
    "bingo_activity": "active_on",
    "direct_payments": "event_day",
    "mobile_payments": "event_day",
    "ad_daily": "event_date",
    "studio_metrics": "event_day",
    "server_events": "event_day",
    "app_installs": "first_seen",
}


def test_every_dated_source_scan_gets_its_day_bounds(plan):
    found = scans(plan)
    for table, column in DATED.items():
        assert table in found, table
        for pushed, _ in found[table]:
            assert f"GreaterThanOrEqual({column}" in pushed, (table, pushed)


def test_presence_history_is_read_whole_but_only_two_columns(plan):
    for pushed, schema in scans(plan)["web_history"]:
        assert "EqualTo(platform,web)" in pushed
        assert schema == "struct<user_id:bigint,event_day:date,platform:string>"


def test_page_paths_are_never_read(plan):
    for _, schema in scans(plan)["site_events"]:
        assert "attr2" not in schema


def test_no_python_and_no_cartesian_work(plan):
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
