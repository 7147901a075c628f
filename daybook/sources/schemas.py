"""Declared schemas of the raw source tables.

Every source is read with its schema stated here instead of inferred, so a
renamed column or a changed type fails the read instead of silently changing
a KPI. Money is ``decimal(18,2)``; timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "site_events": _schema(
        ("event_id", T.LongType()),
        ("event_time", T.TimestampNTZType()),
        ("event_day", T.DateType()),
        ("event_name", T.StringType()),
        ("attr1", T.StringType()),
        ("attr2", T.StringType()),
        ("attr4", T.StringType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "mobile_activity": _schema(
        ("app", T.StringType()),
        ("event_day", T.DateType()),
        ("synthetic_id", T.StringType()),
        ("platform", T.StringType()),
        ("session_count", T.IntegerType()),
    ),
    "canvas_activity": _schema(
        ("event_day", T.DateType()),
        ("social_user_id", T.LongType()),
        ("platform", T.StringType()),
        ("activity", T.StringType()),
    ),
    "bingo_activity": _schema(
        ("active_on", T.TimestampNTZType()),
        ("user_id", T.LongType()),
        ("device_platform", T.StringType()),
    ),
    "direct_payments": _schema(
        ("transaction_id", T.StringType()),
        ("site", T.StringType()),
        ("event_day", T.DateType()),
        ("event_time", T.TimestampNTZType()),
        ("user_id", T.LongType()),
        ("amount_paid", MONEY),
        ("device", T.StringType()),
        ("payment_type_id", T.LongType()),
    ),
    "mobile_payments": _schema(
        ("transaction_id", T.StringType()),
        ("event_day", T.DateType()),
        ("event_time", T.TimestampNTZType()),
        ("app", T.StringType()),
        ("synthetic_id", T.StringType()),
        ("platform", T.StringType()),
        ("amount_paid_usd", MONEY),
    ),
    "web_history": _schema(
        ("user_id", T.LongType()),
        ("event_day", T.DateType()),
        ("platform", T.StringType()),
    ),
    "app_installs": _schema(
        ("synthetic_id", T.StringType()),
        ("app", T.StringType()),
        ("first_seen", T.DateType()),
        ("device", T.StringType()),
        ("install_source", T.StringType()),
    ),
    "ad_daily": _schema(
        ("event_date", T.TimestampNTZType()),
        ("app", T.StringType()),
        ("platform", T.StringType()),
        ("vendor", T.StringType()),
        ("placement", T.StringType()),
        ("country", T.StringType()),
        ("impressions", T.LongType()),
        ("revenue", MONEY),
    ),
    "studio_metrics": _schema(
        ("studio", T.StringType()),
        ("event_day", T.DateType()),
        ("app", T.StringType()),
        ("platform", T.StringType()),
        ("country", T.StringType()),
        ("gross_bookings", MONEY),
        ("new_users", T.LongType()),
        ("transactional_bookings", MONEY),
        ("previous_day_installs", T.LongType()),
        ("previous_day_ua_spend", MONEY),
        ("advertising_revenue", MONEY),
        ("daily_active_users", T.LongType()),
        ("installs", T.LongType()),
        ("nar", MONEY),
    ),
    "server_events": _schema(
        ("event_id", T.LongType()),
        ("event_time", T.TimestampNTZType()),
        ("event_day", T.DateType()),
        ("event_type_id", T.LongType()),
        ("attr9", T.StringType()),
        ("attr24", T.StringType()),
        ("attr1", T.StringType()),
    ),
    "holdback_ids": _schema(
        ("hold_back_id", T.StringType()),
        ("added_on", T.DateType()),
        ("reason", T.StringType()),
    ),
}

# Sources of the tournament arcade product. They are not part of every
# installation, so they are read only when a catalogue includes that product.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "tournament_activity": _schema(
        ("event_day", T.DateType()),
        ("device_id", T.StringType()),
    ),
    "tournament_results": _schema(
        ("tourn_close_time", T.TimestampNTZType()),
        ("user_revenue", MONEY),
        ("game_name", T.StringType()),
    ),
    "tournament_devices": _schema(
        ("first_seen", T.DateType()),
        ("device_id", T.StringType()),
    ),
}

def source_schema(name: str) -> T.StructType:
    return SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]


# Output of the daily report and layout of the stored KPI table.
KPI_SCHEMA = T.StructType(
    [
        T.StructField("event_day", T.DateType(), True),
        T.StructField("app_name", T.StringType(), True),
        T.StructField("transactional_bookings", MONEY, True),
        T.StructField("daily_active_users", T.LongType(), True),
        T.StructField("monthly_active_users", T.LongType(), True),
        T.StructField("installs", T.LongType(), True),
        T.StructField("user_acquisition_spend", MONEY, True),
        T.StructField("advertising_revenue", MONEY, True),
    ]
)

KPI_COLUMNS = [f.name for f in KPI_SCHEMA.fields]

# The intermediate set of (product label, day, user) that daily and rolling
# active-user counts read.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("app", T.StringType(), True),
        T.StructField("event_day", T.DateType(), True),
        T.StructField("user_id", T.StringType(), True),
    ]
)
