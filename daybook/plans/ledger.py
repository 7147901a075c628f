"""One ledger of all payments, and the wheel app's client purchases checked against the server's.

Payments of the three sources come to one shape, each transaction once however often it was
delivered. Server amounts are text: one that isn't a decimal number sets its transaction aside instead
of stopping the job. The ledger and what is set aside are written in one pass and become
visible together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.table import VersionedTable
from daybook.session import work_dir
from daybook.sources.schemas import MONEY
from daybook.sources.tables import Sources

WHEEL_APP = "SpinWheel App"
PURCHASE = 10

TRANSACTION_SCHEMA = (
    T.StructType().add("source", "string").add("transaction_id", "string").add("product", "string")
    .add("event_day", "date").add("event_time", "timestamp_ntz").add("payer_id", "string").add("amount", MONEY)
    .add("amount_text", "string").add("reason", "string").add("part", "string")
)
LEDGER_COLUMNS = ["source", "transaction_id", "product", "event_day", "event_time", "payer_id", "amount"]
SET_ASIDE_COLUMNS = [*LEDGER_COLUMNS[:-1], "amount_text", "reason"]


def transactions(tables: Sources) -> DataFrame:
    """Every transaction of the three payment sources once, with its amount as text and as money.

    The wheel app's purchases come from its server, as its client-side ones are unreliable.
    """

    def rows(source: str, frame: DataFrame, key: str, product: Column, payer: str, amount: str) -> DataFrame:
        return frame.dropDuplicates([key]).select(
            F.lit(source).alias("source"), F.col(key).cast("string").alias("transaction_id"), product.alias("product"),
            "event_day", "event_time", F.col(payer).cast("string").alias("payer_id"),
            F.col(amount).try_cast(MONEY).alias("amount"), F.col(amount).cast("string").alias("amount_text"),
        )

    mobile = tables["mobile_payments"].where(~F.col("app").eqNullSafe(WHEEL_APP))
    server = tables["server_events"].where(F.col("event_type_id") == PURCHASE)
    return reduce(
        DataFrame.unionByName,
        [
            rows("direct", tables["direct_payments"], "transaction_id", F.col("site"), "user_id", "amount_paid"),
            rows("mobile", mobile, "transaction_id", F.col("app"), "synthetic_id", "amount_paid_usd"),
            rows("server", server, "event_id", F.lit(WHEEL_APP), "attr24", "attr9"),
        ],
    )


class Ledger:
    """The stored ledger and its quarantine table, always of the same version."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, TRANSACTION_SCHEMA)

    def publish(self, found: DataFrame) -> None:
        """Write all transactions as the next version, each to the ledger or set aside with its reason."""
        reason = F.when(F.col("amount_text").isNull(), "no amount").when(F.col("amount").isNull(), "not a number")
        parts = found.withColumn("reason", reason).withColumn("part", F.when(reason.isNull(), "ledger").otherwise("set-aside"))
        number = max([n for n, _, _ in self.table.versions()], default=0) + 1
        parts.write.partitionBy("part").parquet(self.table.attempt_path(number))

    def payments(self) -> DataFrame:
        return self.table.read().where("part = 'ledger'").select(*LEDGER_COLUMNS)

    def set_aside(self) -> DataFrame:
        return self.table.read().where("part = 'set-aside'").select(*SET_ASIDE_COLUMNS)


def payment_ledger(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """All usable payments, written with the unusable ones under ``root``."""
    ledger = Ledger(spark, root or work_dir(spark, "payment_ledger"))
    ledger.publish(transactions(Sources(spark, source_dir)))
    return ledger.payments()


def wheel_purchase_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client and server purchases of the wheel app per day, and how many can be paired.

    Purchases pair up when day, device and amount are equal. Of equal ones, as many pairs can be made
    as the side with fewer has, so counts a group are enough and no purchases are joined.
    """
    tables = Sources(spark, source_dir)
    client = tables["mobile_payments"].where(F.col("app") == WHEEL_APP).dropDuplicates(["transaction_id"])
    server = tables["server_events"].where(F.col("event_type_id") == PURCHASE).dropDuplicates(["event_id"])
    both = client.select("event_day", F.col("synthetic_id").alias("device"), F.col("amount_paid_usd").alias("amount"), F.lit(1).alias("client"))
    both = both.unionByName(
        server.select("event_day", F.col("attr24").alias("device"), F.col("attr9").try_cast(MONEY).alias("amount"), F.lit(0).alias("client"))
    )
    alike = both.groupBy("event_day", "device", "amount").agg(
        F.sum("client").alias("clients"), F.sum(1 - F.col("client")).alias("servers")
    )
    pairs = F.when(F.col("device").isNotNull() & F.col("amount").isNotNull(), F.least("clients", "servers"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return alike.groupBy("event_day").agg(
        F.sum("clients").alias("client_purchases"),
        F.sum("servers").alias("server_purchases"),
        total(pairs).alias("matched"),
        total(F.col("amount") * F.col("clients")).cast("decimal(28,2)").alias("client_amount"),
        total(F.col("amount") * F.col("servers")).cast("decimal(28,2)").alias("server_amount"),
    )


PAYMENT_LEDGER_SQL = """
SELECT * FROM (
  SELECT DISTINCT 'direct' AS source, transaction_id, site AS product, event_day, event_time,
         CAST(user_id AS VARCHAR) AS payer_id, amount_paid AS amount FROM direct_payments
  UNION ALL
  SELECT DISTINCT 'mobile', transaction_id, app, event_day, event_time, synthetic_id, amount_paid_usd
    FROM mobile_payments WHERE app IS DISTINCT FROM 'SpinWheel App'
  UNION ALL
  SELECT DISTINCT 'server', CAST(event_id AS VARCHAR), 'SpinWheel App', event_day, event_time, attr24,
         TRY_CAST(attr9 AS DECIMAL(18,2)) FROM server_events WHERE event_type_id = 10)
WHERE amount IS NOT NULL
"""

WHEEL_PURCHASE_MATCH_SQL = """
WITH c AS (SELECT event_day, device, amount, count(*) AS n FROM (
             SELECT DISTINCT transaction_id, event_day, synthetic_id AS device, amount_paid_usd AS amount
             FROM mobile_payments WHERE app = 'SpinWheel App') GROUP BY ALL),
s AS (SELECT event_day, attr24 AS device, TRY_CAST(attr9 AS DECIMAL(18,2)) AS amount, count(*) AS n
      FROM server_events WHERE event_type_id = 10 GROUP BY ALL),
m AS (SELECT event_day, sum(least(c.n, s.n)) AS n FROM c JOIN s USING (event_day, device, amount) GROUP BY 1),
cd AS (SELECT event_day, sum(n) AS n, sum(amount * n) AS total FROM c GROUP BY 1),
sd AS (SELECT event_day, sum(n) AS n, sum(amount * n) AS total FROM s GROUP BY 1)
SELECT event_day, coalesce(cd.n, 0) AS client_purchases, coalesce(sd.n, 0) AS server_purchases, coalesce(m.n, 0) AS matched,
       coalesce(cd.total, 0) AS client_amount, coalesce(sd.total, 0) AS server_amount
FROM cd FULL JOIN sd USING (event_day) LEFT JOIN m USING (event_day)
"""
