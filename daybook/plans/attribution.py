"""Sign-ups and purchases by the mail campaign that brought the visitor.

A conversion belongs to its visitor's last campaign visit within a week. That visit is carried forward in two steps:
from hour to hour by one short row an hour, then within the hour by a window. So a visitor with a
large share of all events loads no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources.tables import Sources

LOOKBACK_HOURS = 168


def campaign(address: str) -> Column:
    """The ``cid`` parameter of a page path: its first one, undecoded, null if missing or empty."""
    query = F.when(F.instr(address, "?") > 0, F.expr(f"substring({address}, instr({address}, '?') + 1)"))
    first = F.get(F.filter(F.split(query, "&"), lambda part: part.startswith("cid=")), F.lit(0))
    return F.nullif(F.substring(first, 5, 1 << 30), F.lit(""))


def last_touches(events: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """``events`` with ``found``: the last row with a campaign of the same site and visitor, up to ``hours`` earlier.

    ``events`` holds ``site``, ``visitor``, ``at``, ``event_id`` and ``campaign``, which only
    touches have. A touch at the same time counts; of touches at one time, the greatest id.
    """
    touch = F.when(F.col("campaign").isNotNull(), F.struct("at", "event_id", "campaign"))
    hour = F.date_trunc("hour", "at")
    hourly = events.groupBy("site", "visitor", hour.alias("hour")).agg(F.max(touch).alias("touch"))
    by_hour = Window.partitionBy("site", "visitor").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.withColumn("touch", F.last("touch", ignorenulls=True).over(by_hour)).where("touch is not null")
    carried = before.select("site", "visitor", "hour", "touch", F.lit(True).alias("carried"))
    rows = events.select("*", hour.alias("hour"), touch.alias("touch"), F.lit(False).alias("carried"))
    # a carried touch is older than the hour, so it comes first in it
    place = [F.coalesce("touch.at", "at"), F.col("touch").isNull(), F.coalesce("touch.event_id", "event_id")]
    in_hour = Window.partitionBy("site", "visitor", "hour").orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    found = F.last("touch", ignorenulls=True).over(in_hour)
    rows = rows.unionByName(carried, allowMissingColumns=True).withColumn("found", found).where("not carried")
    fresh = F.col("found.at") >= F.col("at") - F.expr(f"interval {hours} hours")
    return rows.withColumn("found", F.when(fresh, F.col("found"))).drop("hour", "touch", "carried")


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and campaign: visits, visitors, and the sign-ups and purchases that belong to it."""
    name = F.col("event_name")
    events = (
        Sources(spark, source_dir)["site_events"]
        .where(F.col("attr4").isNotNull() & name.isin("pageview", "signup", "purchase"))
        .select(
            F.col("attr1").alias("site"), F.col("attr4").alias("visitor"), F.col("event_time").alias("at"), "event_id",
            name.alias("kind"), F.when(name == "pageview", campaign("attr2")).alias("campaign"),
        )
        .where("kind != 'pageview' or campaign is not null")
        .dropDuplicates(["event_id"])
    )
    touched = F.col("kind") == "pageview"
    per_visitor = (
        last_touches(events)
        .withColumn("campaign", F.when(touched, F.col("campaign")).otherwise(F.col("found.campaign")))
        .groupBy("site", "campaign", "visitor")
        .agg(
            F.count_if(touched).alias("touches"),
            F.count_if(F.col("kind") == "signup").alias("signups"),
            F.count_if(F.col("kind") == "purchase").alias("purchases"),
        )
    )
    return per_visitor.groupBy(F.col("site").alias("attr1"), "campaign").agg(
        F.sum("touches").alias("touches"),
        F.count_if(F.col("touches") > 0).alias("visitors"),
        F.sum("signups").alias("signups"),
        F.sum("purchases").alias("purchases"),
    )


CAMPAIGN_ATTRIBUTION_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, event_time, event_name, attr1, attr4, CASE WHEN event_name = 'pageview' AND strpos(attr2, '?') > 0 THEN
         nullif(substr(list_filter(string_split(substr(attr2, strpos(attr2, '?') + 1), '&'), lambda x: starts_with(x, 'cid='))[1], 5), '')
         END AS campaign
  FROM site_events WHERE attr4 IS NOT NULL AND event_name IN ('pageview', 'signup', 'purchase')),
t AS (SELECT * FROM e WHERE campaign IS NOT NULL),
c AS (SELECT c.event_id, any_value(c.attr1) AS attr1, any_value(c.event_name) AS kind,
             arg_max(t.campaign, (t.event_time, t.event_id)) AS campaign
      FROM e c LEFT JOIN t ON t.attr4 = c.attr4 AND t.attr1 IS NOT DISTINCT FROM c.attr1
       AND t.event_time BETWEEN c.event_time - INTERVAL 168 HOURS AND c.event_time
      WHERE c.event_name <> 'pageview' GROUP BY c.event_id),
r AS (SELECT attr1, campaign, attr4, 1 AS touch, 0 AS signup, 0 AS purchase FROM t
      UNION ALL SELECT attr1, campaign, NULL, 0, CAST(kind = 'signup' AS INT), CAST(kind = 'purchase' AS INT) FROM c)
SELECT attr1, campaign, CAST(sum(touch) AS BIGINT) AS touches, count(DISTINCT attr4) AS visitors,
       CAST(sum(signup) AS BIGINT) AS signups, CAST(sum(purchase) AS BIGINT) AS purchases
FROM r GROUP BY ALL
"""
