"""What leads shoppers to buy: the steps before a purchase and the channel that gets the credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import CHUNK, carry, with_chunk
from eventide.plans.marketing import actions
from eventide.sources.tables import read_table

DAY_MS = 86_400_000


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the users who viewed, then put something in the cart, then bought.

    Each step counts from the earliest time at which the one before was taken;
    equal times count as following.
    """
    person = ["user_id", "category_id"]
    rows = read_table(spark, base_dir, "user_behavior").where("user_id is not null and category_id is not null and ts is not null")
    when = lambda step: F.when(F.col("behavior") == step, F.col("ts"))
    users = rows.where(F.col("behavior").isin("pv", "buy")).groupBy(*person).agg(
        F.min(when("pv")).alias("viewed"), F.max(when("buy")).alias("bought")).where("viewed is not null")
    carts = rows.where("behavior = 'cart'").select(*person, "ts").join(users, person).where("ts >= viewed").groupBy(*person).agg(
        F.min("ts").alias("carted"))
    return users.join(carts, person, "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("cart_users"), F.count_if(F.col("bought") >= F.col("carted")).alias("buyers"))


def purchases_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases credited to the channel of the buyer's latest marketing action before them.

    Of actions at the same time the first channel in byte order counts.
    Purchases without any action before them have ``touched`` false. Purchases
    and actions are scanned together in order of time, in chunks of a day, so a
    busy user is spread over tasks.
    """
    touches = actions(spark, base_dir).where("user_id is not null").groupBy("user_id", F.col("ts").alias("t")).agg(F.min("channel").alias("channel"))
    buys = read_table(spark, base_dir, "user_behavior").where("behavior = 'buy' and user_id is not null and ts is not null")
    buys = buys.groupBy("user_id", (F.col("ts") * 1000).alias("t")).agg(F.count(F.lit(1)).alias("buys"))
    rows = buys.unionByName(touches.select("user_id", "t", F.struct("t", "channel").alias("touch")), allowMissingColumns=True)
    rows = carry(with_chunk(rows, "t", DAY_MS), ["user_id"], F.max("touch"), "max", "_before")
    latest = F.max("touch").over(Window.partitionBy("user_id", CHUNK).orderBy("t"))  # takes in actions at the same time
    credited = rows.withColumn("touch", F.coalesce(latest, "_before")).where("buys is not null")
    return credited.groupBy(F.col("touch").isNotNull().alias("touched"), F.col("touch.channel").alias("channel")).agg(
        F.sum("buys").alias("buys"), F.count_distinct("user_id").alias("buyers"))


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT * FROM user_behavior WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, category_id, min(ts) AS t FROM e WHERE behavior = 'pv' GROUP BY 1, 2),
c AS (SELECT user_id, category_id, min(e.ts) AS t FROM v JOIN e USING (user_id, category_id)
      WHERE behavior = 'cart' AND e.ts >= v.t GROUP BY 1, 2),
b AS (SELECT DISTINCT user_id, category_id, true AS bought FROM c JOIN e USING (user_id, category_id)
      WHERE behavior = 'buy' AND e.ts >= c.t)
SELECT category_id, count(*) AS viewers, count(c.t) AS cart_users, count(b.bought) AS buyers
FROM v LEFT JOIN c USING (user_id, category_id) LEFT JOIN b USING (user_id, category_id) GROUP BY category_id
"""

PURCHASES_BY_CHANNEL_SQL = """
WITH a AS (SELECT user_id, ts, min(channel) AS channel FROM marketing_events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY 1, 2),
b AS (SELECT user_id, ts * 1000 AS ts FROM user_behavior WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT a.user_id IS NOT NULL AS touched, a.channel AS channel, count(*) AS buys, count(DISTINCT b.user_id) AS buyers
FROM b ASOF LEFT JOIN a ON b.user_id = a.user_id AND b.ts >= a.ts GROUP BY 1, 2
"""
