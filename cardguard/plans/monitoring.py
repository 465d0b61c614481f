"""Watching requests, scores and cards over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.operators import requests as rq
from cardguard.plans.common import dedup_sql
from cardguard.plans.evaluation import SCORED_SQL, _threshold_of, scored_transactions
from cardguard.plans.requests import parsed_requests
from cardguard.session import save_table
from cardguard.sources.tables import KEY, TIME, transactions

DAY = 86_400


def request_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and kind of validation message: failing requests and their share of the day's requests."""
    reqs, contract = parsed_requests(spark, data_dir)
    day = F.to_date(F.col("received_at").cast("timestamp_ntz"))
    # The check of a whole contract is a very large expression: it is evaluated once, apart from what uses it.
    checked = save_table(reqs.select(day.alias("day"), rq.validation_error(contract).alias("error")), "checked")
    checked = checked.select("day", F.substring_index("error", ": ", 1).alias("kind"))
    counts = checked.groupBy("day", "kind").agg(F.count("*").alias("requests"))
    total = counts.groupBy("day").agg(F.sum("requests").alias("received"))
    return (counts.filter(F.col("kind").isNotNull()).join(total, "day")
            .select("day", "kind", "requests", (F.col("requests") / F.col("received")).alias("share")))


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and week of the transaction: scores, mean probability and share flagged offline."""
    scored = scored_transactions(spark, data_dir).filter(F.col("model").isin("A", "B"))
    # Offset 0 is a Thursday, three days into its week.
    week = F.date_add(F.lit("2017-11-27").cast("date"), (7 * F.floor((F.col(TIME) + 3 * DAY) / (7 * DAY))).cast("int"))
    flagged = (F.col("proba") >= _threshold_of(F.col("model"))).cast("double")
    return scored.groupBy("model", week.alias("week_start")).agg(
        F.count("*").alias("scores"), F.avg("proba").alias("mean_proba"), F.avg(flagged).alias("flag_rate"))


WEEKLY_SCORE_DRIFT_SQL = f"""
WITH s AS ({SCORED_SQL}), t AS ({dedup_sql(['TransactionDT'])}),
j AS (SELECT model, proba, CAST(date_trunc('week', TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT)) AS DATE)
        AS week_start FROM s JOIN t USING (TransactionID) WHERE model IN ('A', 'B'))
SELECT model, week_start, count(*) AS scores, avg(proba) AS mean_proba,
       avg(CASE WHEN proba >= CASE model WHEN 'A' THEN CAST(0.17607044 AS DOUBLE) ELSE CAST(0.18 AS DOUBLE) END
           THEN 1.0 ELSE 0.0 END) AS flag_rate
FROM j GROUP BY ALL
"""


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: the card's count and amount in the 24 hours before, and seconds since its last use.

    A window runs over one card and day, with the day before as context, so a card with
    very many transactions is spread over its days. Uses further back come from each
    day's last time, one row per card and day.
    """
    txn = transactions(spark, data_dir, ["card1", TIME, "TransactionAmt"]).withColumn("day", F.floor(F.col(TIME) / DAY))
    context = F.explode(F.array(F.struct(F.col("day").alias("of"), F.lit(True).alias("own")),
                                F.struct((F.col("day") + 1).alias("of"), F.lit(False).alias("own"))))
    days = txn.select("*", context.alias("c")).select("*", "c.*")
    recent = Window.partitionBy("card1", "of").orderBy(TIME).rangeBetween(-DAY, -1)
    near = days.select(KEY, "card1", TIME, "day", "own", F.count("*").over(recent).alias("recent_count"),
                       F.coalesce(F.sum("TransactionAmt").over(recent), F.lit(0.0)).alias("recent_amount"),
                       F.max(TIME).over(recent).alias("last")).filter("own")
    by_day = txn.groupBy("card1", "day").agg(F.max(TIME).alias("latest"))
    earlier = by_day.select("card1", "day", F.max("latest").over(
        Window.partitionBy("card1").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    last = F.coalesce("last", "earlier")
    return near.join(earlier, ["card1", "day"]).select(KEY, "recent_count", "recent_amount",
                                                       (F.col(TIME) - last).alias("seconds_since_last"))


CARD_VELOCITY_FEATURES_SQL = f"""
WITH t AS ({dedup_sql(['card1', 'TransactionDT', 'TransactionAmt'])})
SELECT TransactionID, count(*) OVER w AS recent_count, coalesce(sum(TransactionAmt) OVER w, 0) AS recent_amount,
       TransactionDT - max(TransactionDT) OVER (PARTITION BY card1 ORDER BY TransactionDT
         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_last
FROM t WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
"""
