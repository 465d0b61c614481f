"""Features from each transaction's past: fraud rates of its codes, and cards seen on its device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.operators.history import past_totals
from cardguard.plans.common import dedup_sql
from cardguard.sources.tables import KEY, LABEL, TIME, identity, transactions

CODES = ["card2", "card3", "card5", "addr1", "addr2"]
DEVICE = ["DeviceType", "DeviceInfo", "id_30", "id_31", "id_33"]


def past_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction and code column: earlier transactions with the same code, and their fraud rate.

    Only labels of earlier seconds count, so a model that trains on the rates never sees a
    row's own label or a later one. A missing code has no past.
    """
    txn = transactions(spark, data_dir, [TIME, LABEL, *CODES])
    codes = txn.select(KEY, TIME, LABEL, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(c, F.lit("")).alias("code"),
                 F.col(c).isNotNull().cast("long").alias("rows")) for c in CODES])))
    # Rows without a code stay, so that no transaction is lost, but weigh nothing beside an empty code.
    counted = codes.select(KEY, TIME, "column", "code", "rows", (F.col("rows") * F.col(LABEL)).alias("frauds"))
    past = past_totals(counted, ["column", "code"], TIME, ["rows", "frauds"])
    known = [(c, (F.col("column") == c) & (F.col("rows") == 1)) for c in CODES]
    wide = past.groupBy(KEY).agg(*[F.sum(F.when(own, F.col(f"past_{m}")).otherwise(0)).alias(f"{c}_{m}")
                                   for c, own in known for m in ("rows", "frauds")])
    return wide.select(KEY, *[x for c in CODES for x in (
        F.col(f"{c}_rows").alias(f"{c}_past_count"),
        F.when(F.col(f"{c}_rows") > 0, F.col(f"{c}_frauds") / F.col(f"{c}_rows")).alias(f"{c}_past_rate"))])


PAST_FRAUD_RATES_SQL = f"""
WITH t AS ({dedup_sql(['TransactionDT', 'isFraud', *CODES])})
SELECT TransactionID, {', '.join(
    f"CASE WHEN {c} IS NULL THEN 0 ELSE count(*) OVER {c}_past END AS {c}_past_count, "
    f"CASE WHEN {c} IS NOT NULL THEN avg(isFraud) OVER {c}_past END AS {c}_past_rate" for c in CODES)}
FROM t WINDOW {', '.join(
    f"{c}_past AS (PARTITION BY {c} ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    for c in CODES)}
"""


def device_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction with identity data: earlier uses of its device, and how many other cards made them.

    A device is its type, name, system, browser and screen together. The distinct cards before
    a moment are the cards whose first use of the device lies before it, so first uses are
    added up like any other total and no task holds a device's set of cards.
    """
    device = F.when(F.coalesce(*DEVICE).isNotNull(), F.struct(*DEVICE)).alias("device")
    seen = identity(spark, data_dir).select(KEY, device).dropDuplicates([KEY])
    txn = transactions(spark, data_dir, [TIME, "card1"]).join(seen, KEY)
    used = txn.filter(F.col("device").isNotNull()).select(KEY, TIME, "card1", "device")
    first = used.filter(F.col("card1").isNotNull()).groupBy("device", "card1").agg(F.min(TIME).alias("first"))
    none = F.lit(None)
    events = used.select("*", F.lit(1).alias("uses"), F.lit(0).alias("cards")).unionByName(first.select(
        none.cast("long").alias(KEY), F.col("first").alias(TIME), none.cast("string").alias("card1"), "device",
        F.lit(0).alias("uses"), F.lit(1).alias("cards")))
    past = past_totals(events, ["device"], TIME, ["uses", "cards"]).filter("uses = 1")
    own = F.coalesce((F.col("first") < F.col(TIME)).cast("long"), F.lit(0))
    shared = past.join(first, ["device", "card1"], "left").select(
        KEY, F.col("past_uses").alias("earlier_transactions"), (F.col("past_cards") - own).alias("other_cards"))
    unknown = txn.filter(F.col("device").isNull()).select(
        KEY, none.cast("long").alias("earlier_transactions"), none.cast("long").alias("other_cards"))
    return shared.unionByName(unknown)


DEVICE_SHARING_SQL = f"""
WITH t AS (SELECT * FROM ({dedup_sql(['TransactionDT', 'card1'])})
           JOIN (SELECT TransactionID, {', '.join(DEVICE)} FROM card_identity) USING (TransactionID)),
known AS (SELECT * FROM t WHERE coalesce({', '.join(DEVICE)}) IS NOT NULL)
SELECT a.TransactionID, count(b.TransactionID) AS earlier_transactions,
       count(DISTINCT b.card1) FILTER (WHERE b.card1 IS DISTINCT FROM a.card1) AS other_cards
FROM known a LEFT JOIN known b ON b.TransactionDT < a.TransactionDT
  AND {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in DEVICE)}
GROUP BY a.TransactionID
UNION ALL
SELECT TransactionID, NULL, NULL FROM t WHERE coalesce({', '.join(DEVICE)}) IS NULL
"""
