"""Exploration jobs: label balance, split ranges and per-category fraud rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.functions.time import offset_to_timestamp
from cardguard.operators.clean import cap_column
from cardguard.operators.profile import null_count_sum, round_half_away
from cardguard.operators.sample import sample_by_key
from cardguard.operators.split import train_part
from cardguard.plans.common import dedup_sql, split_sql, split_transactions
from cardguard.session import work_path
from cardguard.sources.tables import (CARD_COLS, KEY, LABEL, M_COLS, TIME, TXN_COLUMNS, identity,
                                      raw_transactions, transactions)


def product_fraud_rate_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product over the train period: rows, rows with identity data, positives, rate."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, "ProductCD"])
    train = train_part(txn, boundary)
    ident = identity(spark, data_dir).select(KEY, F.lit(1).alias("_with_identity"))
    joined = train.join(ident, KEY, "left")
    return (joined.groupBy("ProductCD")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("_with_identity").alias("with_identity"),
                 F.sum(LABEL).alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("rows")))


PRODUCT_FRAUD_RATE_TRAIN_SQL = f"""
WITH t AS ({split_sql(['isFraud', 'ProductCD'])})
SELECT ProductCD, count(*) AS rows, count(i.TransactionID) AS with_identity,
       CAST(sum(isFraud) AS BIGINT) AS positives, sum(isFraud) / count(*) AS rate
FROM t LEFT JOIN card_identity i USING (TransactionID)
WHERE split = 'train'
GROUP BY ProductCD
"""


# ------------------------------------------------------------------ split and balance

def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's split: the earliest three quarters by count are train."""
    txn, _ = split_transactions(spark, data_dir, [])
    return txn.select(KEY, "split")


TIME_SPLIT_SQL = f"SELECT TransactionID, split FROM ({split_sql([])})"


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and non-fraud counts and shares overall and per split."""
    txn, _ = split_transactions(spark, data_dir, [LABEL])
    per_split = txn.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    overall = per_split.groupBy(LABEL).agg(F.sum("rows").alias("rows")).select(
        F.lit("all").alias("split"), LABEL, "rows")
    both = per_split.unionByName(overall)
    # the counts table has at most three splits times two labels
    w = Window.partitionBy("split")
    return both.select("split", LABEL, F.col("rows").cast("long"),
                       (F.col("rows") / F.sum("rows").over(w)).alias("share"))


LABEL_BALANCE_SQL = f"""
WITH t AS ({split_sql(['isFraud'])}),
g AS (SELECT split, isFraud, count(*) AS rows FROM t GROUP BY ALL
      UNION ALL SELECT 'all', isFraud, count(*) FROM t GROUP BY isFraud)
SELECT split, isFraud, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM g
"""


def split_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, time span and key range of each split."""
    txn, _ = split_transactions(spark, data_dir, [])
    return (txn.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(TIME).alias("t0"), F.max(TIME).alias("t1"),
                 F.min(KEY).alias("min_id"), F.max(KEY).alias("max_id"))
            .select("split", "rows", offset_to_timestamp("t0").alias("first_dt"),
                    offset_to_timestamp("t1").alias("last_dt"), "min_id", "max_id"))


SPLIT_TIME_RANGES_SQL = f"""
SELECT split, count(*) AS rows,
       TIMESTAMP '2017-11-30 00:00:00' + to_seconds(min(TransactionDT)) AS first_dt,
       TIMESTAMP '2017-11-30 00:00:00' + to_seconds(max(TransactionDT)) AS last_dt,
       min(TransactionID) AS min_id, max(TransactionID) AS max_id
FROM ({split_sql([])}) GROUP BY split
"""


def earliest_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` transactions in (time, key) order (a per-task top-n, then a merge)."""
    txn = transactions(spark, data_dir, [TIME, "TransactionAmt", "ProductCD", LABEL])
    return (txn.orderBy(TIME, KEY).limit(n)
            .select(KEY, TIME, offset_to_timestamp(TIME).alias("DT"), "TransactionAmt", "ProductCD", LABEL))


EARLIEST_TRANSACTIONS_SQL = f"""
SELECT TransactionID, TransactionDT, TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT) AS DT,
       TransactionAmt, ProductCD, isFraud
FROM ({dedup_sql(['TransactionDT', 'TransactionAmt', 'ProductCD', 'isFraud'])})
ORDER BY TransactionDT, TransactionID LIMIT 5
"""


# ------------------------------------------------------------------ categories and the label

def _unpivot_text(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                        *[F.col(k) for k in keep]) for c in cols]
    return df.select(F.inline(F.array(*entries)))


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card network and card type against the label; null shown as 'Missing'."""
    cols = ["card4", "card6"]
    txn = transactions(spark, data_dir, [LABEL, *cols])
    long = _unpivot_text(txn, cols, [LABEL])
    return (long.groupBy("column", F.coalesce("value", F.lit("Missing")).alias("value"))
            .agg(F.count_if(F.col(LABEL) == 0).alias("not_fraud"),
                 F.count_if(F.col(LABEL) == 1).alias("fraud"))
            .withColumn("fraud_pct", round_half_away(F.col("fraud") * 100, F.col("not_fraud") + F.col("fraud"), 2)))


LABEL_CROSSTAB_SQL = f"""
WITH t AS ({dedup_sql(['isFraud', 'card4', 'card6'])}),
l AS (SELECT 'card4' AS "column", coalesce(card4, 'Missing') AS value, isFraud FROM t
      UNION ALL SELECT 'card6', coalesce(card6, 'Missing'), isFraud FROM t),
g AS (SELECT "column", value, count(*) FILTER (WHERE isFraud = 0) AS not_fraud,
             count(*) FILTER (WHERE isFraud = 1) AS fraud FROM l GROUP BY ALL)
SELECT *, CAST(floor((20000 * fraud + not_fraud + fraud) / (2 * (not_fraud + fraud))) AS DOUBLE) / 100 AS fraud_pct
FROM g
"""


def _amount_cap(train: DataFrame, col: str, below: float):
    """Largest train value strictly under ``below`` (null when there is none)."""
    return train.agg(F.max(F.when(F.col(col) < F.lit(below), F.col(col)))).first()[0]


def amount_mean_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capped train amount of fraud, non-fraud and all transactions."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, "TransactionAmt"])
    train = train_part(txn, boundary)
    capped = train.withColumn("amt", cap_column("TransactionAmt", _amount_cap(train, "TransactionAmt", 30000.0)))
    return (capped.rollup(LABEL).agg(F.count(F.lit(1)).alias("rows"), F.avg("amt").alias("mean_amount"))
            .select(F.coalesce(F.col(LABEL).cast("string"), F.lit("all")).alias("label"), "rows", "mean_amount"))


AMOUNT_MEAN_BY_LABEL_SQL = f"""
WITH t AS (SELECT * FROM ({split_sql(['isFraud', 'TransactionAmt'])}) WHERE split = 'train'),
c AS (SELECT max(TransactionAmt) FILTER (WHERE TransactionAmt < 30000) AS cap FROM t),
a AS (SELECT isFraud, CASE WHEN TransactionAmt > cap THEN cap ELSE TransactionAmt END AS amt FROM t, c)
SELECT CAST(isFraud AS VARCHAR) AS label, count(*) AS rows, avg(amt) AS mean_amount FROM a GROUP BY isFraud
UNION ALL SELECT 'all', count(*), avg(amt) FROM a
"""


def _top_per_column(counts: DataFrame, order: list, k: int, extra: list[str]) -> DataFrame:
    # row_number <= k lets Spark keep only the top k per column in each task before the exchange
    w = Window.partitionBy("column").orderBy(*order)
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("column", F.col("rank").cast("int"), "value", *extra))


def top_frequent_values(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """The k most frequent non-null values of card and address columns."""
    cols = ["card1", "card2", "card5", "addr1"]
    long = _unpivot_text(transactions(spark, data_dir, cols), cols, []).filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return _top_per_column(counts, [F.desc("rows"), F.asc("value")], k, ["rows"])


TOP_FREQUENT_VALUES_SQL = f"""
WITH t AS ({dedup_sql(['card1', 'card2', 'card5', 'addr1'])}),
l AS (SELECT 'card1' AS "column", card1 AS value FROM t UNION ALL SELECT 'card2', card2 FROM t
      UNION ALL SELECT 'card5', card5 FROM t UNION ALL SELECT 'addr1', addr1 FROM t),
g AS (SELECT "column", value, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) AS rank FROM g)
SELECT "column", CAST(rank AS INTEGER) AS rank, value, rows FROM r WHERE rank <= 9
"""


RISK_COLUMNS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"]


def top_risk_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per column, the k train values with the highest fraud rate (no minimum support)."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, *RISK_COLUMNS])
    long = _unpivot_text(train_part(txn, boundary), RISK_COLUMNS, [LABEL]).filter(F.col("value").isNotNull())
    rates = long.groupBy("column", "value").agg(F.avg(LABEL).alias("rate"), F.count(F.lit(1)).alias("rows"))
    return _top_per_column(rates, [F.desc("rate"), F.asc("value")], k, ["rate", "rows"])


TOP_RISK_CATEGORIES_SQL = f"""
WITH t AS (SELECT * FROM ({split_sql(['isFraud', *RISK_COLUMNS])}) WHERE split = 'train'),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS \"column\", {c} AS value, isFraud FROM t" for c in RISK_COLUMNS)}),
g AS (SELECT "column", value, avg(isFraud) AS rate, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY rate DESC, value) AS rank FROM g)
SELECT "column", CAST(rank AS INTEGER) AS rank, value, rate, rows FROM r WHERE rank <= 5
"""


UNSEEN_COLUMNS = ["card2", "card3", "card5", "addr1", "addr2", "P_emaildomain", "R_emaildomain"]


def unseen_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null values found in the test split but never in train."""
    txn, _ = split_transactions(spark, data_dir, UNSEEN_COLUMNS)
    long = _unpivot_text(txn, UNSEEN_COLUMNS, ["split"]).filter(F.col("value").isNotNull())
    sides = long.groupBy("column", "value").agg(F.bool_or(F.col("split") == "train").alias("in_train"))
    return sides.filter(~F.col("in_train")).select("column", "value")


UNSEEN_TEST_CATEGORIES_SQL = f"""
WITH t AS ({split_sql(UNSEEN_COLUMNS)}),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS \"column\", {c} AS value, split FROM t" for c in UNSEEN_COLUMNS)})
SELECT "column", value FROM l WHERE value IS NOT NULL GROUP BY ALL HAVING NOT bool_or(split = 'train')
"""

CATEGORY_COLUMNS = ["ProductCD", "card1", "card2", "card3", "card4", "card5", "card6", "addr1", "addr2",
                    "P_emaildomain", "R_emaildomain", *M_COLS]


def category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns whose value sets (null included) differ between train and test."""
    txn, _ = split_transactions(spark, data_dir, CATEGORY_COLUMNS)
    long = _unpivot_text(txn, CATEGORY_COLUMNS, ["split"])
    sides = (long.groupBy("column", "value")
             .agg(F.bool_or(F.col("split") == "train").alias("tr"), F.bool_or(F.col("split") == "test").alias("te")))
    nn = F.col("value").isNotNull()
    per_col = sides.groupBy("column").agg(
        F.array_sort(F.collect_list(F.when(nn & F.col("tr") & ~F.col("te"), F.col("value")))).alias("only_train"),
        F.array_sort(F.collect_list(F.when(nn & F.col("te") & ~F.col("tr"), F.col("value")))).alias("only_test"),
        F.max(F.when(~nn & F.col("tr") & ~F.col("te"), F.lit("train"))
              .when(~nn & F.col("te") & ~F.col("tr"), F.lit("test"))).alias("null_side"))
    return per_col.filter((F.size("only_train") > 0) | (F.size("only_test") > 0) | F.col("null_side").isNotNull())


CATEGORY_MISMATCH_SQL = f"""
WITH t AS ({split_sql(CATEGORY_COLUMNS)}),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS \"column\", {c} AS value, split FROM t" for c in CATEGORY_COLUMNS)}),
s AS (SELECT "column", value, bool_or(split = 'train') AS tr, bool_or(split = 'test') AS te FROM l GROUP BY ALL),
c AS (SELECT "column",
        coalesce(list(value ORDER BY value) FILTER (WHERE value IS NOT NULL AND tr AND NOT te), []) AS only_train,
        coalesce(list(value ORDER BY value) FILTER (WHERE value IS NOT NULL AND te AND NOT tr), []) AS only_test,
        max(CASE WHEN value IS NULL AND tr AND NOT te THEN 'train' WHEN value IS NULL AND te AND NOT tr THEN 'test' END)
          AS null_side
      FROM s GROUP BY "column")
SELECT * FROM c WHERE len(only_train) > 0 OR len(only_test) > 0 OR null_side IS NOT NULL
"""


# ------------------------------------------------------------------ sampling and sketches

def sample_transactions(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42,
                        out_path: str | None = None) -> DataFrame:
    """Write a repeatable 20% sample of transactions with all their columns; return its rows' summary."""
    target = out_path or work_path(spark, "sample", unique=True)
    sample_by_key(raw_transactions(spark, data_dir), KEY, fraction, seed).write.parquet(target)
    sample = spark.read.parquet(target)
    return sample.select(KEY, LABEL, TIME, "TransactionAmt", "ProductCD", "card1",
                         null_count_sum(TXN_COLUMNS).alias("null_columns"))


APPROX_COLUMNS = ["ProductCD", *CARD_COLS, "addr1", "addr2", "P_emaildomain", "R_emaildomain", *M_COLS,
                  "TransactionAmt"]


def approx_distinct_counts(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimates of distinct non-null values per column, all columns in one pass.

    Each column gets a DataSketches HLL sketch with 2^lg_k buckets (relative
    error about 0.8% at 14; small counts are kept exactly). Sketches are
    mergeable binary buffers, so the aggregation stays compact however many
    columns are sketched. Re-delivered copies repeat values already counted,
    so the sketches read the table as delivered: one scan, no shuffle of rows.
    Numbers are sketched through their exact text form.
    """
    txn = raw_transactions(spark, data_dir).select(*APPROX_COLUMNS)
    types = dict(txn.dtypes)

    def sketched(c: str) -> F.Column:
        x = F.col(c) if types[c] in ("string", "bigint", "int") else F.col(c).cast("string")
        empty = F.coalesce(F.max((x == F.lit("")).cast("int")), F.lit(0)) if types[c] == "string" else F.lit(0)
        return F.hll_sketch_estimate(F.hll_sketch_agg(x, lg_k)) + empty  # sketches pass over empty text

    one = txn.agg(*[sketched(c).alias(f"a{i}") for i, c in enumerate(APPROX_COLUMNS)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"a{i}").cast("long").alias("approx_distinct"))
        for i, c in enumerate(APPROX_COLUMNS)])))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles 1 to 99 of the amount from a mergeable quantile sketch (rank error 1/accuracy)."""
    txn = transactions(spark, data_dir, ["TransactionAmt"])
    ps = [p / 100 for p in range(1, 100)]
    q = txn.agg(F.percentile_approx("TransactionAmt", ps, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        (F.col("i") + 1).cast("int").alias("p"), "value")
