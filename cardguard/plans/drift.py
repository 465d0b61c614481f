"""How much every column changes between the train and the test period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardguard.functions.columns import col
from cardguard.operators.evaluate import running_totals
from cardguard.operators.profile import value_tallies
from cardguard.plans.common import split_sql, split_transactions
from cardguard.session import save_table
from cardguard.sources.tables import (IDENTITY_COLUMNS, KEY, LABEL, TIME, TXN_COLUMNS, identity, identity_schema,
                                      transaction_schema)

# Numbers beyond this are compared as if they were this large, so that the range of a column stays finite.
LARGEST = 8e307


def value_counts_by_split(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, s, d, train, test)``: how often each non-null value of each column occurs in either split.

    Numbers are in ``d``, all else as text in ``s``; NaN counts as null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    typed = df.select("split", *[col(c).cast("double").alias(c) if isinstance(types[c], T.NumericType) else col(c) for c in columns])
    tallies = value_tallies(typed, columns, "split").filter("s is not null or (d is not null and not isnan(d))")
    # greatest and least skip nulls, so text keeps no number.
    bounded = F.when(F.col("d").isNotNull(), F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), "d")))
    train = F.col("split") == "train"
    return tallies.withColumn("d", bounded).groupBy("column", "s", "d").agg(
        F.sum(F.when(train, F.col("n")).otherwise(0)).alias("train"), F.sum(F.when(train, 0).otherwise(F.col("n"))).alias("test"))


def distribution_shift(counts: DataFrame) -> DataFrame:
    """``(column, train, test, shift)``: non-null values per split and how far apart their distributions are, 0 to 1.

    Numbers: the largest difference between the splits' shares of values up to any value.
    Text: half the summed differences between the shares of each value.
    """
    totals = counts.groupBy("column").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))
    share = lambda a, b: F.try_divide(F.col(a), F.col("n_train")) - F.try_divide(F.col(b), F.col("n_test"))
    numbers = running_totals(counts.filter("s is null").drop("s"), ["column"], "d", ["train", "test"]).join(totals, "column")
    texts = counts.filter("s is not null").join(totals, "column")
    largest = numbers.groupBy("column").agg(F.max(F.abs(share("cum_train", "cum_test"))).alias("shift"))
    summed = texts.groupBy("column").agg((F.sum(F.abs(share("train", "test"))) / 2).alias("shift"))
    return totals.join(largest.unionByName(summed), "column")


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rates of both splits and the shift of every transaction and identity column.

    Identity values are counted beside the transactions' split alone; the wide join is never built.
    """
    columns = [c for c in TXN_COLUMNS if c not in (KEY, LABEL, TIME)]
    txn, boundary = split_transactions(spark, data_dir, columns)
    known = [c for c in IDENTITY_COLUMNS if c != KEY]
    periods = split_transactions(spark, data_dir, [])[0].select(KEY, "split")
    counts = save_table(value_counts_by_split(txn, columns).unionByName(
        value_counts_by_split(identity(spark, data_dir).join(periods, KEY), known)), "column-values")
    names = spark.createDataFrame([(c,) for c in [*columns, *known]], "column string")

    def null_rate(present: str, rows: int) -> Column:
        return (1 - F.coalesce(present, F.lit(0)) / rows) if rows else F.lit(None).cast("double")

    return names.join(distribution_shift(counts), "column", "left").select(
        "column", null_rate("n_train", boundary.train_rows).alias("null_rate_train"),
        null_rate("n_test", boundary.rows - boundary.train_rows).alias("null_rate_test"), "shift")


def _drift_sql() -> str:
    kinds = {f.name: f.dataType for f in [*transaction_schema().fields, *identity_schema().fields]}
    names = [c for c in kinds if c not in (KEY, LABEL, TIME)]
    number = lambda c: isinstance(kinds[c], T.NumericType)
    values = lambda chosen, cast: (f"UNPIVOT (SELECT split, {', '.join(f'CAST({c} AS {cast}) AS {c}' for c in chosen)} FROM t) "
                                   f"ON {', '.join(chosen)} INTO NAME col VALUE v")
    return f"""
WITH t AS (SELECT * FROM ({split_sql([c for c in TXN_COLUMNS if c != KEY])}) LEFT JOIN card_identity USING (TransactionID)),
n AS (SELECT count(*) FILTER (split = 'train') AS tr, count(*) FILTER (split = 'test') AS te FROM t),
d AS (SELECT col, v, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
      FROM ({values([c for c in names if number(c)], 'DOUBLE')}) WHERE NOT isnan(v) GROUP BY ALL),
s AS (SELECT col, v, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
      FROM ({values([c for c in names if not number(c)], 'VARCHAR')}) GROUP BY ALL),
r AS (SELECT col, sum(a) OVER w AS ca, sum(b) OVER w AS cb, sum(a) OVER (PARTITION BY col) AS na, sum(b) OVER (PARTITION BY col) AS nb
      FROM d WINDOW w AS (PARTITION BY col ORDER BY v)),
q AS (SELECT *, sum(a) OVER (PARTITION BY col) AS na, sum(b) OVER (PARTITION BY col) AS nb FROM s),
x AS (SELECT col, any_value(na) AS na, any_value(nb) AS nb,
             CASE WHEN any_value(na) > 0 AND any_value(nb) > 0 THEN max(abs(ca / na - cb / nb)) END AS shift FROM r GROUP BY col
      UNION ALL
      SELECT col, any_value(na), any_value(nb),
             CASE WHEN any_value(na) > 0 AND any_value(nb) > 0 THEN sum(abs(a / na - b / nb)) / 2 END FROM q GROUP BY col)
SELECT c.col AS "column", CASE WHEN n.tr > 0 THEN 1 - coalesce(x.na, 0) / n.tr END AS null_rate_train,
       CASE WHEN n.te > 0 THEN 1 - coalesce(x.nb, 0) / n.te END AS null_rate_test, x.shift
FROM (SELECT unnest({names}) AS col) c CROSS JOIN n LEFT JOIN x USING (col)
"""


COLUMN_DRIFT_SQL = _drift_sql()
