"""Profiling jobs over the transaction table and its join with identity data.

The joined table has 434 columns; its null and non-null counts are computed
without materialising the wide join: the 394 transaction columns are counted
on the transactions, and each identity column's joined non-null count equals
its non-null count over identity rows whose key has a transaction (a narrow
semi-join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import col
from cardguard.operators.profile import null_counts, round_half_away, value_summary
from cardguard.operators.split import fit_time_split, train_part
from cardguard.operators.quantiles import exact_quantiles, long_values
from cardguard.plans.common import dedup_sql, split_sql
from cardguard.sources.tables import (C_COLS, D_COLS, KEY, TXN_COLUMNS, identity,
                                      read_table, transaction_schema, transactions)


def _joined_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joined column: position, column, type, non_null, rows (434 rows)."""
    txn = transactions(spark, data_dir)
    ident = identity(spark, data_dir)
    ident_cols = [c for c in ident.columns if c != KEY]
    txn_part = null_counts(txn).select(
        "position", "column", "type", (F.col("rows") - F.col("nulls")).alias("non_null"),
        F.col("rows").alias("txn_rows"))
    matched = ident.join(txn.select(KEY), KEY, "left_semi")
    id_part = null_counts(matched, ident_cols).select(
        (F.col("position") - 1 + len(TXN_COLUMNS)).alias("position"), "column", "type",
        (F.col("rows") - F.col("nulls")).alias("non_null"), F.lit(None).cast("long").alias("txn_rows"))
    # one row per column, so this window holds only 434 rows
    everything = Window.partitionBy()
    return (txn_part.unionByName(id_part)
            .withColumn("rows", F.max("txn_rows").over(everything))
            .drop("txn_rows"))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each column of transactions joined with identity."""
    return _joined_counts(spark, data_dir).select(
        F.col("position").cast("int"), "column", "type", "non_null", "rows")


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of transactions joined with identity that hold nulls, most null first."""
    counts = _joined_counts(spark, data_dir).withColumn("nulls", F.col("rows") - F.col("non_null"))
    return (counts.filter(F.col("nulls") > 0)
            .orderBy(F.desc("nulls"), "position")
            .select("column", "nulls", round_half_away(F.col("nulls") * 100, F.col("rows"), 2).alias("null_pct")))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction column: position, type, distinct non-null values, nulls and null %."""
    txn = transactions(spark, data_dir)
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(txn.schema.fields, start=1)],
        "position int, column string, type string")
    summary = value_summary(txn, txn.columns)
    return (F.broadcast(meta).join(summary, "column", "left")
            .select("column", "position", "type",
                    F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                    F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
                    round_half_away(F.col("nulls") * 100, F.col("rows"), 2).alias("null_pct")))


def missingness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding nulls, complete columns in table order, and the share of null cells."""
    counts = null_counts(transactions(spark, data_dir))
    ncols = len(TXN_COLUMNS)
    return counts.agg(
        F.count_if(F.col("nulls") > 0).alias("columns_with_nulls"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("nulls") == 0,
                                                       F.struct("position", "column")))),
                    lambda s: s["column"]).alias("complete_columns"),
        round_half_away(F.sum("nulls") * 100, F.max("rows") * ncols, 0).cast("long").alias("null_cell_pct"),
    )


def null_rate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train columns at least 10% null, grouped by equal null count."""
    txn = transactions(spark, data_dir)
    train = train_part(txn, fit_time_split(txn))
    counts = null_counts(train).filter(F.col("nulls") * 10 >= F.col("rows"))
    return (counts.groupBy("nulls")
            .agg(F.max("rows").alias("rows"),
                 F.transform(F.array_sort(F.collect_list(F.struct("position", "column"))),
                             lambda s: s["column"]).alias("columns"))
            .select("nulls", round_half_away(F.col("nulls") * 100, F.col("rows"), 2).alias("null_pct"),
                    "columns"))


DESCRIBE_COLUMNS = ["TransactionAmt", "dist1", "dist2", *C_COLS, *D_COLS]


def describe_frame(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max per column, all exact."""
    values = long_values(df, cols)
    quartiles = exact_quantiles(values, [0.25, 0.5, 0.75])
    known = df.sparkSession.createDataFrame([(c, *quartiles.get(c, [None] * 3)) for c in cols],
                                            "column string, q25 double, q50 double, q75 double")
    moments = values.groupBy(F.col("name").alias("column")).agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
    return known.join(moments, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the amount, distance, count and time-gap columns of the transactions."""
    return describe_frame(transactions(spark, data_dir, DESCRIBE_COLUMNS), DESCRIBE_COLUMNS)


KEY_CHECKS = [
    ("card_txn", ["TransactionID"]),
    ("card_identity", ["TransactionID"]),
    ("model_scores", ["TransactionID", "model"]),
    ("score_requests", ["request_id"]),
    ("request_fields", ["name"]),
    ("email_domain_map", ["domain"]),
]


def key_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and distinct whole rows per table; fails when a key repeats with different rows.

    Each table is grouped once by all its columns (copies collapse map-side);
    rows, distinct rows and distinct keys all come from that grouping.
    """
    parts = []
    for name, key in KEY_CHECKS:
        df = read_table(spark, data_dir, name)
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        stats = grouped.agg(
            F.sum("__copies").alias("rows"),
            F.count_distinct(F.struct(*key)).alias("distinct_keys"),
            F.count(F.lit(1)).alias("distinct_rows"))
        checked = F.when(F.col("distinct_keys") != F.col("distinct_rows"),
                         F.raise_error(F.lit(f"{name}: a key repeats with different rows")).cast("long")
                         ).otherwise(F.col("distinct_rows"))
        parts.append(stats.select(F.lit(name).alias("table_name"), F.col("rows").cast("long"),
                                  "distinct_keys", checked.alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- SQL statements

def _type_name(dt) -> str:
    return dt.simpleString()


COLUMN_PROFILE_SQL = "WITH t AS (SELECT DISTINCT * FROM card_txn), r AS (SELECT count(*) AS n FROM t)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS column, CAST({i} AS INTEGER) AS position, '{_type_name(f.dataType)}' AS type, "
        f"count(DISTINCT \"{f.name}\") AS \"distinct\", CAST(count(*) - count(\"{f.name}\") AS BIGINT) AS nulls, "
        f"CAST(floor((20000 * (count(*) - count(\"{f.name}\")) + count(*)) / (2 * count(*))) AS DOUBLE) / 100 AS null_pct "
        "FROM t"
        for i, f in enumerate(transaction_schema().fields, start=1))

MISSINGNESS_SUMMARY_SQL = (
    "WITH t AS (SELECT DISTINCT * FROM card_txn), c AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS position, '{name}' AS column, count(*) - count(\"{name}\") AS nulls, count(*) AS rows FROM t"
        for i, name in enumerate(TXN_COLUMNS, start=1))
    + f")\nSELECT CAST(count(*) FILTER (WHERE nulls > 0) AS BIGINT) AS columns_with_nulls, "
      "coalesce(list(\"column\" ORDER BY position) FILTER (WHERE nulls = 0), []) AS complete_columns, "
      f"CAST(floor((200 * sum(nulls) + max(rows) * {len(TXN_COLUMNS)}) / (2 * max(rows) * {len(TXN_COLUMNS)})) AS BIGINT) "
      "AS null_cell_pct FROM c"
)

NULL_RATE_GROUPS_SQL = (
    f"WITH s AS ({split_sql(TXN_COLUMNS)}), t AS (SELECT * FROM s WHERE split = 'train'), c AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS position, '{name}' AS column, count(*) - count(\"{name}\") AS nulls, count(*) AS rows FROM t"
        for i, name in enumerate(TXN_COLUMNS, start=1))
    + ")\nSELECT CAST(nulls AS BIGINT) AS nulls, "
      "CAST(floor((20000 * nulls + max(rows)) / (2 * max(rows))) AS DOUBLE) / 100 AS null_pct, "
      "list(\"column\" ORDER BY position) AS columns FROM c WHERE nulls * 10 >= rows GROUP BY nulls"
)

DESCRIBE_NUMERIC_SQL = (
    f"WITH t AS ({dedup_sql(DESCRIBE_COLUMNS)})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column, count(\"{c}\") AS count, avg(\"{c}\") AS mean, stddev_samp(\"{c}\") AS std, "
        f"min(\"{c}\") AS min, quantile_cont(\"{c}\", 0.25) AS q25, quantile_cont(\"{c}\", 0.5) AS q50, "
        f"quantile_cont(\"{c}\", 0.75) AS q75, max(\"{c}\") AS max FROM t"
        for c in DESCRIBE_COLUMNS)
)

KEY_DUPLICATE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(DISTINCT ({', '.join(key)},)) FROM {name}) AS distinct_keys, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows"
    for name, key in KEY_CHECKS)

_JOINED_SQL = (
    "WITH t AS (SELECT DISTINCT * FROM card_txn), "
    "j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM t LEFT JOIN card_identity i USING (TransactionID)), "
    "c AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM j) ON COLUMNS(*) INTO NAME col VALUE non_null), "
    "d AS (SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE card_txn) "
    "UNION ALL SELECT p + 393, column_name, column_type FROM "
    "(SELECT row_number() OVER () AS p, column_name, column_type FROM (DESCRIBE card_identity)) WHERE p > 1), "
    "r AS (SELECT count(*) AS rows FROM t), "
    "k AS (SELECT CAST(d.position AS INTEGER) AS position, d.column_name AS column, "
    "CASE d.column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(d.column_type) END AS type, "
    "CAST(c.non_null AS BIGINT) AS non_null, r.rows FROM d JOIN c ON c.col = d.column_name, r) "
)

SCHEMA_REPORT_SQL = _JOINED_SQL + 'SELECT position, "column", type, non_null, rows FROM k'

NULL_REPORT_SQL = (_JOINED_SQL + 'SELECT "column", rows - non_null AS nulls, '
                   "CAST(floor((20000 * (rows - non_null) + rows) / (2 * rows)) AS DOUBLE) / 100 AS null_pct "
                   "FROM k WHERE rows > non_null ORDER BY rows - non_null DESC, position")
