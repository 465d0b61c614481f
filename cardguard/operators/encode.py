"""Category encoders fitted on train: rare-value bucketing, target rates, frequencies, one-hot flags.

Fitting aggregates every encoded column in one pass over train (columns are
unpivoted into ``(column, value)`` pairs). The fitted state is a table
per column, bounded by the column's distinct train values; applying it is a
left join with that table, broadcast when its size allows, so the large side
is then not shuffled for the lookup and a value held by a third of the rows puts
no load on any single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.functions.columns import col

from cardguard.operators.lookup import lookup

RARE = "other"


def unpivot_categories(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(column, value, *keep)`` rows, one per input row and column, values as text."""
    entries = [F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("value"),
                        *[F.col(k) for k in keep]) for c in cols]
    return df.select(F.inline(F.array(*entries)))


def category_stats(train: DataFrame, cols: Sequence[str], label: str | None = None) -> DataFrame:
    """Per column and non-null train value: rows and (with a label) positives."""
    keep = [label] if label else []
    long = unpivot_categories(train, cols, keep).filter(F.col("value").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")]
    if label:
        aggs.append(F.sum(F.col(label)).alias("positives"))
    return long.groupBy("column", "value").agg(*aggs)


def bucket_table(stats: DataFrame, limits: dict[str, int], rare_to: str | None = RARE) -> DataFrame:
    """Per column and train value: its bucket and the bucket's train rows and positives.

    A value with fewer train rows than its column's limit falls in the ``rare_to``
    bucket (null when ``rare_to`` is None); other values are their own bucket.
    """
    limit = F.lit(None).cast("long")
    for c, lim in limits.items():
        limit = F.when(F.col("column") == c, F.lit(lim)).otherwise(limit)
    tagged = stats.filter(F.col("column").isin(*limits)).withColumn(
        "bucket", F.when(F.col("rows") >= limit, F.col("value")).otherwise(F.lit(rare_to)))
    has_pos = "positives" in stats.columns
    sums = [F.sum("rows").alias("bucket_rows")]
    if has_pos:
        sums.append(F.sum("positives").alias("bucket_positives"))
    totals = tagged.groupBy("column", "bucket").agg(*sums).withColumnsRenamed({"column": "__c", "bucket": "__b"})
    same = (F.col("column") == F.col("__c")) & F.col("bucket").eqNullSafe(F.col("__b"))
    return tagged.join(totals, same).drop("__c", "__b")


def apply_lookup(df: DataFrame, key_col: str, table: DataFrame, column: str, value_col: str,
                 out_col: str) -> DataFrame:
    """Map ``key_col`` through the fitted rows of ``column``; values not in them give null."""
    t = table.filter(F.col("column") == column).select(F.col("value").alias("__v"),
                                                        F.col(value_col).alias(out_col))
    keep = [c for c in df.columns if c != out_col]
    return lookup(df.select(*keep), key_col, t, "__v", [out_col])


def bucket_columns(df: DataFrame, table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by its bucket; values absent from train become null, null stays null."""
    order = df.columns
    for c in cols:
        df = apply_lookup(df.withColumnRenamed(c, "__raw"), "__raw", table, c, "bucket", c).drop("__raw")
    return df.select(*order)


def target_rate_table(table: DataFrame) -> DataFrame:
    """Per column and train value: the fraud rate of its bucket."""
    return table.withColumn("rate", F.col("bucket_positives") / F.col("bucket_rows"))


def target_encode_columns(df: DataFrame, table: DataFrame, cols: Sequence[str],
                          suffix: str = "_target_encoded") -> DataFrame:
    """Add ``col + suffix``: the train fraud rate of the value's bucket (null for null or unseen)."""
    rates = target_rate_table(table)
    for c in cols:
        df = apply_lookup(df, c, rates, c, "rate", f"{c}{suffix}")
    return df


def bucket_rate_by_bucket(table: DataFrame) -> DataFrame:
    """Per column and bucket (kept value or the rare bucket): rows and rate."""
    return (table.select("column", "bucket", "bucket_rows", "bucket_positives").distinct()
            .withColumn("rate", F.col("bucket_positives") / F.col("bucket_rows")))


def frequency_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and value (null included): rows."""
    return unpivot_categories(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def frequency_encode_columns(df: DataFrame, table: DataFrame, cols: Sequence[str], total: int,
                             suffix: str = "_freq_encoded") -> DataFrame:
    """Add ``col + suffix``: the share of all rows holding the same value, null matching null."""
    for c in cols:
        t = (table.filter(F.col("column") == c)
             .select(F.col("value").alias("__fv"), (F.col("rows") / F.lit(float(total))).alias(f"{c}{suffix}")))
        df = lookup(df, F.col(c).cast("string"), t, "__fv", [f"{c}{suffix}"], null_safe=True)
    return df


def fit_levels(train: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null train values per column, ascending by code point.

    Wide one-hot columns must be named when the plan is built, so the levels are
    collected. ``one_hot_rows`` gives the same flags as rows, without that.
    """
    distinct = unpivot_categories(train, cols).filter(F.col("value").isNotNull()).distinct()
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in distinct.collect():
        levels[r["column"]].append(r["value"])
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_rows(df: DataFrame, train: DataFrame, cols: Sequence[str], keep: Sequence[str],
                 null_level: Sequence[str] = ()) -> DataFrame:
    """``(*keep, flag, value)``: one row per input row and train level of each column, value 0 or 1.

    The levels are a table that is joined, so there may be any number of them and
    their names are data: levels that differ only in case stay apart.
    """
    levels = unpivot_categories(train, cols).filter(F.col("value").isNotNull()).distinct()
    if null_level:
        nulls = df.sparkSession.createDataFrame([(c, None) for c in null_level], "column string, value string")
        levels = levels.unionByName(nulls)
    levels = levels.select(F.col("column").alias("__c"), F.col("value").alias("__v"))
    flag = F.concat_ws("_", "__c", F.coalesce("__v", F.lit("nan")))
    value = F.col("value").eqNullSafe(F.col("__v")).cast("int")
    return (unpivot_categories(df, cols, keep).join(levels, F.col("column") == F.col("__c"))
            .select(*keep, flag.alias("flag"), value.alias("value")))


def one_hot_flags(levels: dict[str, list[str]], null_level: Sequence[str] = ()) -> list[tuple[str, Column]]:
    """(flag name, 0/1 column) per level, then ``col_nan`` for columns in ``null_level``."""
    flags = []
    for c, vals in levels.items():
        for v in vals:
            flags.append((f"{c}_{v}", (F.col(c) == F.lit(v)).cast("int")))
        if c in null_level:
            flags.append((f"{c}_nan", F.col(c).isNull().cast("int")))
    return [(name, F.coalesce(expr, F.lit(0))) for name, expr in flags]


def fit_share_buckets(df: DataFrame, cols: Sequence[str], min_share: float) -> DataFrame:
    """Per column and value: kept when its rows reach ``min_share`` of the column's non-null rows."""
    stats = category_stats(df, cols)
    totals = stats.groupBy("column").agg(F.sum("rows").alias("total"))
    return (stats.join(totals, "column")
            .withColumn("bucket", F.when(F.col("rows") >= F.lit(min_share) * F.col("total"), F.col("value"))
                        .otherwise(F.lit(RARE))))
