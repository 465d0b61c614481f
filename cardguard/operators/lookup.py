"""Joining a large table to a small lookup table, and lookups held in the plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, key: str | Column, table: DataFrame, table_key: str,
           value_cols: list[str], null_safe: bool = False) -> DataFrame:
    """Left-join ``table`` on ``key == table_key`` and add its value columns.

    ``table`` must hold one row per key. With ``null_safe`` a null key matches a null key.
    Spark picks the join from the table's measured size.
    """
    k = F.col(key) if isinstance(key, str) else key
    tk = "__lk_key"
    right = table.select(F.col(table_key).alias(tk), *value_cols)
    cond = k.eqNullSafe(right[tk]) if null_safe else k == right[tk]
    return df.join(right, cond, "left").drop(tk)


def map_column(col: str | Column, mapping: dict) -> Column:
    """Look ``col`` up in a fitted dict held in the plan as a literal map; misses give null."""
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return F.lit(None)
    entries = []
    for k, v in mapping.items():
        entries += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*entries), c)


def collect_map(table: DataFrame, key: str, value: str) -> dict:
    """A two-column configuration table as a dict."""
    return {r[0]: r[1] for r in table.select(key, value).collect()}
