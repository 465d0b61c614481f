"""Inputs shared by the jobs: de-duplicated transactions and their time split.

The ``*_sql`` helpers build the same inputs as SQL text for DuckDB, used by
the tests as an independent statement of what the jobs compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardguard.operators.split import SplitBoundary, fit_time_split, with_split
from cardguard.sources.tables import KEY, TIME, transactions


def split_transactions(spark: SparkSession, data_dir: str, columns: Sequence[str],
                       fraction: float = 0.75) -> tuple[DataFrame, SplitBoundary]:
    """De-duplicated transactions with a ``split`` column ('train' or 'test')."""
    txn = transactions(spark, data_dir, [TIME, *columns])
    boundary = fit_time_split(txn, fraction)
    return with_split(txn, boundary), boundary


def dedup_sql(columns: Sequence[str]) -> str:
    """SQL: distinct transactions with the given columns (copies are equal rows)."""
    cols = ", ".join(dict.fromkeys([KEY, *columns]))
    return f"SELECT DISTINCT {cols} FROM card_txn"


def split_sql(columns: Sequence[str]) -> str:
    """SQL: distinct transactions plus ``split`` by row number in (time, key) order."""
    cols = list(dict.fromkeys([KEY, TIME, *columns]))
    return (
        "SELECT * EXCLUDE (rn_, n_), CASE WHEN rn_ <= (3 * n_) // 4 THEN 'train' ELSE 'test' END AS split "
        "FROM (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rn_, "
        f"count(*) OVER () AS n_ FROM ({dedup_sql(cols)}))"
    )
