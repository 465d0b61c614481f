"""Chronological train/test split by row count.

The earliest ``floor(fraction * n)`` rows in ``(time, key)`` order are train,
the rest test. A global ``row_number`` would pull every row through one task,
so instead the boundary row is found by exact distributed selection: a few
passes of bucketed counts (each returning at most ``buckets`` small rows to
the driver) narrow the value range of the time column, then of the key among
rows sharing the boundary time. The split itself is then a plain filter on
``(time, key) <= boundary``, with no window and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.sources.tables import KEY, TIME

_LONG_MAX = 2**63 - 1


def _bucket_expr(col: Column, lo: int, width: int) -> Column:
    """``(col - lo) div width`` without overflowing 64-bit arithmetic."""
    if width == 1 and lo >= 0:
        return col - F.lit(lo)
    return F.floor((col.cast("decimal(20,0)") - F.lit(lo)) / F.lit(width)).cast("long")


def _kth_value(df: DataFrame, col: str, k: int, buckets: int) -> tuple[int, int]:
    """The k-th smallest value (1-based) of a long column and the rank left inside it.

    Returns ``(value, r)``: exactly ``k - r`` rows hold a smaller value and the
    k-th row is the r-th among rows equal to ``value``.
    """
    c = F.col(col)
    lo, hi = df.agg(F.min(c), F.max(c)).first()
    lo, hi = int(lo), int(hi)
    while lo < hi:
        span = hi - lo + 1
        width = max(1, math.ceil(span / buckets))
        sub = df.filter(c.between(lo, hi))
        rows = (sub.groupBy(_bucket_expr(c, lo, width).alias("b"))
                .agg(F.count(F.lit(1)).alias("n")).collect())
        rows.sort(key=lambda r: r["b"])
        before = 0
        chosen = None
        for r in rows:
            if before + r["n"] >= k:
                chosen = r
                break
            before += r["n"]
        if chosen is None:
            raise ValueError(f"rank {k} exceeds the row count")
        k -= before
        lo, hi = lo + chosen["b"] * width, min(hi, lo + (chosen["b"] + 1) * width - 1)
        if width > 1 and chosen["n"] <= buckets:
            vals = sorted(int(v[0]) for v in sub.filter(c.between(lo, hi)).select(c).collect())
            value = vals[k - 1]
            return value, k - vals.index(value)
    return lo, k


def kth_row(df: DataFrame, cols: Sequence[str], k: int, buckets: int = 4096) -> tuple[int, ...]:
    """Values of the k-th row (1-based) in the lexicographic order of long columns."""
    values = []
    sub = df
    for col in cols:
        v, k = _kth_value(sub, col, k, buckets)
        values.append(v)
        sub = sub.filter(F.col(col) == F.lit(v))
    return tuple(values)


@dataclass(frozen=True)
class SplitBoundary:
    """The last train row in ``(time, key)`` order; ``None`` values mean no train rows."""

    rows: int
    train_rows: int
    time: int | None
    key: int | None
    time_col: str = TIME
    key_col: str = KEY

    def is_train(self) -> Column:
        if self.time is None:
            return F.lit(False)
        t, k = F.col(self.time_col), F.col(self.key_col)
        return (t < F.lit(self.time)) | ((t == F.lit(self.time)) & (k <= F.lit(self.key)))

    def label(self) -> Column:
        return F.when(self.is_train(), F.lit("train")).otherwise(F.lit("test"))


def fit_time_split(df: DataFrame, fraction: float = 0.75, time_col: str = TIME,
                   key_col: str = KEY, buckets: int = 4096) -> SplitBoundary:
    """Find the boundary row of the chronological split of ``df``.

    ``df`` must hold one row per key (de-duplicate first). Only its two order
    columns are used; they are persisted for the few selection passes.
    """
    narrow = df.select(time_col, key_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = narrow.count()
        k = math.floor(n * fraction) if fraction != 0.75 else (3 * n) // 4
        if k <= 0:
            return SplitBoundary(n, 0, None, None, time_col, key_col)
        t, key = kth_row(narrow, [time_col, key_col], k, buckets)
        return SplitBoundary(n, k, t, key, time_col, key_col)
    finally:
        narrow.unpersist()


def with_split(df: DataFrame, boundary: SplitBoundary, name: str = "split") -> DataFrame:
    """Add a ``split`` column holding ``'train'`` or ``'test'``."""
    return df.withColumn(name, boundary.label())


def train_part(df: DataFrame, boundary: SplitBoundary) -> DataFrame:
    return df.filter(boundary.is_train())


def test_part(df: DataFrame, boundary: SplitBoundary) -> DataFrame:
    return df.filter(~boundary.is_train())
