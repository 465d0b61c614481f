"""What was known before each row: totals over earlier rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600


def past_totals(df: DataFrame, keys: Sequence[str], time: str, measures: Sequence[str], slot: int = HOUR) -> DataFrame:
    """Add ``past_<m>`` for each measure: its sum over rows with equal keys and a strictly smaller time.

    Keys and time must be filled; ``time`` counts seconds. A window runs over one key and
    slot of time, so a key that most rows share is spread over its slots; what lies before
    the slot comes from the slots' totals, one row per key and slot.
    """
    tagged = df.withColumn("__slot", F.floor(F.col(time) / slot))
    inside = Window.partitionBy(*keys, "__slot").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(*keys, "__slot").agg(*[F.sum(m).alias(f"__t_{m}") for m in measures])
    offsets = totals.select(*keys, "__slot", *[F.coalesce(F.sum(f"__t_{m}").over(before), F.lit(0)).alias(f"__o_{m}")
                                              for m in measures])
    near = tagged.select("*", *[F.coalesce(F.sum(m).over(inside), F.lit(0)).alias(f"__n_{m}") for m in measures])
    return near.join(offsets, [*keys, "__slot"]).select(
        *df.columns, *[(F.col(f"__o_{m}") + F.col(f"__n_{m}")).alias(f"past_{m}") for m in measures])
