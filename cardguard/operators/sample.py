"""Repeatable sampling by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardguard.sources.tables import drop_copies


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key independently with probability ``fraction``, decided by a seeded hash of the key.

    The decision depends only on the key and the seed, never on file order or
    partitioning. Copies of a key share the decision, so filtering before the
    de-duplication shrinks the shuffle by the sampling fraction.
    """
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return drop_copies(df.filter(bucket < F.lit(int(round(fraction * scale)))), key)
