"""Exporting and importing fitted category lookups as JSON objects.

A lookup table ``(column, category, rate)`` is written as one JSON object per
column mapping category to rate, in a folder per column, and read back into
the same long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lookups(lookups: DataFrame, path: str, key: str = "category", value: str = "rate") -> None:
    """Write ``column=<name>/part-*.txt`` holding one JSON object per column (overwrites)."""
    objects = (lookups.filter(F.col(key).isNotNull())
               .groupBy("column")
               .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct(key, value)))))
                    .alias("value")))
    objects.write.mode("overwrite").partitionBy("column").text(path)


def read_lookups(spark: SparkSession, path: str, key: str = "category", value: str = "rate") -> DataFrame:
    """Read the folder back as ``(column, category, rate)`` rows."""
    raw = spark.read.text(path)
    parsed = raw.select("column", F.from_json("value", "map<string,double>").alias("m"))
    return parsed.select("column", F.explode("m").alias(key, value))
