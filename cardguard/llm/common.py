"""Helpers shared by the corpus operators: working tables, word splitting, bounded pair groups and components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.session import work_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: later steps reuse the rows instead of computing them
    again, and a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = work_path(spark, name, unique=True)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """What tells documents apart: the id and a hash of the text, ordered by id with missing ids last.

    Equal keys have equal nulls, so what is found out about one document never touches
    others that lack an id or share it.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose :func:`document_key` is not in the only column of ``keys``."""
    return docs.join(keys.toDF("key_").distinct(), document_key() == F.col("key_"), "left_anti")


def class_sample(rows: DataFrame, label: str, size: int, key: tuple[str, ...] = ("id", "text")) -> DataFrame:
    """About ``size`` of the ``rows`` for each value of ``label``, or all that it has.

    Rows are chosen by the hash of their ``key``, so reruns agree; repeated ones count once.
    ``weight`` tells how many rows each one stands for. Only chosen rows are shuffled: the
    table of weights, which every task gets, has a row per class, and so has any model of them.
    """
    hashed = rows.withColumn("hash_", F.xxhash64(*key))
    # The count is approximate: a class up to a tenth above the size is taken whole.
    weight = F.greatest(F.lit(1.0), F.approx_count_distinct("hash_") / (1.1 * size))
    sizes = hashed.groupBy(label).agg(weight.alias("weight"))
    return (hashed.join(F.broadcast(sizes), label).where((F.col("hash_") / 2.0 ** 64 + 0.5) * F.col("weight") <= 1)
            .dropDuplicates([label, "hash_"]).drop("hash_"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other letter stays as it is."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def bounded_pairs(rows: DataFrame, key: str, spread: Column, limit: int) -> DataFrame:
    """Split groups of over ``limit`` rows so that every pair of their rows still meets.

    A large group is cut into parts by the hash ``spread``, and each pair of parts
    becomes a group of its own. Adds ``lo`` and ``hi`` (the two parts) and ``side``
    (0: the row is of part ``lo``, 1: of part ``hi``; always 0 where both are the same).
    Groups within the limit get one pair (0, 0). No group to process exceeds about
    twice the limit, whatever share of all rows has one key.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > limit)
             .select(key, F.ceil(F.col("count") / limit).cast("int").alias("parts_")))
    parts = F.coalesce("parts_", F.lit(1))
    return (rows.join(large, key, "left")
            .withColumn("part_", F.pmod(spread, parts).cast("int"))
            .withColumn("other_", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("lo", F.least("part_", "other_")).withColumn("hi", F.greatest("part_", "other_"))
            .withColumn("side", (F.col("part_") != F.col("lo")).cast("int"))
            .drop("parts_", "part_", "other_"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as edges ``(a, b)`` of long ids.

    Returns ``(node, root)`` for every node with an edge, ``root`` being the smallest
    node reachable. Alternates large-star and small-star steps: each links the
    neighbours of a node to the smallest of them, until only stars remain. The edge
    list never grows, and its minima are partial aggregates, so a node with very many
    edges needs no task of its own. Null ids and self-loops are left out.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = saved(edges.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(), "edges")
