"""Secret scan that links the parts of multipart credentials.

Base findings stand alone: assignments of a password, secret, token or key, cloud access
identifiers and long hexadecimal runs. Weak candidates prove nothing by themselves: a
40-character mixed string may be anything, and an address is harmless. They are
reported only where complementary parts occur together: a ``weak`` string within reach
of an access identifier, an ``endpoint`` within reach of both an identifier and a secret.

Positions come from cutting a text at a pattern's matches: the lengths of the pieces and
matches add up to every match's start. The sums, and the interval joins between parts,
run on rows keyed by document and scope, so neither a long text nor one with very many
findings is handled in one row. Everything is built from DataFrame functions.

Defined cases: a null text is empty; repeated rows each get the same findings; other
columns are not read. Positions count code points, ends exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.llm.common import documents, saved

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
WEAK = r"(?<![A-Za-z0-9/+])(?=[A-Za-z/+]*[0-9])(?=[A-Z0-9/+]*[a-z])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
ENDPOINT = r"(?:https?|jdbc:[a-z]+|s3)://[A-Za-z0-9.-]+(?::[0-9]+)?"
BASE = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
LINKED = {"weak": WEAK, "endpoint": ENDPOINT}
KINDS = [*BASE, *LINKED]
MIN_VALUE, MIN_ACCESS = 8, 16
REACH = 400  # characters between the parts of one credential


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The text cut at each match: array of (gap, length, ok), in order; empty without a match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    ok = {"assign": lambda m: F.length(F.regexp_extract(m, pattern, 2)) >= MIN_VALUE,
          "access": lambda m: F.length(m) >= MIN_ACCESS}.get(kind, lambda m: m.isNotNull())
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size"), ok(m).alias("ok")))
    return F.when(text.rlike(pattern), pairs)


def _positions(found: DataFrame) -> DataFrame:
    """Spans ``(key, kind, start, end)`` from the cut texts, by running sums over each text's pieces."""
    cuts = reduce(DataFrame.unionByName, (
        found.where(F.size(k) > 0).select("key", F.lit(i).alias("kind"), F.posexplode(k).alias("at", "cut"))
        for i, k in enumerate(KINDS)))
    order = Window.partitionBy("key", "kind").orderBy("at")
    end = F.sum(F.col("cut.gap") + F.coalesce("cut.size", F.lit(0))).over(order)
    return (cuts.distinct().withColumn("end", end).where("cut.ok")
            .select("key", "kind", (F.col("end") - F.col("cut.size")).alias("start"), "end"))


def _near(spans: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """The spans that have one of ``others`` within ``reach`` characters in the same text.

    An interval join: texts are cut into scopes as long as the reach, each scope keeps the
    outermost positions of the other parts, and a span looks at its own scope and the
    two beside it.
    """
    scope = lambda c: F.floor(F.col(c) / reach)
    ends = F.explode(F.array_distinct(F.array(scope("start"), scope("end"))))
    edges = (others.select("key", "start", "end", ends.alias("scope"))
             .groupBy("key", "scope").agg(F.min("start").alias("first"), F.max("end").alias("last"))
             .select("key", F.explode(F.array(*(F.struct((F.col("scope") + i).alias("scope"), F.lit(i).alias("beside"),
                                                         "first", "last") for i in (-1, 0, 1)))).alias("e"))
             .select("key", "e.*"))
    close = F.when(F.col("beside") == 0, True).when(
        F.col("beside") == 1, F.col("start") - F.col("last") <= reach).otherwise(F.col("first") - F.col("end") <= reach)
    asked = spans.withColumn("scope", F.explode(F.array_distinct(F.array(scope("start"), scope("end")))))
    return asked.join(edges, ["key", "scope"]).where(close).select(spans.columns).distinct()


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """``(id, spans)`` per document: array of ``(start, kind, end)`` by start, kinds numbered as in :data:`KINDS`."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    scan = docs.select(F.col(id_col).alias("id"), F.struct(F.col(id_col), F.xxhash64(text).alias("text")).alias("key"),
                       text.alias("text"))
    base = [_matches(F.col("text"), k, p).alias(k) for k, p in BASE.items()]
    linked = [F.when(F.col("text").rlike(ACCESS), _matches(F.col("text"), k, p)).alias(k) for k, p in LINKED.items()]
    found = saved(scan.select("id", "key", *base, *linked), "findings")

    spans = saved(_positions(found), "spans")
    kind = lambda *names: spans.where(F.col("kind").isin([KINDS.index(n) for n in names]))
    weak = _near(kind("weak"), kind("access"), reach)
    secrets = kind("assign", "hex").unionByName(weak)
    endpoints = _near(_near(kind("endpoint"), kind("access"), reach), secrets, reach)
    every = kind(*BASE).unionByName(weak).unionByName(endpoints)
    per_text = every.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    same = found["key"].eqNullSafe(per_text["key"])
    return found.select("id", "key").join(per_text, same, "left").select("id", F.coalesce("spans", none).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, digest of the base findings and all spans."""
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(name))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return find_credentials(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in BASE),
        F.sha2(F.encode(joined(base), "UTF-8"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
