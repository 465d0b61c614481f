"""Mixing sources to target weights by hash thresholds.

Every source gets a share of the corpus by weight, at most ``max_repeats`` times its own
size; what a capped source cannot take goes to the others by weight. A source's target is
then met by taking all its documents a whole number of times, and once more those whose
hash lies below a threshold.

The threshold is found without sorting: sizes are summed by source and leading hash bits,
the running sum names the bucket in which the rest of the target ends, and only the rows
of that boundary bucket are summed again by their next bits. Thresholds are nested: a
larger target keeps every document that a smaller one takes. Hashes depend on ids and
texts only, so reruns agree. Everything is built from DataFrame functions.

Defined cases: a null text has size 0; null is a source of its own and comes last; empty
documents are taken by their hash like others and add nothing; repeated rows share one
hash and are taken together, each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.llm.common import documents, saved

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS, LEVELS = 12, 4  # 48 bits of the hash decide
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` for rows ``(source, size)``.

    Sources are ordered by code point, null last, and weighted by ``weights`` in turn. One
    rate per weight unit suits all sources below their cap; it rises as sources reach it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))]
    sources = saved(sources.withColumn("weight", weight), "sources")
    cap, rate = max_repeats * F.col("source_size"), 0.0
    while True:
        full = cap <= F.col("weight") * rate
        total, capped, open_ = sources.agg(F.sum("source_size"), F.sum(F.when(full, cap)),
                                           F.sum(F.when(~full, F.col("weight")))).first()
        if not open_ or (total - (capped or 0)) / open_ <= rate:
            break
        rate = (total - (capped or 0)) / open_
    return sources.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * rate).alias("target"))


def _level(hash_: Column, level: int) -> Column:
    return F.shiftrightunsigned(hash_, 64 - BUCKET_BITS * (level + 1))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, hash, source, size, source_size, target, copies)``: how often the mix takes each document.

    ``hash`` is that of id and text, so documents without an id are drawn one by one too.
    """
    sized = saved(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("hash"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sized")
    targets = source_targets(sized, weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # rest: what is left of the target when all hashes below ``prefix`` are taken once more.
    state = saved(targets.withColumn("copies", whole.cast("int"))
                  .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
                  .withColumn("prefix", F.lit(0).cast("long")), "thresholds")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    for level in range(LEVELS):
        now = state.select(F.col("source").alias("of"), "rest", "prefix")
        inside = F.col("prefix") == (_level(F.col("hash"), level - 1) if level else F.lit(0))
        sums = (sized.join(now, sized["source"].eqNullSafe(F.col("of"))).where(inside)
                .groupBy("source", "rest", _level(F.col("hash"), level).alias("bucket")).agg(F.sum("size").alias("n")))
        upto = F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))
        # The boundary is the first bucket that does not fit any more.
        edge = (sums.withColumn("upto", upto).where(F.col("upto") > F.col("rest")).groupBy("source")
                .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("n")).alias("below"), "n")).alias("edge")))
        below = F.coalesce("edge.below", F.lit(0))
        every = F.shiftleft(F.col("prefix") + 1, BUCKET_BITS) if level else F.lit(1 << BUCKET_BITS)
        state = saved(state.join(edge.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
                      .select("source", "source_size", "target", "copies", (F.col("rest") - below).alias("rest"),
                              F.coalesce("edge.bucket", every).alias("prefix"), F.col("edge.n").alias("n")), "thresholds")
    # The last bucket is one document, or a few; it is taken if that comes closer to the target.
    limit = F.col("prefix") + (F.coalesce(F.col("rest") * 2 > F.col("n"), F.lit(False))).cast("long")
    state = state.select(F.col("source").alias("of"), "source_size", "target", "copies", limit.alias("limit"))
    more = (_level(F.col("hash"), LEVELS - 1) < F.col("limit")) & (F.col("copies") < max_repeats)
    return sized.join(state, sized["source"].eqNullSafe(F.col("of"))).select(
        "id", "hash", "source", "size", "source_size", "target", (F.col("copies") + more.cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    copies = mix(docs, weights, max_repeats).where("copies > 0").select(
        F.col("id").alias("id_"), F.col("source").alias("source_"), F.col("hash").alias("hash_"),
        F.col("copies").alias("copies_")).distinct()
    same = ((F.xxhash64(docs["doc_id"], docs["text"]) == F.col("hash_")) & docs["doc_id"].eqNullSafe(F.col("id_"))
            & docs["source"].eqNullSafe(F.col("source_")))
    times = F.explode(F.sequence(F.lit(1), F.col("copies_")))
    return docs.join(copies, same).select(*(docs[c] for c in docs.columns), times.alias("copy_")).drop("copy_")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes from every document."""
    return mix(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
