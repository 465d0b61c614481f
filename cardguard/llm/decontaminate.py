"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is a set of windows of consecutive words. A document holds a window
only if it holds all the window's words, so it is enough to look for the rarest of them:
words are ranked by their count in the corpus, and each window's rarest word is the
prefix that is joined with the documents' words. The window's place around that word
must fit into the document (bounds on position and length); what is left is verified
word by word over the window's whole length.

Everything is built from DataFrame functions. Words, not texts, meet in the joins, and
each document's candidates are verified in portions, so a word that all documents share
or a very long text stays in small rows.

Defined cases: a null text has no words and no hits; an item without words has no
windows; an item shorter than a window is one window; repeated items all count, and
items without an id or repeated rows of one count once; repeated documents each get
the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.llm.common import ascii_lower, document_key, documents, saved, without

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
PORTION = 2_000  # candidate places verified in one row


def words_of(text: Column) -> Column:
    """The words of a text, not yet lower-cased: runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct ``(item_id, words)``: each run of ``window`` consecutive words of an item."""
    words = items.select("item_id", words_of(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window, F.lit(0))
    return words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window))).alias("words")).distinct()


def _prefixes(windows: DataFrame, tokens: DataFrame) -> DataFrame:
    """``(word, offset, size)``: each window's rarest word in the corpus, its place and the window's length."""
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    counts = tokens.join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n"))
    each = windows.select("words").distinct().select("words", F.posexplode("words").alias("offset", "word"))
    rarest = (each.join(counts, "word", "left").groupBy("words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("r")))
    return rarest.where("r.n > 0").select("r.word", "r.offset", F.size("words").alias("size")).distinct()


def matched_windows(docs: DataFrame, windows: DataFrame, portion: int = PORTION) -> DataFrame:
    """Per document ``(key, doc_id, n_words, found)``; ``found``: places ``(start, words)`` that may hold a window.

    A document with many places has several rows, the first having ``first`` set.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    tokens = (texts.select("key", words_of(F.col("text")).alias("words"))
              .select("key", F.size("words").alias("n"), F.posexplode("words").alias("at", "raw"))
              .select("key", "n", "at", ascii_lower(F.col("raw")).alias("word")))
    prefixes = saved(_prefixes(windows, tokens), "prefixes")
    start = F.col("at") - F.col("offset")
    places = (tokens.join(prefixes, "word").where((start >= 0) & (start + F.col("size") <= F.col("n")))
              .select("key", start.alias("start"), "size").distinct()
              .groupBy("key", F.floor(F.col("start") / portion).alias("part")).agg(F.collect_list(F.struct("start", "size")).alias("places")))
    first = F.row_number().over(Window.partitionBy("key").orderBy("part")) == 1
    cut = F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), F.slice("words", p["start"] + 1, p["size"]).alias("words")))
    return (texts.join(places.withColumn("first", first), "key", "left")
            .select("key", "doc_id", F.coalesce("first", F.lit(True)).alias("first"), "places",
                    words_of(ascii_lower(F.col("text"))).alias("words"))
            .select("key", "doc_id", "first", F.size("words").cast("long").alias("n_words"), cut.alias("found")))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` per document: words inside an occurring window, and the items' ids."""
    windows = saved(item_windows(items, window), "windows")
    matched = saved(matched_windows(docs, windows), "matched")
    hits = saved(matched.select("key", F.explode("found").alias("f")).select("key", "f.*").distinct()
                 .join(windows.select("words").distinct(), "words"), "hits")
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("key", "start", (F.col("start") + F.size("words")).alias("end"))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    covered = spans.withColumn("fresh", fresh).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    of = (hits.join(windows, "words").select("key", "item_id").distinct()
          .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(F.col("item_id").cast("string").alias("item_id")))).alias("items")))
    return (matched.where("first").select("key", "doc_id", "n_words").join(covered.join(of, "key"), "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.col("items.item_id"), F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any item."""
    found = find_contamination(docs.select(document_key().alias("doc_id"), "text"), items, window)
    return without(docs, found.where("n_hit > 0").select("doc_id"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the ``benchmark`` table."""
    found = find_contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
