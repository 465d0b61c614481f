"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by searching BK-trees.

Two documents are near-duplicates when their fingerprints differ in at most
``max_bits`` bits. Such fingerprints agree on at least one of ``max_bits + 1`` equal
slices, so each slice value is a shard. Every shard holds a BK-tree: a node's children
are keyed by their Hamming distance to it, and a search follows only the edges within
the radius. A shard's tree goes to the task that holds its queries, and shards of very
common slice values are cut into trees of bounded size.

Defined cases: a null text has no words; a text of fewer words than a shingle is hashed
as one sequence; no words give fingerprint 0, which links like any other. A null id
keeps its row and never names a component. Repeated rows stay. Columns other than the
id and text are not read, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.llm.common import bounded_pairs, components, document_key, documents, saved, without

SEED = 42
TREE_ROWS = 20_000      # most fingerprints in one tree
CHUNK_ROWS = 200_000    # fingerprints that a task searches at once
FRONTIER = 2_000_000    # open (query, node) pairs of a search step


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a whole text; a bit is set if over half the shingle hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both act on ASCII only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, code)`` per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            codes = pa.array([fingerprint(t.as_py(), shingle_words) for t in rows["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([rows["id"], codes], ["id", "code"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, code long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Forest:
    """BK-trees of several groups, built level by level; codes must be distinct within a group."""

    def __init__(self, codes: np.ndarray, group: np.ndarray):
        n = len(codes)
        self.codes = codes
        roots, first, of = np.unique(group, return_index=True, return_inverse=True)
        self.groups, self.roots = roots, first
        parent, edge = np.full(n, -1), np.zeros(n, dtype=np.int64)
        at, left = first[of], np.setdiff1d(np.arange(n), first)
        at = at[left]
        while len(left):
            d = distance(codes[left], codes[at])
            _, one, of = np.unique(at * 65 + d, return_index=True, return_inverse=True)
            child = left[one]
            parent[child], edge[child] = at[one], d[one]
            stay = np.ones(len(left), dtype=bool)
            stay[one] = False
            left, at = left[stay], child[of][stay]
        self.children = np.setdiff1d(np.arange(n), first)
        keys = parent[self.children] * 65 + edge[self.children]
        order = np.argsort(keys, kind="stable")
        self.children, self.keys = self.children[order], keys[order]

    def search(self, codes: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query position, node) within ``radius``, in portions."""
        at = np.searchsorted(self.groups, group)
        at[at == len(self.groups)] = 0
        query = np.flatnonzero(self.groups[at] == group)
        open_ = [(query, self.roots[at[query]])]
        while open_:
            query, node = open_.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                open_ += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            d = distance(codes[query], self.codes[node])
            near = d <= radius
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(d - radius, 0))
            n = np.searchsorted(self.keys, node * 65 + np.minimum(d + radius, 64), side="right") - low
            if n.any():
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                open_.append((np.repeat(query, n), self.children[np.repeat(low, n) + step]))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked positions the smallest label that any of them can reach."""
    while len(a):
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            break
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def linked(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Edges that join all fingerprints of a group that links within ``radius`` connect."""
    group = rows.groupby(["shard", "lo", "hi"], sort=False).ngroup().to_numpy()
    codes, side = rows["code"].to_numpy().view(np.uint64), rows["side"].to_numpy()
    alone = rows["lo"].to_numpy() == rows["hi"].to_numpy()
    tree, asks = np.flatnonzero(side == 0), np.flatnonzero((side == 1) | alone)
    forest, labels = Forest(codes[tree], group[tree]), np.arange(len(rows))
    for query, node in forest.search(codes[asks], group[asks], radius):
        labels = merge_labels(labels, asks[query], tree[node])
    moved = np.flatnonzero(labels != np.arange(len(rows)))
    signed = codes.view(np.int64)
    return pd.DataFrame({"a": signed[moved], "b": signed[labels[moved]]})


def near_links(codes: DataFrame, max_bits: int = 3, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Edges ``(a, b)`` between distinct ``code`` values that connect all within ``max_bits`` of each other."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    slices = F.array(*(F.concat_ws(":", F.lit(i), F.shiftrightunsigned("code", a).bitwiseAND((1 << (b - a)) - 1))
                       for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))
    shards = bounded_pairs(codes.select("code", F.explode(slices).alias("shard")), "shard",
                           F.xxhash64("code"), tree_rows)
    shards = shards.repartition("shard", "lo", "hi").sortWithinPartitions("shard", "lo", "hi")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if len(held) >= CHUNK_ROWS:
                last = held.iloc[-1]
                open_ = (held["shard"] == last["shard"]) & (held["lo"] == last["lo"]) & (held["hi"] == last["hi"])
                if not open_.all():
                    yield linked(held[~open_], max_bits)
                    held = held[open_]
        if held is not None and len(held):
            yield linked(held, max_bits)

    return shards.select("shard", "lo", "hi", "side", "code").mapInPandas(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                   text_col: str = "text", tree_rows: int = TREE_ROWS) -> DataFrame:
    """``(id, code, component)`` per document; ``component`` is the smallest id reachable over links."""
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    codes = saved(prints.groupBy("code").agg(F.min("id").alias("least")), "codes")
    roots = components(near_links(codes.select("code"), max_bits, tree_rows)).withColumnRenamed("node", "code")
    root = F.coalesce("root", "code")
    grouped = codes.join(roots, "code", "left").select("code", "least", root.alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(grouped.join(least, "root").select("code", "component"), "code").select("id", "code", "component")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-copies: of each group one row with the smallest ``doc_id`` stays.

    One without an id stays only where its whole group has none. Rows that share an id
    but not the text are documents of their own.
    """
    groups = simhash_groups(docs.select(document_key().alias("key"), "text"), shingle_words, max_bits, id_col="key")
    kept = without(docs, groups.where("id > component").select("id"))
    return kept.withColumn("key_", document_key()).dropDuplicates(["key_"]).select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(documents(spark, data_dir))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))
