"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in two halves. Each half has its own k-means codebook, and the two
together form a grid of cells, so few codewords give many cells. A search visits the
cells in order of summed distance to the query's halves and stops when the target
recall is reached; vectors met there are compared exactly.

How far to go is fitted, not guessed: vectors of the sample are moved, in random
directions, to exactly the lowest similarity that counts, and the distance slack is set
so that the wanted share of these hardest partners would be met. A pair is compared once,
in the larger of the two home cells.

Defined cases: vectors that are null or zero or hold null, NaN or infinite components
link with nothing, as do vectors without a label or id. Vectors of different lengths are compared apart. Rows that
repeat an id count as one vector. Exact copies are collapsed before the search and counted afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.llm.common import bounded_pairs, components, saved
from cardguard.llm.simhash import merge_labels

FIT_ROWS = 8_000    # most vectors that codebooks are fitted on
CELL_ROWS = 500     # vectors aimed at per label and cell
GROUP_ROWS = 8_000  # most vectors compared with each other at once, per side


def fit_codebook(points: np.ndarray, size: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """k-means centres of ``points``."""
    centres = points[rng.choice(len(points), size, replace=False)].copy()
    for _ in range(steps):
        near = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(near, minlength=size)
        np.add.at(sums, near, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class MultiIndex:
    """Codebooks of both vector halves and the slack that a search goes beyond the nearest cell."""

    def __init__(self, sample: np.ndarray, words: int, threshold: float, recall: float, seed: int = 7):
        rng, half = np.random.default_rng(seed), sample.shape[1] // 2
        words = max(1, min(words, len(sample)))
        self.half, self.words = half, words
        self.books = [fit_codebook(sample[:, :half], words, rng), fit_codebook(sample[:, half:], words, rng)]
        away = rng.standard_normal(sample.shape)
        away -= (away * sample).sum(1, keepdims=True) * sample
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        partner = threshold * sample + math.sqrt(1 - threshold ** 2) * away
        (home_a, a), (home_b, b) = ((d.argmin(2), d) for d in (self.distances(sample), self.distances(partner)))
        # The vector with the smaller home cell searches for the other.
        to_b, to_a = (np.take_along_axis(d, home[:, :, None], 2)[:, :, 0].sum(0) - d.min(2).sum(0) for d, home in ((a, home_b), (b, home_a)))
        excess = np.where(self.cell(home_a) <= self.cell(home_b), to_b, to_a)
        self.slack = float(np.quantile(excess, recall)) + 1e-9

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances of each vector's halves to the codewords, but for a constant: (half, vector, codeword)."""
        return np.stack([(c ** 2).sum(1) - 2 * part @ c.T for c, part in
                         zip(self.books, (vectors[:, :self.half], vectors[:, self.half:]))])

    def cell(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the cells that belong to pairs of codewords."""
        return words[0] * self.words + words[1]

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, cell, home cell): each row's home and the later cells within the slack, by multi-sequence order.

        The codewords of each half are sorted by distance, so the first cell beyond the
        slack ends a row of the grid, and rows whose best cell is beyond it are never opened.
        """
        dist = self.distances(vectors)
        order = [np.argsort(d, axis=1) for d in dist]
        excess = [np.take_along_axis(d, o, 1) for d, o in zip(dist, order)]
        excess = [e - e[:, :1] for e in excess]
        home = order[0][:, 0] * self.words + order[1][:, 0]
        rows, cells = [np.arange(len(vectors))], [home]
        for i in range(self.words):
            open_ = np.flatnonzero(excess[0][:, i] <= self.slack)
            for j in range(self.words):
                open_ = open_[excess[0][open_, i] + excess[1][open_, j] <= self.slack]
                if not len(open_):
                    break
                cell = order[0][open_, i] * self.words + order[1][open_, j]
                later = cell > home[open_]
                rows.append(open_[later])
                cells.append(cell[later])
        rows = np.concatenate(rows)
        return rows, np.concatenate(cells), home[rows]


def unit(vectors: pd.Series | list) -> np.ndarray:
    matrix = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of one group: per vector the copies it links with, and a vector joined to it."""
    vectors, ids, copies = unit(rows["vector"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
    home, side = rows["home"].to_numpy(), rows["side"].to_numpy()
    split = rows["lo"].iat[0] != rows["hi"].iat[0]
    left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if split else (np.arange(len(rows)),) * 2
    links, labels = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    for start in range(0, len(left), 500):
        part = left[start:start + 500]
        near = vectors[part] @ vectors[right].T >= threshold
        near &= home[part][:, None] | home[right]          # two visitors meet elsewhere
        if not split:
            near &= part[:, None] < right
        a, b = np.nonzero(near)
        a, b = part[a], right[b]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        labels = merge_labels(labels, a, b)
    found = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[labels[found]]})


def link_vectors(rows: DataFrame, threshold: float = 0.93, recall: float = 0.99, fit_rows: int = FIT_ROWS,
                 cell_rows: int = CELL_ROWS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(id, n_links, component)`` for rows ``(id, label, vector)``; links hold within equal labels only."""
    # Every component is finite, and one at least is not zero.
    valid = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    valid = F.coalesce(valid, F.lit(False))
    once = saved(rows.where(valid).dropDuplicates(["id"]).withColumn("size", F.size("vector")), "vectors")
    links = once.limit(0).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    for size in [r[0] for r in once.select("size").distinct().orderBy("size").collect()]:
        links = links.union(_link_length(once.where(F.col("size") == size).drop("size"), threshold, recall, fit_rows, cell_rows, group_rows))
    return rows.select("id").join(links, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                              F.coalesce("component", "id").alias("component"))


def _link_length(once: DataFrame, threshold: float, recall: float, fit_rows: int, cell_rows: int, group_rows: int) -> DataFrame:
    """Links of vectors of one length, which have distinct ids."""
    same = ["label", "vector"]
    distinct = saved(once.groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    total, labels = distinct.agg(F.count("*"), F.countDistinct("label")).first()
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < math.ceil(1e6 * min(1, fit_rows / total)))
    points = unit([r[0] for r in (sample.select("vector").limit(2 * fit_rows).collect() or distinct.select("vector").take(1))])
    words = math.ceil(math.sqrt(max(1, total / labels / cell_rows)))
    index = MultiIndex(points, words, threshold, recall)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                part = batch.iloc[start:start + 2_000]
                row, cell, home = index.visits(unit(part["vector"]))
                out = part.iloc[row].copy()
                out["cell"], out["home"] = out["label"].astype(str) + ":" + pd.Series(cell, out.index).astype(str), cell == home
                yield out[["cell", "home", "id", "copies", "vector"]]

    kind = {f.name: f.dataType.simpleString() for f in distinct.schema}
    visits = saved(distinct.mapInPandas(
        visit, f"cell string, home boolean, id {kind['id']}, copies long, vector {kind['vector']}"), "visits")
    groups = bounded_pairs(visits, "cell", F.xxhash64("id"), group_rows)
    found = saved(groups.groupBy("cell", "lo", "hi").applyInPandas(
        lambda g: compare(g, threshold), f"id {kind['id']}, links long, root {kind['id']}"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select(*same, "copies", "links", F.coalesce("root", "id").alias("component")))
    return once.join(classes, same).select(
        "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and component of every vector of the ``embeddings`` table."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return link_vectors(rows).select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                                     F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
