"""Exact top-k search by inner product, best first through M-trees.

One more component makes all vectors equally long, and then the largest inner product
with a query is the smallest distance to it. Vectors are dealt to the nearest of a bounded
set of pivots, and each group of bounded size becomes an M-tree: pages of routing vectors
with covering radii, down to pages of vectors, every entry with its distance to the
router above it. The pages are a table, one row each.

A query starts from the k-th best score in a bounded sample, which the true one can't be
below, and goes only to trees whose ball comes that near. There it opens pages in order of
the least distance that they can hold. An entry whose stored distance to its router proves,
by the triangle inequality, that it is too far is skipped without computing anything; what
is left is scored in whole numbers. The search ends when the nearest unopened page is too
far, so results are exact, ties included.

Defined cases: vectors that are null or hold null, NaN or infinite components, or have no
id, take no part; vectors of different lengths are searched apart; a repeated row counts
once, and an id with several vectors is searched for by the smallest of them. Copies of a
vector are one entry with the k + 1 smallest ids, since no result can hold more of them.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.llm.common import saved
from cardguard.llm.vectors import fixed_point

SCALE = 1024
TREE_ROWS = 10_000      # vectors of one tree, about
PIVOTS = 1_024          # most pivots that vectors are dealt to
SAMPLE_ROWS = 4_096     # vectors, about, that pivots and first bounds are taken from
QUERY_ROWS = 50_000     # queries that search a tree at once, about
PAGE = 64               # entries of a page
SLACK = 1e-9            # relative rounding error that distances are allowed


class Space:
    """Distances between vectors made equally long: the hidden component is what a vector lacks to the longest one's norm."""

    def __init__(self, longest: float):
        self.longest = longest  # squared norm

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(1), 0))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances of all ``a`` to all ``b``."""
        inner = a @ b.T + np.outer(self.hidden(a), self.hidden(b))
        return np.sqrt(np.maximum(2 * (self.longest - inner), 0))

    def from_query(self, query: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distances of a query to vectors that have these inner products with it."""
        return np.sqrt(np.maximum(self.longest + (query ** 2).sum() - 2 * scores, 0))

    def limit(self, query: np.ndarray, score: float) -> float:
        """No vector with at least this score is farther from the query."""
        return float(self.from_query(query, np.float64(score))) * (1 + SLACK) + SLACK * math.sqrt(self.longest) + SLACK


def build_tree(vectors: np.ndarray, space: Space, page: int = PAGE, seed: int = 3) -> list[dict]:
    """Pages of an M-tree over the rows of ``vectors``; the first is the root.

    A leaf's ``links`` are row numbers, an inner page's are page numbers.
    """
    rng, pages = np.random.default_rng(seed), []

    def add(rows: np.ndarray, above: np.ndarray | None) -> int:
        number = len(pages)
        pages.append(entry := {"leaf": len(rows) <= page})
        if entry["leaf"]:
            entry |= {"links": rows, "vectors": vectors[rows], "radii": np.zeros(len(rows))}
        else:
            routers = vectors[rng.choice(rows, min(page, math.ceil(len(rows) / page) + 1), replace=False)]
            far = space.between(vectors[rows], routers)
            near = far.argmin(1)
            if len(np.unique(near)) < 2:  # vectors that look the same to all routers are cut evenly
                near = np.arange(len(rows)) % len(routers)
            used = np.unique(near)
            entry |= {"vectors": routers[used], "radii": np.array([far[near == i, i].max() for i in used])}
            entry["links"] = np.array([add(rows[near == i], routers[i]) for i in used])
        entry["above"] = np.zeros(len(entry["links"])) if above is None else space.between(entry["vectors"], above[None])[:, 0]
        return number

    add(np.arange(len(vectors)), None)
    return pages


def search(pages: dict[int, dict], names: list, own, query: np.ndarray, space: Space, k: int, floor: float) -> list[tuple]:
    """The best ``(-score, id)`` of a tree for a query, at most ``k``, none of them below ``floor`` or its ``own``."""
    found: list[tuple] = []
    limit = space.limit(query, floor) if floor > -math.inf else math.inf
    queue = [(0.0, 0, math.nan)]    # least distance, page, distance of the router above it
    while queue:
        least, number, above = heapq.heappop(queue)
        if least > limit:
            break
        page = pages[number]
        near = slice(None)
        if above == above:
            near = np.flatnonzero(np.abs(above - page["above"]) - page["radii"] <= limit)
            if not len(near):
                continue
        scores = page["vectors"][near] @ query
        if not page["leaf"]:
            far = space.from_query(query, scores)
            for link, d, radius in zip(page["links"][near].tolist(), far.tolist(), page["radii"][near].tolist()):
                if d - radius <= limit:
                    heapq.heappush(queue, (max(0.0, d - radius), link, d))
            continue
        good = np.flatnonzero(scores >= floor)
        for score, row in zip(scores[good].tolist(), page["links"][near][good].tolist()):
            for name in names[row]:
                if name != own and (len(found) < k or (-score, name) < found[-1]):
                    insort(found, (-score, name))
                    del found[k:]
        if len(found) == k and -found[-1][0] > floor:
            floor = -found[-1][0]
            limit = space.limit(query, floor)
    return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row for each vector; as doubles, whose sums of products are exact below 2 ** 53."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def top_k(rows: DataFrame, queries: Column, k: int = 10, tree_rows: int = TREE_ROWS, sample_rows: int = SAMPLE_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows with the largest inner product for each row that ``queries`` selects.

    ``rows`` are ``(id, vector)`` with whole numbers. Products of over 2 ** 53 are rounded.
    """
    rows = rows.where("id is not null")
    kind = rows.schema["id"].dataType.simpleString()
    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = saved(rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("vector")
                     .agg(F.array_sort(F.collect_set("id")).alias("names"))
                     .withColumn("size", F.size("vector")), "distinct-vectors")
    asked = saved(rows.where(queries).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    parts = [_search_length(distinct.where(F.col("size") == r["size"]), asked.where(F.size("vector") == r["size"]), r["n"],
                            Space(r["longest"]), k, kind, tree_rows, sample_rows, query_rows)
             for r in distinct.groupBy("size").agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy("size").collect()]
    found = rows.sparkSession.createDataFrame([], f"query_id {kind}, id {kind}, score long")
    for part in parts:
        found = found.union(part)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search_length(vectors: DataFrame, asked: DataFrame, total: int, space: Space, k: int, kind: str, tree_rows: int,
                   sample_rows: int, query_rows: int) -> DataFrame:
    """Each tree's best for each query that it may serve, all vectors being of one length."""
    share = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < math.ceil(1e6 * min(1.0, sample_rows / total))
    # The limit only guards the driver: the share is chosen to give half as many.
    sample = _matrix(vectors.where(share).select("vector").limit(2 * sample_rows).toPandas()["vector"]) if total else None
    if sample is None or not len(sample):
        sample = _matrix(vectors.select("vector").limit(1).toPandas()["vector"])
    pivots = sample[:min(PIVOTS, math.ceil(total / tree_rows))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = space.between(_matrix(batch["vector"]), pivots)
                yield batch.assign(pivot=far.argmin(1), far=far.min(1))

    dealt = saved(vectors.select("vector", "names").mapInPandas(
        deal, f"vector array<bigint>, names array<{kind}>, pivot int, far double"), "dealt-vectors")
    balls = dealt.groupBy("pivot").agg(F.max("far").alias("radius"), F.count("*").alias("n")).orderBy("pivot").toPandas()
    centres, radii = pivots[balls["pivot"]], balls["radius"].to_numpy()
    trees = np.ceil(balls["n"].to_numpy() / tree_rows).astype(int)    # of each pivot

    def build(group: pd.DataFrame) -> pd.DataFrame:
        pages = build_tree(_matrix(group["vector"]), space)
        names = group["names"].to_numpy()
        return pd.DataFrame([{
            "pivot": group["pivot"].iat[0], "tree": group["tree"].iat[0], "page": i, "leaf": p["leaf"],
            "links": [] if p["leaf"] else p["links"], "names": [names[r] for r in p["links"]] if p["leaf"] else [],
            "vectors": p["vectors"].tobytes(), "radii": p["radii"].tobytes(), "above": p["above"].tobytes()} for i, p in enumerate(pages)])

    count = F.element_at(F.array(*[F.lit(int(n)) for n in np.bincount(balls["pivot"], trees)]), F.col("pivot") + 1)
    pages = saved(dealt.withColumn("tree", F.pmod(F.xxhash64("vector", F.lit(1)), count).cast("int")).groupBy("pivot", "tree").applyInPandas(
        build, f"pivot int, tree int, page int, leaf boolean, links array<int>, names array<array<{kind}>>, "
               "vectors binary, radii binary, above binary"), "tree-pages")

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.iloc[start:start + 1_000]
                queries = _matrix(part["vector"])
                # One vector of the sample may be the query's own, so the next best one is the bound.
                known = queries @ sample.T
                floors = np.partition(known, -k - 1, axis=1)[:, -k - 1] if len(sample) > k else np.full(len(part), -math.inf)
                for i, (query, floor) in enumerate(zip(queries, floors)):
                    limit = space.limit(query, floor) if floor > -math.inf else math.inf
                    near = np.flatnonzero(space.from_query(query, centres @ query) - radii <= limit)
                    pivot = np.repeat(near, trees[near])
                    tree = np.concatenate([np.arange(n) for n in trees[near]]) if len(near) else pivot
                    yield pd.DataFrame({"pivot": balls["pivot"].to_numpy()[pivot], "tree": tree, "id": part["id"].iat[i],
                                        "floor": floor, "vector": [part["vector"].iat[i]] * len(pivot)})

    blocks = math.ceil(asked.count() / query_rows) or 1
    visits = asked.mapInPandas(route, f"pivot int, tree int, id {kind}, floor double, vector array<bigint>")
    visits = visits.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    pages = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def visit(tree: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        read, names = {}, []
        for p in tree.itertuples() if len(visitors) else ():
            above = np.frombuffer(p.above)
            links = np.arange(len(names), len(names) + len(above)) if p.leaf else np.asarray(p.links)
            names.extend(p.names)
            read[p.page] = {"leaf": p.leaf, "links": links, "above": above, "radii": np.frombuffer(p.radii),
                            "vectors": np.frombuffer(p.vectors).reshape(len(above), -1)}
        found = [(v.id, name, -int(score)) for v in visitors.itertuples() if read
                 for score, name in search(read, names, v.id, np.asarray(v.vector, np.float64), space, k, v.floor)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    keys = ["pivot", "tree", "block"]
    return pages.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(visit, f"query_id {kind}, id {kind}, score long")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` highest-scoring rows of the ``embeddings`` table for each row whose id is divisible by ``every``."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = top_k(fixed_point(rows, SCALE), F.col("id") % every == 0, k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
