"""Top-k search against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardguard.llm import vector_search
from cardguard.llm.vector_search import nearest_embeddings, top_k


def brute_force(rows, asked, k):
    found = set()
    for q, query in rows:
        if asked(q):
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != q and len(v) == len(query))
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("spread", [3, 400])
def test_equals_scoring_all_pairs(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-300, 300, (6, 5))
    rows = [(i, (centres[rng.integers(6)] + rng.integers(-spread, spread, 5)).tolist()) for i in range(1200)]
    rows += [(2000 + i, rows[7][1]) for i in range(400)] + [(3000 + i, [i, 1]) for i in range(30)] + [(4000, [0] * 5)]
    table = spark.createDataFrame(rows, "id long, vector array<bigint>")
    found = top_k(table, F.col("id") % 50 == 0, k=7, tree_rows=150, sample_rows=60, query_rows=10)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, lambda q: q % 50 == 0, 7)


def test_stored_distances_save_computations():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(c, 1, (400, 4)) for c in (0, 200, 400, 600)]).round()
    space = vector_search.Space((vectors ** 2).sum(1).max())
    pages = dict(enumerate(vector_search.build_tree(vectors, space, page=16)))
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    for page in pages.values():
        page["vectors"] = page["vectors"].view(Counted)
    query = vectors[-1]
    best = vector_search.search(pages, [[i] for i in range(len(vectors))], -1, query, space, 5, -np.inf)
    expected = sorted(zip((-(vectors @ query)).tolist(), range(len(vectors))))[:5]
    assert best == expected and sum(scored) < len(vectors) / 2


def test_odd_vectors_and_columns(spark, tmp_path):
    rows = [(0, [0.5, 0.25], 1, "a"), (1, [1.0, 1.0], 1, "b"), (2, None, 1, "c"), (3, [1.0, None], None, "d"), (4, [float("nan"), 1.0], 1, "e"),
            (5, [float("inf"), 1.0], 1, "f"), (6, [1.0, 1.0], 2, "g"), (7, [-0.0001, 0.0], 2, "h"), (100, [0.0, 0.0], 2, "i"), (None, [9.0, 9.0], 1, "j")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id string")
    table.union(table.where("vec_id = 6")).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {tuple(r) for r in nearest_embeddings(spark, str(tmp_path)).collect()}
    one = 512 * 1024 + 256 * 1024
    assert found == {(0, 1, 1, one), (0, 2, 6, one), (0, 3, 100, 0), (0, 4, 7, -512),
                     (100, 1, 0, 0), (100, 2, 1, 0), (100, 3, 6, 0), (100, 4, 7, 0)}
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert nearest_embeddings(spark, f"{tmp_path}/none").count() == 0
