"""Plans that stay distributed and rows that stay whole, however large or wide the tables are."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cardguard.plans import drift, evaluation, monitoring
from cardguard.sources import tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def scored(tmp_path):
    """Eight transactions with two scores each."""
    ids = list(range(8))
    pq.write_table(pa.table({"TransactionID": ids, "isFraud": [0, 1] * 4, "TransactionDT": [i * 86_400 for i in ids]}),
                   f"{tmp_path}/card_txn.parquet")
    pq.write_table(pa.table({"TransactionID": ids * 2, "model": ["A"] * 8 + ["B"] * 8, "proba": [i / 10 for i in ids] * 2}),
                   f"{tmp_path}/model_scores.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [evaluation.scored_transactions, monitoring.weekly_score_drift])
def test_transactions_are_never_gathered_to_join_their_scores(spark, scored, job):
    df = job(spark, scored)
    assert "Broadcast" not in plan_of(df)
    assert df.count() == (16 if job is evaluation.scored_transactions else 4)


def test_copies_leave_a_wide_table_without_shuffling_its_rows(spark, tmp_path):
    """Keys 1 to 3 with copies of 1 and 3 in another file; a key may be missing."""
    def write(name, keys):
        pq.write_table(pa.table({"TransactionID": pa.array(keys, pa.int64()),
                                 **{f"c{i}": [f"{k} {i}" for k in keys] for i in range(tables.WIDE)}}), f"{tmp_path}/{name}.parquet")

    write("a", [1, 2, 3, 3, None])
    write("b", [1, 4, None])
    kept = tables.drop_copies(spark.read.parquet(str(tmp_path)))
    assert "Exchange hashpartitioning" not in plan_of(kept)
    assert sorted((r[0] or 0, r["c5"]) for r in kept.collect()) == [(0, "None 5"), *((k, f"{k} 5") for k in (1, 2, 3, 4))]


def test_drift_counts_each_value_by_period(spark):
    rows = [("train", 1, 2.0, "a"), ("test", 1, float("inf"), "a"), ("test", 2, float("nan"), None), ("train", 1, -0.0, "b")]
    counts = drift.value_counts_by_split(spark.createDataFrame(rows, "split string, k int, x double, t string"), ["k", "x", "t"])
    assert "Generate" not in plan_of(counts)
    assert sorted(tuple(r) for r in counts.select("column", F.coalesce("s", F.col("d").cast("string")), "train", "test").collect()) == [
        ("k", "1.0", 2, 1), ("k", "2.0", 0, 1), ("t", "a", 1, 1), ("t", "b", 1, 0),
        ("x", "0.0", 1, 0), ("x", "2.0", 1, 0), ("x", "8.0E307", 0, 1)]
