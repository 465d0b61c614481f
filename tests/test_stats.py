import math

import numpy as np
from cardguard.operators.sample import sample_by_key


def _brute_r(a, b):
    m = ~np.isnan(a) & ~np.isnan(b)
    if m.sum() < 2 or np.std(a[m]) == 0 or np.std(b[m]) == 0:
        return m.sum(), None
    return m.sum(), float(np.corrcoef(a[m], b[m])[0, 1])


def test_sample_is_repeatable_and_sized(spark):
    df = spark.range(20000).withColumnRenamed("id", "TransactionID")
    a = {r[0] for r in sample_by_key(df, "TransactionID", 0.2, 42).collect()}
    b = {r[0] for r in sample_by_key(df.repartition(7), "TransactionID", 0.2, 42).collect()}
    assert a == b
    n = 20000
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_sketched_distinct_counts_within_five_percent(spark, data01, duck01):
    from cardguard.plans import exploration

    got = {r.column: r.approx_distinct for r in exploration.approx_distinct_counts(spark, data01).collect()}
    assert set(got) == set(exploration.APPROX_COLUMNS)
    for c, v in got.items():
        exact = duck01.sql(f'SELECT count(DISTINCT "{c}") FROM (SELECT DISTINCT * FROM card_txn)').fetchall()[0][0]
        assert abs(v - exact) <= 0.05 * exact, (c, v, exact)


def test_sketched_quantiles_within_rank_error(spark, data01):
    from cardguard.plans import exploration

    amounts = sorted(r[0] for r in spark.read.parquet(f"{data01}/card_txn.parquet")
                     .dropDuplicates(["TransactionID"]).select("TransactionAmt").collect())
    n = len(amounts)
    for r in exploration.approx_amount_quantiles(spark, data01).collect():
        below = sum(1 for a in amounts if a < r.value)
        at_or_below = sum(1 for a in amounts if a <= r.value)
        assert below <= (r.p / 100 + 0.005) * n and at_or_below >= (r.p / 100 - 0.005) * n
