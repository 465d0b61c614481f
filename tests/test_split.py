from pyspark.sql import functions as F

from cardguard.operators.split import fit_time_split, kth_row, with_split
from conftest import assert_matches_sql, duck
from cardguard.plans import exploration


def test_ten_rows_give_seven_train(spark):
    df = spark.createDataFrame([(i, 100 + i % 3) for i in range(10)], "TransactionID long, TransactionDT long")
    b = fit_time_split(df)
    out = with_split(df, b)
    assert out.filter("split = 'train'").count() == 7
    # every train row precedes every test row in (time, key) order
    rows = sorted(out.collect(), key=lambda r: (r.TransactionDT, r.TransactionID))
    assert [r.split for r in rows] == ["train"] * 7 + ["test"] * 3


def test_split_matches_row_number_with_ties_and_wide_keys(spark):
    # equal times on many rows and keys spread over the whole 64-bit range
    data = [(((i * 7919) % 1000003) * 9_000_000_000_000 - 4_000_000_000_000_000_000, i % 5) for i in range(5000)]
    df = spark.createDataFrame(data, "TransactionID long, TransactionDT long")
    for n_buckets in (64, 4096):
        for k in (1, 2500, 3750, 5000):
            got = kth_row(df, ["TransactionDT", "TransactionID"], k, buckets=n_buckets)
            want = sorted((t, i) for i, t in data)[k - 1]
            assert got == want


def test_empty_and_single_row(spark):
    one = spark.createDataFrame([(1, 5)], "TransactionID long, TransactionDT long")
    b = fit_time_split(one)
    assert b.train_rows == 0
    assert with_split(one, b).first().split == "test"


def test_product_fraud_rate_train_matches_sql(spark, data01, duck01):
    df = exploration.product_fraud_rate_train(spark, data01)
    assert_matches_sql(df, duck01, exploration.PRODUCT_FRAUD_RATE_TRAIN_SQL)
