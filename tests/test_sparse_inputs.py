"""Jobs on altered copies of the tables: empty groups, unusual levels, very large keys, failing formulas."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from cardguard.operators import encode
from cardguard.operators.history import past_totals
from cardguard.plans import (distributions, evaluation, exploration, features, history, monitoring, profiling, quality, requests,
                             )
from conftest import TABLES, assert_matches_sql, duck


@pytest.fixture
def altered(data001, tmp_path):
    """Write a copy of the tables with some columns or rows changed by the given functions."""
    def write(**changes):
        for name in TABLES:
            table = pq.read_table(os.path.join(data001, f"{name}.parquet"))
            pq.write_table(changes.get(name, lambda t: t)(table), f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def with_column(name, make):
    return lambda t: t.set_column(t.column_names.index(name), t.schema.field(name), make(t[name]))


def test_profile_keeps_large_keys_apart(spark, altered):
    path = altered(card_txn=with_column("TransactionID", lambda c: pc.add(c, 2 ** 60)))
    rows = {r["column"]: r for r in profiling.column_profile(spark, path).collect()}
    want = len(set(pq.read_table(f"{path}/card_txn.parquet")["TransactionID"].to_pylist()))
    assert want in rows["TransactionID"].asDict().values()


def test_one_hot_levels_may_be_many_and_differ_in_case_only(spark, altered):
    odd = lambda c: pa.array(["visa", "Visa", "vi.sa", "v`x"][i % 4] if v else None for i, v in enumerate(c.to_pylist()))
    path = altered(card_txn=with_column("card4", odd))
    flags = {r["flag"] for r in features.one_hot_encode(spark, path).select("flag").distinct().collect()}
    assert {"card4_visa", "card4_Visa", "card4_vi.sa", "card4_v`x", "card4_nan"} <= flags
    txn = spark.read.parquet(f"{path}/card_txn.parquet").select("TransactionID", "card4")
    wide, names = features.one_hot_frame(txn, txn, ["card4"])
    assert wide.count() == txn.count() and set(names.values()) == {f for f in flags if f.startswith("card4")}
    many = spark.range(5_000).selectExpr("id", "cast(id as string) as c")
    assert encode.one_hot_rows(many.limit(3), many, ["c"], ["id"]).groupBy().sum("value").first()[0] == 3


def test_models_without_scores_have_rows(spark, altered):
    path = altered(model_scores=lambda t: t.filter(pc.equal(t["model"], "A")))
    rows = evaluation.confusion_matrix(spark, path).collect()
    assert {(r["model"], r["split"]) for r in rows} == {(m, s) for m in "AB" for s in ("train", "test")}
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == 0 for r in rows if r["model"] == "B")
    assert {r["model"] for r in evaluation.threshold_analysis(spark, path).collect()} == {"A", "B"}
    auc = {(r["model"], r["split"]): (r["rows"], r["positives"], r["auc"]) for r in evaluation.roc_auc(spark, path).collect()}
    assert len(auc) == 4 and auc["B", "train"] == auc["B", "test"] == (0, 0, None)
    sweep = [r for r in evaluation.threshold_sweep(spark, path).collect() if r["model"] == "B"]
    assert len(sweep) == 20 and all(r["tpr"] is None and r["fpr"] is None for r in sweep)
    cascade = evaluation.cascade_analysis(spark, path).collect()
    assert [(r["rows"], r["flagged_b"], r["auc_b"]) for r in cascade] == [(0, 0, None)]


def test_empty_text_is_a_distinct_value(spark, altered):
    blank = lambda c: pa.array(["" if i == 0 else v for i, v in enumerate(c.to_pylist())])
    path = altered(card_txn=with_column("ProductCD", blank))
    got = {r["column"]: r["approx_distinct"] for r in exploration.approx_distinct_counts(spark, path).collect()}
    assert got["ProductCD"] == len(set(pq.read_table(f"{path}/card_txn.parquet")["ProductCD"].to_pylist()))


def test_a_failing_formula_gives_null(spark, altered):
    strict = spark.conf.get("spark.sql.ansi.enabled")
    formula = lambda c: pa.array(["cast(value as int) + 1" if v else None for v in c.to_pylist()])
    path = altered(request_fields=with_column("encoded_func", formula))
    rows = requests.derive_fields(spark, path).collect()
    assert rows and any(r["result"] is None for r in rows)
    assert spark.conf.get("spark.sql.ansi.enabled") == strict


def test_error_rates_add_up(spark, data001):
    rates = monitoring.request_error_rates(spark, data001).collect()
    failing = sum(r["error"] is not None for r in requests.validate_requests(spark, data001).collect())
    assert sum(r["requests"] for r in rates) == failing > 0
    assert all(0 < r["share"] <= 1 and ":" not in r["kind"] for r in rates)


def test_sample_keeps_every_column(spark, data001, tmp_path):
    rows = exploration.sample_transactions(spark, data001, out_path=f"{tmp_path}/sample").count()
    written = spark.read.parquet(f"{tmp_path}/sample")
    assert written.count() == rows and len(written.columns) == 394


def test_density_of_a_class_without_rows(spark, altered):
    path = altered(card_txn=with_column("isFraud", lambda c: pc.multiply(c, 0)))
    rows = distributions.time_density_by_label(spark, path).collect()
    assert len(rows) == 300 and all((r["density"] is None) == (r["grp"] == "1") for r in rows)


def test_calibration_and_comparison_without_scores_or_frauds(spark, altered, tmp_path):
    test_only = {r[0] for r in exploration.time_split(spark, altered()).filter("split = 'test'").select("TransactionID").collect()}
    late = lambda t: t.filter(pc.or_(pc.equal(t["model"], "A"), pc.is_in(t["TransactionID"], pa.array(test_only))))
    path = altered(model_scores=late, card_txn=with_column("isFraud", lambda c: pc.multiply(c, 0)))
    rows = quality.calibrate_scores(spark, path, f"{tmp_path}/calibration").collect()
    assert {r["calibrated"] for r in rows if r["model"] == "A"} == {0.0}
    assert {r["calibrated"] for r in rows if r["model"] == "B"} == {None}
    got = quality.compare_models(spark, path).first()
    assert (got["frauds"], got["auc_a"], got["std_error"]) == (0, None, None) and got["others"] > 0
    assert quality.missed_fraud_segments(spark, path).count() == 0


def test_saved_calibration_is_a_rising_function_with_the_fraud_share_as_mean(spark, data001, tmp_path):
    quality.calibrate_scores(spark, data001, str(tmp_path))
    train = evaluation.scored_transactions(spark, data001).filter("split = 'train' and model = 'B'")
    rows = IsotonicRegressionModel.load(f"{tmp_path}/B").transform(train).orderBy("proba").collect()
    values = [r["calibrated"] for r in rows]
    assert values == sorted(values) and 0 <= values[0] <= values[-1] <= 1
    assert sum(values) == pytest.approx(sum(r["isFraud"] for r in rows))


def test_the_past_ends_before_the_same_second(spark):
    rows = [("a", 10, 1), ("a", 10, 2), ("a", 3_599, 4), ("a", 3_600, 8), ("a", 90_000, 16), ("b", 50, 32)]
    past = past_totals(spark.createDataFrame(rows, "key string, at long, x long"), ["key"], "at", ["x"])
    assert {(r["at"], r["x"]): r["past_x"] for r in past.collect()} == {
        (10, 1): 0, (10, 2): 0, (3_599, 4): 3, (3_600, 8): 7, (90_000, 16): 15, (50, 32): 0}


def test_one_shared_device_and_missing_cards(spark, altered):
    fixed = lambda name: lambda t: with_column(name, lambda c: pa.array(["same"] * len(c)))(t)
    def one_device(table):
        for name in ("DeviceType", "DeviceInfo", "id_30", "id_33"):
            table = fixed(name)(table)
        return with_column("id_31", lambda c: pa.nulls(len(c), c.type))(table)
    some_cards = lambda c: pa.array([v if v and int(v) % 3 else None for v in c.to_pylist()])
    path = altered(card_identity=one_device, card_txn=with_column("card1", some_cards))
    assert_matches_sql(history.device_sharing(spark, path), duck(path), history.DEVICE_SHARING_SQL)
    assert history.device_sharing(spark, path).agg({"other_cards": "max"}).first()[0] > 5
