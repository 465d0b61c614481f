"""Jobs over logged model scores: decisions, confusion counts, reports, ROC analysis and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.operators import evaluate as ev
from cardguard.plans.common import dedup_sql, split_sql, split_transactions
from cardguard.sources.tables import KEY, LABEL, model_scores, transactions

# Offline decision thresholds per logged model (a score at or above flags).
OFFLINE_THRESHOLDS = {"A": 0.17607044, "B": 0.18}
# Served threshold: a probability strictly above it flags.
SERVED_THRESHOLD = 0.5
# Model A's cut below which the cascade asks model B.
CASCADE_THRESHOLD = 0.18
# The fixed grid of thresholds for sweeps.
GRID = [i / 10 for i in range(10)]


def _threshold_of(model: F.Column) -> F.Column:
    out = F.lit(None).cast("double")
    for m, t in OFFLINE_THRESHOLDS.items():
        out = F.when(model == F.lit(m), F.lit(t)).otherwise(out)
    return out


def _every_group(counts: DataFrame, splits: list[str] | None = None) -> DataFrame:
    """Counts with a row for every model (and split), 0 where it has no scores."""
    rows = [(m, s) for m in OFFLINE_THRESHOLDS for s in splits or [""]]
    grid = counts.sparkSession.createDataFrame(rows, "model string, split string")
    keys = ["model", "split"] if splits else ["model"]
    whole = [c for c in ("tp", "fp", "tn", "fn", "rows", "positives") if c in counts.columns]
    return grid.select(*keys).join(counts, keys, "left").na.fill(0, whole)


def scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores joined to their transaction: TransactionID, model, proba, TransactionDT, isFraud, split.

    A few columns of a wide table look small to Spark, which would then gather all transactions
    in the driver to broadcast them; the merge hint keeps both sides distributed.
    """
    txn, _ = split_transactions(spark, data_dir, [LABEL])
    return model_scores(spark, data_dir).join(txn.hint("merge"), KEY, "inner")


SCORED_SQL = (f"SELECT s.TransactionID, s.model, s.proba, t.isFraud, t.split FROM "
              f"(SELECT DISTINCT TransactionID, model, proba FROM model_scores WHERE proba IS NOT NULL "
              f"AND NOT isnan(proba)) s JOIN ({split_sql(['isFraud'])}) t USING (TransactionID)")


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored transaction's label and key fields with both logged probabilities and decisions."""
    scores = model_scores(spark, data_dir)
    wide = scores.groupBy(KEY).agg(F.max(F.when(F.col("model") == "A", F.col("proba"))).alias("proba_a"),
                                   F.max(F.when(F.col("model") == "B", F.col("proba"))).alias("proba_b"))
    wide = wide.filter(F.col("proba_a").isNotNull() | F.col("proba_b").isNotNull())
    txn = transactions(spark, data_dir, [LABEL, "TransactionAmt", "ProductCD"])
    joined = txn.hint("merge").join(wide, KEY, "inner")

    def pred(c):
        return F.when(F.col(c).isNotNull(), (F.col(c) > SERVED_THRESHOLD).cast("int"))

    return joined.select(KEY, LABEL, "TransactionAmt", "ProductCD", "proba_a", "proba_b",
                         pred("proba_a").alias("pred_a"), pred("proba_b").alias("pred_b"))


_SCORES_SQL = ("(SELECT DISTINCT TransactionID, model, proba FROM model_scores "
               "WHERE proba IS NOT NULL AND NOT isnan(proba))")

ATTACH_SCORES_SQL = f"""
WITH s AS (SELECT TransactionID, max(proba) FILTER (WHERE model = 'A') AS proba_a,
                  max(proba) FILTER (WHERE model = 'B') AS proba_b FROM {_SCORES_SQL} GROUP BY TransactionID)
SELECT t.TransactionID, t.isFraud, t.TransactionAmt, t.ProductCD, s.proba_a, s.proba_b,
       CAST(CASE WHEN proba_a IS NOT NULL THEN proba_a > 0.5 END AS INTEGER) AS pred_a,
       CAST(CASE WHEN proba_b IS NOT NULL THEN proba_b > 0.5 END AS INTEGER) AS pred_b
FROM ({dedup_sql(['isFraud', 'TransactionAmt', 'ProductCD'])}) t JOIN s USING (TransactionID)
"""


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive and strict 0/1 decisions of each logged score at its model's offline threshold."""
    scores = model_scores(spark, data_dir)
    t = _threshold_of(F.col("model"))
    return scores.select(KEY, "model", t.alias("threshold"),
                         (F.col("proba") >= t).cast("int").alias("flag_inclusive"),
                         (F.col("proba") > t).cast("int").alias("flag_strict"))


APPLY_THRESHOLD_SQL = f"""
WITH s AS (SELECT *, CASE model WHEN 'A' THEN CAST(0.17607044 AS DOUBLE) WHEN 'B' THEN CAST(0.18 AS DOUBLE) END AS threshold FROM {_SCORES_SQL})
SELECT TransactionID, model, threshold, CAST(proba >= threshold AS INTEGER) AS flag_inclusive,
       CAST(proba > threshold AS INTEGER) AS flag_strict FROM s
"""


def both_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions scored by both models: TransactionID and the probabilities ``a`` and ``b``."""
    wide = model_scores(spark, data_dir).groupBy(KEY).agg(
        F.max(F.when(F.col("model") == "A", F.col("proba"))).alias("a"),
        F.max(F.when(F.col("model") == "B", F.col("proba"))).alias("b"))
    return wide.filter(F.col("a").isNotNull() & F.col("b").isNotNull())


def cascade_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """FRAUD when either model's logged probability is above 0.5, else NOT-FRAUD, for transactions with both."""
    return both_scores(spark, data_dir).select(KEY, cascade_result(F.col("a"), F.col("b")).alias("result"))


def cascade_result(a: F.Column, b: F.Column, ta: float = SERVED_THRESHOLD, tb: float = SERVED_THRESHOLD) -> F.Column:
    """'FRAUD' when A is above its threshold or B above its own, else 'NOT-FRAUD'."""
    return F.when((a > F.lit(ta)) | (b > F.lit(tb)), F.lit("FRAUD")).otherwise(F.lit("NOT-FRAUD"))


CASCADE_DECISION_SQL = f"""
WITH s AS (SELECT TransactionID, max(proba) FILTER (WHERE model = 'A') AS a,
                  max(proba) FILTER (WHERE model = 'B') AS b FROM {_SCORES_SQL} GROUP BY TransactionID)
SELECT TransactionID, CASE WHEN a > 0.5 OR b > 0.5 THEN 'FRAUD' ELSE 'NOT-FRAUD' END AS result
FROM s WHERE a IS NOT NULL AND b IS NOT NULL
"""


def _offline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_transactions(spark, data_dir)
    flag = (F.col("proba") >= _threshold_of(F.col("model"))).cast("int")
    return _every_group(ev.confusion_counts(scored, ["model", "split"], LABEL, flag), ["train", "test"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, rates and decision AUC per model and split at the offline thresholds."""
    return ev.with_rates(_offline_counts(spark, data_dir)).select(
        "model", "split", "tp", "fp", "tn", "fn", "tpr", "fpr", "decision_auc")


_COUNTS_SQL = f"""
WITH s AS ({SCORED_SQL}),
f AS (SELECT *, proba >= CASE model WHEN 'A' THEN CAST(0.17607044 AS DOUBLE) WHEN 'B' THEN CAST(0.18 AS DOUBLE) END AS flag FROM s),
c AS (SELECT model, split, count(*) FILTER (WHERE isFraud = 1 AND flag) AS tp,
             count(*) FILTER (WHERE isFraud <> 1 AND flag) AS fp,
             count(*) FILTER (WHERE isFraud <> 1 AND NOT flag) AS tn,
             count(*) FILTER (WHERE isFraud = 1 AND NOT flag) AS fn FROM f GROUP BY ALL)
"""

CONFUSION_MATRIX_SQL = _COUNTS_SQL + """
, r AS (SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS tpr,
               CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr FROM c)
SELECT *, (tpr + 1 - fpr) / 2 AS decision_auc FROM r
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with accuracy and averages, per model and split."""
    return ev.classification_report(_offline_counts(spark, data_dir), ["model", "split"])


CLASSIFICATION_REPORT_SQL = _COUNTS_SQL + """
, m AS (SELECT model, split, CAST(tp AS DOUBLE) AS tp, CAST(fp AS DOUBLE) AS fp, CAST(tn AS DOUBLE) AS tn,
               CAST(fn AS DOUBLE) AS fn FROM c),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             tp + fn AS s1, tn + fp AS s0, tp + fp + tn + fn AS tot FROM m),
q AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
             CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM p)
SELECT model, split, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM q
UNION ALL SELECT model, split, '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM q
UNION ALL SELECT model, split, 'accuracy', NULL, NULL, CASE WHEN tot > 0 THEN (tp + tn) / tot ELSE 0 END,
          CAST(tot AS BIGINT) FROM q
UNION ALL SELECT model, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(tot AS BIGINT) FROM q
UNION ALL SELECT model, split, 'weighted avg',
          CASE WHEN tot > 0 THEN (p0 * s0 + p1 * s1) / tot ELSE 0 END,
          CASE WHEN tot > 0 THEN (r0 * s0 + r1 * s1) / tot ELSE 0 END,
          CASE WHEN tot > 0 THEN (f1_0 * s0 + f1_1 * s1) / tot ELSE 0 END, CAST(tot AS BIGINT) FROM q
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's logged scores, train and test side by side."""
    found = ev.roc_auc(scored_transactions(spark, data_dir), ["model", "split"], LABEL, "proba")
    return _every_group(found, ["train", "test"])


def _auc_sql(src: str, group: str) -> str:
    return f"""
g AS (SELECT {group}, proba, count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud <> 1) AS neg
      FROM {src} GROUP BY ALL),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY proba
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
auc AS (SELECT {group}, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
        FROM w GROUP BY ALL)"""


ROC_AUC_SQL = f"WITH s AS ({SCORED_SQL}), {_auc_sql('s', 'model, split')} SELECT * FROM auc"


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each model's train scores: (0, 0), then one per distinct score, descending."""
    scored = scored_transactions(spark, data_dir).filter(F.col("split") == "train")
    pts = ev.roc_points(scored, ["model"], LABEL, "proba")
    curve = pts.select("model", "point", "threshold",
                       F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                       F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))
    origin = scored.select("model").distinct().select(
        "model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


ROC_CURVE_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_SQL}) WHERE split = 'train'),
g AS (SELECT model, proba, count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud <> 1) AS neg
      FROM s GROUP BY ALL),
w AS (SELECT model, proba, sum(pos) OVER (PARTITION BY model ORDER BY proba DESC) AS tp,
             sum(neg) OVER (PARTITION BY model ORDER BY proba DESC) AS fp,
             row_number() OVER (PARTITION BY model ORDER BY proba DESC) AS point,
             sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N FROM g)
SELECT model, CAST(point AS INTEGER) AS point, proba AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 THEN tp / P END AS tpr FROM w
UNION ALL SELECT DISTINCT model, 0, NULL, 0.0, 0.0 FROM s
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """TPR and FPR of each model and split at the fixed thresholds 0, 0.1, ..., 0.9."""
    counts = ev.sweep_counts(scored_transactions(spark, data_dir), ["model", "split"], LABEL, "proba", GRID)
    grid = spark.createDataFrame([(m, s, t) for m in OFFLINE_THRESHOLDS for s in ("train", "test") for t in GRID],
                                 "model string, split string, threshold double")
    counts = grid.join(counts, ["model", "split", "threshold"], "left")
    return counts.select("model", "split", "threshold",
                         F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
                         F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"))


_GRID_SQL = "(SELECT unnest(CAST([" + ", ".join(repr(t) for t in GRID) + "] AS DOUBLE[])) AS threshold)"

THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({SCORED_SQL}),
c AS (SELECT model, split, threshold, count(*) FILTER (WHERE isFraud = 1 AND proba >= threshold) AS tp,
             count(*) FILTER (WHERE isFraud <> 1 AND proba >= threshold) AS fp,
             count(*) FILTER (WHERE isFraud = 1) AS P, count(*) FILTER (WHERE isFraud <> 1) AS N
      FROM s, {_GRID_SQL} GROUP BY ALL)
SELECT model, split, threshold, CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr FROM c
"""


def _best_thresholds(train: DataFrame) -> DataFrame:
    grid = ev.best_by_youden(ev.sweep_counts(train, ["model"], LABEL, "proba", GRID), ["model"], prefer_high=False)
    curve = ev.best_by_youden(ev.roc_points(train, ["model"], LABEL, "proba"), ["model"], prefer_high=True)
    return (grid.select("model", F.col("threshold").alias("grid_threshold"), F.col("j").alias("grid_j"))
            .join(curve.select("model", F.col("threshold").alias("curve_threshold"), F.col("j").alias("curve_j")),
                  "model", "full"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's threshold maximising TPR - FPR on train, on the fixed grid and on the full curve."""
    train = scored_transactions(spark, data_dir).filter(F.col("split") == "train")
    return _every_group(_best_thresholds(train)).select("model", "grid_threshold", "grid_j", "curve_threshold", "curve_j")


_BEST_SQL = f"""
t AS (SELECT * FROM s WHERE split = 'train'),
cls AS (SELECT model, count(*) FILTER (WHERE isFraud = 1) AS P, count(*) FILTER (WHERE isFraud <> 1) AS N
        FROM t GROUP BY model),
gc AS (SELECT model, threshold, count(*) FILTER (WHERE isFraud = 1 AND proba >= threshold) AS tp,
              count(*) FILTER (WHERE isFraud <> 1 AND proba >= threshold) AS fp FROM t, {_GRID_SQL} GROUP BY ALL),
gb AS (SELECT gc.model, arg_max(threshold, (CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P, -threshold)) AS gt,
              max_by(tp / P - fp / N, (CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P, -threshold)) AS gj
       FROM gc JOIN cls USING (model) WHERE P > 0 AND N > 0 GROUP BY gc.model),
cg AS (SELECT model, proba, count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud <> 1) AS neg
       FROM t GROUP BY ALL),
cw AS (SELECT model, proba, sum(pos) OVER (PARTITION BY model ORDER BY proba DESC) AS tp,
              sum(neg) OVER (PARTITION BY model ORDER BY proba DESC) AS fp FROM cg),
cb AS (SELECT cw.model, arg_max(proba, (CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P, proba)) AS ct,
              max_by(tp / P - fp / N, (CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P, proba)) AS cj
       FROM cw JOIN cls USING (model) WHERE P > 0 AND N > 0 GROUP BY cw.model),
best AS (SELECT cls.model, gb.gt AS grid_threshold, gb.gj AS grid_j, cb.ct AS curve_threshold, cb.cj AS curve_j
         FROM cls LEFT JOIN gb USING (model) LEFT JOIN cb USING (model))"""

BEST_THRESHOLD_SQL = f"WITH s AS ({SCORED_SQL}), {_BEST_SQL} SELECT * FROM best"


def threshold_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: train AUC, best grid and curve thresholds, and test counts at the offline threshold."""
    scored = scored_transactions(spark, data_dir)
    train = scored.filter(F.col("split") == "train")
    test = scored.filter(F.col("split") == "test")
    auc = ev.roc_auc(train, ["model"], LABEL, "proba").select("model", F.col("auc").alias("auc_train"))
    best = _best_thresholds(train)
    flag = (F.col("proba") >= _threshold_of(F.col("model"))).cast("int")
    counts = ev.confusion_counts(test, ["model"], LABEL, flag).select(
        "model", *[F.col(c).alias(f"test_{c}") for c in ["tp", "fp", "tn", "fn"]])
    return (_every_group(auc).join(best, "model", "left").join(counts, "model", "left")
            .select("model", "auc_train", "grid_threshold", "curve_threshold",
                    _threshold_of(F.col("model")).alias("applied_threshold"),
                    *[F.coalesce(F.col(f"test_{c}"), F.lit(0)).cast("long").alias(f"test_{c}")
                      for c in ["tp", "fp", "tn", "fn"]]))


THRESHOLD_ANALYSIS_SQL = f"""
WITH s AS ({SCORED_SQL}), {_BEST_SQL}, {_auc_sql("t", "model")},
te AS (SELECT model, count(*) FILTER (WHERE isFraud = 1 AND flag) AS tp,
              count(*) FILTER (WHERE isFraud <> 1 AND flag) AS fp,
              count(*) FILTER (WHERE isFraud <> 1 AND NOT flag) AS tn,
              count(*) FILTER (WHERE isFraud = 1 AND NOT flag) AS fn
       FROM (SELECT *, proba >= CASE model WHEN 'A' THEN CAST(0.17607044 AS DOUBLE) WHEN 'B' THEN CAST(0.18 AS DOUBLE) END AS flag FROM s
             WHERE split = 'test') GROUP BY model)
SELECT best.model, auc.auc AS auc_train, grid_threshold, curve_threshold,
       CASE best.model WHEN 'A' THEN CAST(0.17607044 AS DOUBLE) WHEN 'B' THEN CAST(0.18 AS DOUBLE) END AS applied_threshold,
       coalesce(te.tp, 0) AS test_tp, coalesce(te.fp, 0) AS test_fp, coalesce(te.tn, 0) AS test_tn,
       coalesce(te.fn, 0) AS test_fn
FROM best LEFT JOIN auc USING (model) LEFT JOIN te USING (model)
"""


def cascade_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """What model B adds on train transactions model A does not flag at 0.18."""
    scored = scored_transactions(spark, data_dir).filter(F.col("split") == "train")
    wide = scored.groupBy(KEY, LABEL).agg(F.max(F.when(F.col("model") == "A", F.col("proba"))).alias("a"),
                                          F.max(F.when(F.col("model") == "B", F.col("proba"))).alias("b"))
    rest = wide.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") <= CASCADE_THRESHOLD))
    rest = rest.withColumn("g", F.lit("all"))
    one = spark.createDataFrame([("all",)], "g string")  # a row also when nothing qualifies
    auc = ev.roc_auc(rest, ["g"], LABEL, "b")
    flag = (F.col("b") > CASCADE_THRESHOLD).cast("int")
    counts = ev.confusion_counts(rest, ["g"], LABEL, flag)
    found = one.join(auc, "g", "left").join(counts, "g", "left").na.fill(0, ["rows", "positives", "tp", "fp", "tn", "fn"])
    return (found.select(
        F.col("rows").cast("long"), F.col("positives").cast("long"), F.col("auc").alias("auc_b"),
        (F.col("tp") + F.col("fp")).alias("flagged_b"), "tp", "fp", "tn", "fn"))


CASCADE_ANALYSIS_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_SQL}) WHERE split = 'train'),
wd AS (SELECT TransactionID, isFraud, max(proba) FILTER (WHERE model = 'A') AS a,
             max(proba) FILTER (WHERE model = 'B') AS proba FROM s GROUP BY ALL),
r AS (SELECT *, 'all' AS g FROM wd WHERE a IS NOT NULL AND proba IS NOT NULL AND a <= 0.18),
{_auc_sql("r", "g")}
SELECT auc.rows, auc.positives, auc.auc AS auc_b,
       (SELECT count(*) FROM r WHERE proba > 0.18) AS flagged_b,
       (SELECT count(*) FROM r WHERE proba > 0.18 AND isFraud = 1) AS tp,
       (SELECT count(*) FROM r WHERE proba > 0.18 AND isFraud <> 1) AS fp,
       (SELECT count(*) FROM r WHERE proba <= 0.18 AND isFraud <> 1) AS tn,
       (SELECT count(*) FROM r WHERE proba <= 0.18 AND isFraud = 1) AS fn
FROM auc
"""
