"""How far the logged models can be trusted: calibration, a comparison of the two, and the fraud that both miss."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.operators.evaluate import running_totals
from cardguard.plans.common import split_transactions
from cardguard.plans.evaluation import SCORED_SQL, SERVED_THRESHOLD, both_scores, scored_transactions
from cardguard.session import save_table, work_path
from cardguard.sources.tables import KEY, LABEL, identity, raw_transactions

TRAITS = ["ProductCD", "card4", "card6", "addr2", "P_emaildomain", "R_emaildomain", "DeviceType"]


def fit_calibration(scores: DataFrame, label: str, score: str) -> IsotonicRegressionModel:
    """The never-falling function of the score that is nearest to the 0/1 label in squared differences.

    Rows with one score count as one point of their weight, so common scores cost nothing.
    """
    points = scores.groupBy(score).agg(F.avg(label).alias("rate"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol=score, labelCol="rate", weightCol="weight", predictionCol="calibrated").fit(points)


def calibrate_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each model's test scores as fraud probabilities, by a calibration learned on its train scores.

    Calibrations are saved as ``<model_path>/<model>``, to be loaded where new scores come in.
    """
    path = model_path or work_path(spark, "models/calibration", unique=True)
    finite = F.abs("proba") < float("inf")
    scored = save_table(scored_transactions(spark, data_dir).filter(finite), "scored")
    counts = scored.groupBy("model").agg(F.count_if(F.col("split") == "train").alias("train")).collect()  # a row per model
    parts = [scored.limit(0).select("model", KEY, "proba", F.lit(None).cast("double").alias("calibrated"))]
    for model, train in counts:
        own = scored.filter(F.col("model") == model)
        test = own.filter(F.col("split") == "test").select("model", KEY, "proba")
        if train:
            calibration = fit_calibration(own.filter(F.col("split") == "train"), LABEL, "proba")
            calibration.write().overwrite().save(f"{path}/{model}")
            parts.append(calibration.transform(test))
        else:
            parts.append(test.withColumn("calibrated", F.lit(None).cast("double")))
    return reduce(DataFrame.unionByName, parts)


# The fitted value at a score is the largest, over starts at or below it, of the smallest mean from that start to an end at or above it.
CALIBRATE_SCORES_SQL = f"""
WITH s AS ({SCORED_SQL}),
p AS (SELECT model, proba, count(*) AS w, sum(isFraud) AS y, row_number() OVER (PARTITION BY model ORDER BY proba) AS i
      FROM s WHERE split = 'train' GROUP BY model, proba),
c AS (SELECT *, sum(w) OVER o AS cw, sum(y) OVER o AS cy FROM p WINDOW o AS (PARTITION BY model ORDER BY i)),
m AS (SELECT a.model, a.i AS j, b.i AS k,
             min((b.cy - a.cy + a.y) / (b.cw - a.cw + a.w)) OVER (PARTITION BY a.model, a.i ORDER BY b.i DESC) AS low
      FROM c a JOIN c b ON a.model = b.model AND b.i >= a.i),
f AS (SELECT p.model, p.proba, v.value FROM p JOIN (SELECT model, k, max(low) AS value FROM m GROUP BY model, k) v
      ON p.model = v.model AND p.i = v.k),
t AS (SELECT * FROM s WHERE split = 'test'),
lo AS (SELECT t.model, t.TransactionID, t.proba, f.proba AS x, f.value FROM t ASOF LEFT JOIN f ON t.model = f.model AND t.proba >= f.proba),
hi AS (SELECT t.model, t.TransactionID, f.proba AS x, f.value FROM t ASOF LEFT JOIN f ON t.model = f.model AND t.proba <= f.proba)
SELECT lo.model, lo.TransactionID, lo.proba,
       CASE WHEN lo.x IS NULL THEN hi.value WHEN hi.x IS NULL OR hi.x = lo.x THEN lo.value
            ELSE lo.value + (hi.value - lo.value) * (lo.proba - lo.x) / (hi.x - lo.x) END AS calibrated
FROM lo JOIN hi USING (model, TransactionID)
"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' AUC on the same test transactions, and the standard error of their difference.

    A fraud's share is the part of the others that score below it, another transaction's the
    part of the frauds that score above it. The spread of the differences between the models'
    shares gives the error. Transactions with equal scores are counted together.
    """
    txn, _ = split_transactions(spark, data_dir, [LABEL])
    test = both_scores(spark, data_dir).join(txn.filter(F.col("split") == "test"), KEY)
    fraud = F.col(LABEL) == 1
    pairs = save_table(test.groupBy("a", "b").agg(F.count_if(fraud).alias("pos"), F.count_if(~fraud).alias("neg")), "score-pairs")
    p, n = pairs.agg(F.coalesce(F.sum("pos"), F.lit(0)), F.coalesce(F.sum("neg"), F.lit(0))).first()
    if not p or not n:
        null = F.lit(None).cast("double")
        return spark.range(1).select(F.lit(p).cast("long").alias("frauds"), F.lit(n).cast("long").alias("others"),
                                     *[null.alias(c) for c in ("auc_a", "auc_b", "difference", "std_error")])
    shares = pairs
    for m in ("a", "b"):
        cum = running_totals(pairs.groupBy(m).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")), [], m, ["pos", "neg"])
        below = (F.col("cum_neg") - F.col("neg") / 2) / n
        above = (p - F.col("cum_pos") + F.col("pos") / 2) / p
        shares = shares.join(cum.select(m, below.alias(f"fraud_{m}"), above.alias(f"other_{m}")), m)
    shares = save_table(shares, "score-shares")
    auc_a, auc_b = shares.agg(*[F.sum(F.col("pos") * F.col(f"fraud_{m}")) / p for m in ("a", "b")]).first()

    def spread(count: str, share: str, rows: int) -> F.Column:
        gap = F.col(f"{share}_b") - F.col(f"{share}_a") - (auc_b - auc_a)   # both classes' shares have the AUC as mean
        return F.sum(F.col(count) * gap * gap) / (rows - 1) / rows if rows > 1 else F.lit(None).cast("double")

    return shares.agg(F.sqrt(spread("pos", "fraud", p) + spread("neg", "other", n)).alias("std_error")).select(
        F.lit(p).cast("long").alias("frauds"), F.lit(n).cast("long").alias("others"), F.lit(auc_a).alias("auc_a"),
        F.lit(auc_b).alias("auc_b"), F.lit(auc_b - auc_a).alias("difference"), "std_error")


COMPARE_MODELS_SQL = f"""
WITH s AS ({SCORED_SQL}),
t AS (SELECT TransactionID, isFraud = 1 AS fraud, max(proba) FILTER (WHERE model = 'A') AS a, max(proba) FILTER (WHERE model = 'B') AS b
      FROM s WHERE split = 'test' GROUP BY ALL HAVING a IS NOT NULL AND b IS NOT NULL),
d AS (SELECT x.TransactionID, x.fraud,
             avg(CASE WHEN x.a = y.a THEN 0.5 WHEN (x.a > y.a) = x.fraud THEN 1.0 ELSE 0.0 END) AS a,
             avg(CASE WHEN x.b = y.b THEN 0.5 WHEN (x.b > y.b) = x.fraud THEN 1.0 ELSE 0.0 END) AS b
      FROM t x JOIN t y ON x.fraud <> y.fraud GROUP BY ALL)
SELECT (SELECT count(*) FROM t WHERE fraud) AS frauds, (SELECT count(*) FROM t WHERE NOT fraud) AS others,
       avg(a) FILTER (WHERE fraud) AS auc_a, avg(b) FILTER (WHERE fraud) AS auc_b,
       avg(b) FILTER (WHERE fraud) - avg(a) FILTER (WHERE fraud) AS difference,
       sqrt(var_samp(b - a) FILTER (WHERE fraud) / count(*) FILTER (WHERE fraud)
            + var_samp(b - a) FILTER (WHERE NOT fraud) / count(*) FILTER (WHERE NOT fraud)) AS std_error
FROM d
"""


def missed_fraud_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds, those that neither model flags, and the money lost, by one trait and by every two traits."""
    # Copies are equal, so frauds can be picked before copies collapse, and only they are shuffled.
    frauds = raw_transactions(spark, data_dir).filter(F.col(LABEL) == 1).select(
        KEY, "TransactionAmt", *TRAITS[:-1]).dropDuplicates([KEY])
    devices = identity(spark, data_dir).select(KEY, "DeviceType").dropDuplicates([KEY])
    missed = ((F.col("a") <= SERVED_THRESHOLD) & (F.col("b") <= SERVED_THRESHOLD)).cast("long")
    known = frauds.join(both_scores(spark, data_dir), KEY).join(devices, KEY, "left").select(
        "TransactionAmt", missed.alias("missed"), *[F.coalesce(c, F.lit("Missing")).alias(c) for c in TRAITS])

    def segment(first: str, second: str | None = None) -> F.Column:
        return F.struct(F.lit(first).alias("trait_1"), F.col(first).alias("value_1"), F.lit(second or "").alias("trait_2"),
                        (F.col(second) if second else F.lit("")).alias("value_2"))

    segments = [segment(t) for t in TRAITS] + [segment(*pair) for pair in combinations(TRAITS, 2)]
    return known.select("TransactionAmt", "missed", F.inline(F.array(*segments))).groupBy(
        "trait_1", "value_1", "trait_2", "value_2").agg(
        F.count("*").alias("frauds"), F.sum("missed").alias("missed"),
        F.sum(F.when(F.col("missed") == 1, F.col("TransactionAmt")).otherwise(0.0)).alias("missed_amount"))


_SEGMENTS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS trait_1, {t} AS value_1, '' AS trait_2, '' AS value_2, missed, TransactionAmt FROM f" for t in TRAITS]
    + [f"SELECT '{t}', {t}, '{u}', {u}, missed, TransactionAmt FROM f" for t, u in combinations(TRAITS, 2)])

MISSED_FRAUD_SEGMENTS_SQL = f"""
WITH s AS (SELECT TransactionID, max(proba) AS top FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)
           GROUP BY TransactionID HAVING count(DISTINCT model) = 2),
f AS (SELECT t.TransactionAmt, s.top <= 0.5 AS missed, {', '.join(f"coalesce({t}, 'Missing') AS {t}" for t in TRAITS)}
      FROM (SELECT DISTINCT TransactionID, TransactionAmt, {', '.join(TRAITS[:-1])} FROM card_txn WHERE isFraud = 1) t
      JOIN s USING (TransactionID) LEFT JOIN card_identity USING (TransactionID))
SELECT trait_1, value_1, trait_2, value_2, count(*) AS frauds, count(*) FILTER (WHERE missed) AS missed,
       coalesce(sum(TransactionAmt) FILTER (WHERE missed), 0) AS missed_amount
FROM ({_SEGMENTS_SQL}) GROUP BY ALL
"""
