"""Distribution jobs: a data-driven histogram of amounts and kernel densities of transaction time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.operators.clean import cap_column, fit_caps
from cardguard.operators.quantiles import exact_quantiles, long_values
from cardguard.operators.split import train_part
from cardguard.plans.common import dedup_sql, split_sql, split_transactions
from cardguard.sources.tables import LABEL, TIME, transactions

# Most bins a data-driven histogram may use.
MAX_BINS = 50
# Points of the density grid.
GRID_POINTS = 100
SECONDS_PER_DAY = 86400.0


def equal_width_bin(x: Column, lo: float, width: float, k: int) -> Column:
    """Bin i holds ``lo + i*w <= x < lo + (i+1)*w``; the maximum falls in the last bin."""
    if width <= 0:
        return F.lit(0)
    b = F.floor((x - F.lit(lo)) / F.lit(width))
    b = (F.when(x < F.lit(lo) + b * F.lit(width), b - 1)
         .when(x >= F.lit(lo) + (b + 1) * F.lit(width), b + 1).otherwise(b))
    return F.greatest(F.lit(0), F.least(F.lit(k - 1), b)).cast("int")


def freedman_diaconis(n: int, lo: float, hi: float, q25: float, q75: float) -> tuple[int, float]:
    """Bin count (at most MAX_BINS) and width from the Freedman-Diaconis rule."""
    h = 2 * (q75 - q25) * n ** (-1 / 3) if n > 0 else 0.0
    span = hi - lo
    k = 1 if h == 0 or span == 0 else min(MAX_BINS, math.ceil(span / h))
    return k, span / k


def histogram_by_class(values: DataFrame, value: str, label: str) -> DataFrame:
    """Equal-width density histogram per class, with bins chosen from all values; empty bins included."""
    stats = values.agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if not stats["n"]:
        return values.sparkSession.createDataFrame([], f"{label} bigint, bin int, lower double, upper double, "
                                                       "rows bigint, density double")
    quartiles = exact_quantiles(long_values(values, [value]), [0.25, 0.75])[value]
    k, w = freedman_diaconis(stats["n"], stats["lo"], stats["hi"], *quartiles)
    lo = stats["lo"]
    binned = values.select(label, equal_width_bin(F.col(value), lo, w, k).alias("bin"))
    counts = binned.groupBy(label, "bin").agg(F.count(F.lit(1)).alias("rows"))
    classes = binned.groupBy(label).agg(F.count(F.lit(1)).alias("class_rows"))
    grid = classes.select(label, "class_rows", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bin"))
    out = grid.join(counts, [label, "bin"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    i = F.col("bin").cast("double")
    density = F.col("rows") / (F.col("class_rows") * F.lit(w)) if w > 0 else F.lit(None).cast("double")
    return out.select(label, F.col("bin").cast("int"), (F.lit(lo) + i * F.lit(w)).alias("lower"),
                      (F.lit(lo) + (i + 1) * F.lit(w)).alias("upper"), "rows", density.alias("density"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of capped train amounts for each class, with a Freedman-Diaconis bin count."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, "TransactionAmt"])
    train = train_part(txn, boundary)
    cap = fit_caps(train, {"TransactionAmt": 30000.0})["TransactionAmt"]
    values = train.select(LABEL, cap_column("TransactionAmt", cap).alias("a"))
    return histogram_by_class(values, "a", LABEL)


AMOUNT_HISTOGRAM_SQL = f"""
WITH t AS (SELECT * FROM ({split_sql(['isFraud', 'TransactionAmt'])}) WHERE split = 'train'),
c AS (SELECT max(TransactionAmt) FILTER (WHERE TransactionAmt < 30000) AS cap FROM t),
a AS (SELECT isFraud, CASE WHEN TransactionAmt > cap THEN cap ELSE TransactionAmt END AS a FROM t, c),
s AS (SELECT count(a) AS n, min(a) AS lo, max(a) AS hi,
             2 * (quantile_cont(a, 0.75) - quantile_cont(a, 0.25)) * pow(count(a), -1 / 3) AS h FROM a),
k AS (SELECT *, CASE WHEN h = 0 OR hi - lo = 0 THEN 1 ELSE least({MAX_BINS}, ceil((hi - lo) / h)) END AS k FROM s),
kw AS (SELECT *, (hi - lo) / k AS w FROM k),
b0 AS (SELECT a.isFraud, a.a, kw.lo, kw.w, kw.k, CASE WHEN kw.w > 0 THEN floor((a.a - kw.lo) / kw.w) ELSE 0 END AS b
       FROM a, kw),
b1 AS (SELECT isFraud, CAST(greatest(0, least(k - 1, CASE WHEN w > 0 AND a < lo + b * w THEN b - 1
                                                    WHEN w > 0 AND a >= lo + (b + 1) * w THEN b + 1 ELSE b END))
                            AS INTEGER) AS bin FROM b0),
cnt AS (SELECT isFraud, bin, count(*) AS rows FROM b1 GROUP BY ALL),
cls AS (SELECT isFraud, count(*) AS class_rows FROM b1 GROUP BY ALL),
g AS (SELECT cls.isFraud, cls.class_rows, CAST(unnest(range(0, CAST(kw.k AS BIGINT))) AS INTEGER) AS bin FROM cls, kw)
SELECT g.isFraud, g.bin, kw.lo + g.bin * kw.w AS lower, kw.lo + (g.bin + 1) * kw.w AS upper,
       coalesce(cnt.rows, 0) AS rows, CASE WHEN kw.w > 0 THEN coalesce(cnt.rows, 0) / (g.class_rows * kw.w) END AS density
FROM g JOIN kw ON true LEFT JOIN cnt USING (isFraud, bin)
"""


def time_density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of transaction time in days, overall and per class, on a 100-point grid.

    Rows are first reduced to counts per distinct (time, class); each group's
    density at all grid points is then one aggregation of 100 sums. A class without
    transactions has its points too, without a density.
    """
    txn = transactions(spark, data_dir, [TIME, LABEL])
    counts = txn.groupBy(TIME, LABEL).agg(F.count(F.lit(1)).alias("cnt")).select(
        (F.col(TIME) / F.lit(SECONDS_PER_DAY)).alias("x"), F.col(LABEL).cast("string").alias("grp"), "cnt")
    both = counts.unionByName(counts.withColumn("grp", F.lit("all")))
    # count, mean and sample std per group from weighted moments (three groups)
    moments = both.groupBy("grp").agg(F.sum("cnt").alias("n"), F.sum(F.col("cnt") * F.col("x")).alias("sx"),
                                      F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    stats = {}
    for r in moments:
        mean = r["sx"] / r["n"]
        stats[r["grp"]] = (r["n"], mean)
    dev = both.groupBy("grp").agg(*[F.sum(F.when(F.col("grp") == g, F.col("cnt") * (F.col("x") - F.lit(m)) ** 2))
                                    .alias(f"ss_{i}") for i, (g, (_, m)) in enumerate(stats.items())]).collect()
    ss = {}
    for r in dev:
        for i, g in enumerate(stats):
            if r[f"ss_{i}"] is not None:
                ss[g] = r[f"ss_{i}"]
    lo = min(r["lo"] for r in moments) if moments else 0.0
    hi = max(r["hi"] for r in moments) if moments else 0.0
    grid = [lo + j * (hi - lo) / (GRID_POINTS - 1) for j in range(GRID_POINTS)]
    bw = {}
    for g, (n, _) in stats.items():
        s = math.sqrt(ss[g] / (n - 1)) if n >= 2 else 0.0
        bw[g] = s * n ** (-1 / 5) if n >= 2 and s > 0 else None
    b = F.lit(None).cast("double")
    for g, v in bw.items():
        if v is not None:
            b = F.when(F.col("grp") == g, F.lit(v)).otherwise(b)
    sums = both.withColumn("b", b).groupBy("grp").agg(
        F.first("b").alias("b"), F.sum("cnt").alias("n"),
        *[F.sum(F.col("cnt") * F.exp(-0.5 * ((F.lit(t) - F.col("x")) / F.col("b")) ** 2)).alias(f"k{j}")
          for j, t in enumerate(grid)])
    norm = F.col("n") * F.col("b") * F.lit(math.sqrt(2 * math.pi))
    entries = [F.struct(F.lit(j).alias("point"), (F.col(f"k{j}") / norm).alias("density")) for j in range(GRID_POINTS)]
    found = sums.select("grp", F.inline(F.array(*entries)))
    points = spark.createDataFrame([(g, j, t if moments else None) for g in ("all", "0", "1") for j, t in enumerate(grid)],
                                   "grp string, point int, t double")
    return points.join(found, ["grp", "point"], "left")


TIME_DENSITY_BY_LABEL_SQL = f"""
WITH t AS ({dedup_sql(['TransactionDT', 'isFraud'])}),
x AS (SELECT TransactionDT / 86400.0 AS x, CAST(isFraud AS VARCHAR) AS grp FROM t
      UNION ALL SELECT TransactionDT / 86400.0, 'all' FROM t),
g AS (SELECT grp, count(*) AS n, stddev_samp(x) AS s FROM x GROUP BY grp),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
p AS (SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / {GRID_POINTS - 1} AS t
      FROM r, (SELECT unnest(range(0, {GRID_POINTS})) AS j)),
b AS (SELECT grp, n, CASE WHEN n >= 2 AND s > 0 THEN s * pow(n, -1 / 5) END AS bw FROM g)
SELECT c.grp, p.point, p.t, sum(exp(-0.5 * pow((p.t - x.x) / b.bw, 2))) / (b.n * b.bw * sqrt(2 * pi())) AS density
FROM (SELECT unnest(['all', '0', '1']) AS grp) c CROSS JOIN p LEFT JOIN b USING (grp) LEFT JOIN x USING (grp)
GROUP BY c.grp, p.point, p.t, b.n, b.bw
"""
