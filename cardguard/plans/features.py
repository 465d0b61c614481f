"""Feature jobs: time parts, caps, code parsing, mail, browser and device features, encoders."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.functions import text as tx
from cardguard.functions.time import amount_fraction, hour, offset_to_timestamp, weekday
from cardguard.operators import encode as enc
from cardguard.operators.clean import cap_column, fit_caps, fit_means, fit_standardizer, impute_mean, standardized
from cardguard.operators.lookup import lookup
from cardguard.operators.split import train_part
from cardguard.plans.common import dedup_sql, split_sql, split_transactions
from cardguard.session import save_table, work_path
from cardguard.sources.lookups import write_lookups
from cardguard.sources.tables import (D_COLS, KEY, LABEL, M_COLS, TIME, email_domain_map, identity,
                                      transactions)

# Count limits for rare-value bucketing of card and address codes, in train rows.
CARD_LIMITS = {"card2": 200, "card3": 200, "card5": 200}
ADDR_LIMITS = {"addr1": 1000, "addr2": 50}
ADDR_COMBINED_LIMIT = 50
# Card types folded into 'debit'.
CARD_TYPE_REMAP = {"debit or credit": "debit", "charge card": "debit"}
# Upper bounds under which the largest train value becomes the cap.
CAP_BOUNDS = {"TransactionAmt": 30000.0, "dist1": 5500.0}
# Brands with fewer train identity rows than this become 'Others'.
DEVICE_MIN_ROWS = 500


# ------------------------------------------------------------------ stateless features

def transaction_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp, weekday, hour and the amount's cents fraction per transaction."""
    txn = transactions(spark, data_dir, [TIME, "TransactionAmt"])
    dt = offset_to_timestamp(TIME)
    return txn.select(KEY, dt.alias("DT"), weekday(dt).alias("weekday"), hour(dt).alias("hour"),
                      amount_fraction("TransactionAmt").alias("amount_fraction"))


TRANSACTION_TIME_FEATURES_SQL = f"""
WITH t AS ({dedup_sql(['TransactionDT', 'TransactionAmt'])}),
d AS (SELECT *, TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT) AS DT FROM t)
SELECT TransactionID, DT, CAST(isodow(DT) - 1 AS INTEGER) AS weekday, CAST(hour(DT) AS INTEGER) AS hour,
       CAST(trunc((TransactionAmt - trunc(TransactionAmt)) * 1000) AS INTEGER) AS amount_fraction
FROM d
"""

NUMERIC_CODE_COLUMNS = ["card1", "card2", "card3", "card5", "addr1", "addr2"]


def coerce_numeric_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and address codes held as text, read as finite numbers (unreadable text gives null)."""
    txn = transactions(spark, data_dir, NUMERIC_CODE_COLUMNS)
    return txn.select(KEY, *[tx.parse_decimal(c).alias(f"{c}_num") for c in NUMERIC_CODE_COLUMNS])


def _parse_sql(v: str) -> str:
    return (f"(CASE WHEN regexp_matches({v}, '{tx.DECIMAL_PATTERN}') AND "
            f"isfinite(TRY_CAST(trim({v}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) "
            f"THEN TRY_CAST(trim({v}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END)")


COERCE_NUMERIC_CODES_SQL = (f"SELECT TransactionID, "
                            + ", ".join(f"{_parse_sql(c)} AS {c}_num" for c in NUMERIC_CODE_COLUMNS)
                            + f" FROM ({dedup_sql(NUMERIC_CODE_COLUMNS)})")


def card_type_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the two rare card types into 'debit'."""
    txn = transactions(spark, data_dir, ["card6"])
    return txn.select(KEY, tx.remap_values("card6", CARD_TYPE_REMAP).alias("card6"))


CARD_TYPE_REMAP_SQL = f"""
SELECT TransactionID, CASE WHEN card6 IN ('debit or credit', 'charge card') THEN 'debit' ELSE card6 END AS card6
FROM ({dedup_sql(['card6'])})
"""


def email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail provider (exact domain match), domain suffix and a US-style flag."""
    txn = transactions(spark, data_dir, ["P_emaildomain", "R_emaildomain"])
    providers = email_domain_map(spark, data_dir)
    out = lookup(txn, "P_emaildomain", providers.withColumnRenamed("provider", "P_provider"), "domain",
                 ["P_provider"])
    out = lookup(out, "R_emaildomain", providers.withColumnRenamed("provider", "R_provider"), "domain",
                 ["R_provider"])
    return out.select(KEY, "P_provider", "R_provider",
                      tx.email_suffix("P_emaildomain").alias("P_suffix"),
                      tx.email_suffix("R_emaildomain").alias("R_suffix"),
                      tx.email_us_flag("P_emaildomain").alias("P_us_flag"))


def _suffix_sql(c: str) -> str:
    last = f"(CASE WHEN strpos({c}, '.') > 0 THEN split_part({c}, '.', -1) ELSE {c} END)"
    return f"(CASE WHEN {last} IN ('gmail', 'net', 'edu') THEN 'us' ELSE {last} END)"


EMAIL_FEATURES_SQL = f"""
WITH t AS ({dedup_sql(['P_emaildomain', 'R_emaildomain'])})
SELECT t.TransactionID, p.provider AS P_provider, r.provider AS R_provider,
       {_suffix_sql('t.P_emaildomain')} AS P_suffix, {_suffix_sql('t.R_emaildomain')} AS R_suffix,
       CAST(CASE WHEN lower(t.P_emaildomain) LIKE '%gmail' OR lower(t.P_emaildomain) LIKE '%net'
                   OR lower(t.P_emaildomain) LIKE '%edu' THEN 1 ELSE 0 END AS INTEGER) AS P_us_flag
FROM t LEFT JOIN email_domain_map p ON p.domain = t.P_emaildomain
       LEFT JOIN email_domain_map r ON r.domain = t.R_emaildomain
"""


def os_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system family of each identity record."""
    return identity(spark, data_dir).select(KEY, tx.os_family("id_30").alias("os_family"))


OS_FAMILY_SQL = """
SELECT TransactionID, CASE WHEN w IN ('Windows', 'iOS', 'Mac', 'Android', 'Linux') THEN w END AS os_family
FROM (SELECT TransactionID, split_part(replace(id_30, '_', '.'), ' ', 1) AS w FROM card_identity)
"""


def latest_browser_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the browser is one of the latest versions, else 0."""
    return identity(spark, data_dir).select(KEY, tx.latest_browser_flag("id_31").alias("latest_browser"))


LATEST_BROWSER_FLAG_SQL = ("SELECT TransactionID, CAST(CASE WHEN id_31 IN ("
                           + ", ".join(f"'{b}'" for b in tx.LATEST_BROWSERS)
                           + ") THEN 1 ELSE 0 END AS INTEGER) AS latest_browser FROM card_identity")


def browser_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser family of each identity record by ordered rules, the last match winning."""
    return identity(spark, data_dir).select(KEY, tx.browser_family("id_31").alias("browser_family"))


BROWSER_FAMILY_SQL = """
SELECT TransactionID, CASE
  WHEN b LIKE 'samsu%' THEN 'Samsung Browser'
  WHEN b LIKE 'ie%' AND b LIKE '%tablet%' THEN 'Internet Explorer Mobile'
  WHEN b LIKE '%edge%' THEN 'Internet Explorer'
  WHEN b LIKE 'ie%' AND b NOT LIKE '%tablet%' THEN 'Internet Explorer'
  WHEN b LIKE '%firefox%' THEN 'Firefox'
  WHEN b LIKE '%safari%' AND b LIKE '%mobile%' THEN 'Mobile Safari'
  WHEN b LIKE '%safari%' AND b NOT LIKE '%mobile%' THEN 'Safari'
  WHEN b LIKE '%chrome%' AND b LIKE '%ios%' THEN 'Chrome iOS'
  WHEN b LIKE '%chrome%' AND b LIKE '%android%' THEN 'Chrome Android'
  WHEN b LIKE '%chrome%' AND b NOT LIKE '%android%' AND b NOT LIKE '%ios%' THEN 'Chrome'
END AS browser_family
FROM (SELECT TransactionID, lower(id_31) AS b FROM card_identity)
"""


def device_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device brand of identity records with a transaction; brands rare in train become 'Others'."""
    txn, boundary = split_transactions(spark, data_dir, [])
    ident = identity(spark, data_dir).select(KEY, tx.device_brand("DeviceInfo").alias("brand"))
    with_txn = ident.join(txn.select(KEY, "split"), KEY, "inner")
    counts = (with_txn.filter((F.col("split") == "train") & F.col("brand").isNotNull())
              .groupBy("brand").agg(F.count(F.lit(1)).alias("rows"))
              .filter(F.col("rows") >= DEVICE_MIN_ROWS).select(F.col("brand").alias("kept"), F.lit(True).alias("ok")))
    out = lookup(with_txn, "brand", counts, "kept", ["ok"])
    return out.select(KEY, F.when(F.col("brand").isNull(), F.lit(None).cast("string"))
                      .when(F.col("ok"), F.col("brand")).otherwise(F.lit("Others")).alias("device_name"))


def _device_brand_sql(c: str) -> str:
    head = f"split_part({c}, '/', 1)"
    cases = " ".join(f"WHEN contains({head}, '{needle}') THEN '{brand}'" for needle, brand in tx.DEVICE_BRAND_RULES)
    return f"(CASE {cases} ELSE {head} END)"


DEVICE_BRAND_SQL = f"""
WITH t AS ({split_sql([])}),
i AS (SELECT i.TransactionID, {_device_brand_sql('i.DeviceInfo')} AS brand, t.split
      FROM card_identity i JOIN t USING (TransactionID)),
k AS (SELECT brand FROM i WHERE split = 'train' AND brand IS NOT NULL GROUP BY brand HAVING count(*) >= 500)
SELECT TransactionID, CASE WHEN i.brand IS NULL THEN NULL WHEN k.brand IS NOT NULL THEN i.brand ELSE 'Others' END
  AS device_name
FROM i LEFT JOIN k USING (brand)
"""


# ------------------------------------------------------------------ fitted encoders

def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and distance capped at the largest train value under a fixed bound."""
    txn, boundary = split_transactions(spark, data_dir, ["TransactionAmt", "dist1"])
    caps = fit_caps(train_part(txn, boundary), CAP_BOUNDS)
    return txn.select(KEY, cap_column("TransactionAmt", caps["TransactionAmt"]).alias("TransactionAmt"),
                      cap_column("dist1", caps["dist1"]).alias("dist1"))


CAP_OUTLIERS_SQL = f"""
WITH t AS ({split_sql(['TransactionAmt', 'dist1'])}),
c AS (SELECT max(TransactionAmt) FILTER (WHERE TransactionAmt < 30000) AS ca,
             max(dist1) FILTER (WHERE dist1 < 5500) AS cd FROM t WHERE split = 'train')
SELECT TransactionID, CASE WHEN TransactionAmt > ca THEN ca ELSE TransactionAmt END AS TransactionAmt,
       CASE WHEN cd IS NOT NULL AND dist1 > cd THEN cd ELSE dist1 END AS dist1
FROM t, c
"""

IMPUTE_COLUMNS = [*D_COLS, "dist1"]


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time gaps and distance: infinities made null, then nulls filled with train means."""
    txn, boundary = split_transactions(spark, data_dir, IMPUTE_COLUMNS)
    means = fit_means(train_part(txn, boundary), IMPUTE_COLUMNS)
    return impute_mean(txn, means).select(KEY, *IMPUTE_COLUMNS)


IMPUTE_FEATURES_SQL = f"""
WITH t AS ({split_sql(IMPUTE_COLUMNS)}),
m AS (SELECT {', '.join(f"avg(CASE WHEN isfinite({c}) THEN {c} END) FILTER (WHERE split = 'train') AS m_{c}"
                        for c in IMPUTE_COLUMNS)} FROM t)
SELECT TransactionID, {', '.join(f"coalesce(CASE WHEN isfinite({c}) THEN {c} END, m_{c}) AS {c}"
                                  for c in IMPUTE_COLUMNS)}
FROM t, m
"""

STANDARDIZE_COLUMNS = ["TransactionAmt", "dist1", "C1", "C5", "C13", "D1"]


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, distance and key counts standardised with train mean and population std."""
    txn, boundary = split_transactions(spark, data_dir, STANDARDIZE_COLUMNS)
    fitted = fit_standardizer(train_part(txn, boundary), STANDARDIZE_COLUMNS)
    return txn.select(KEY, *[standardized(c, *fitted[c]).alias(f"{c}_z") for c in STANDARDIZE_COLUMNS])


STANDARDIZE_COLUMNS_SQL = f"""
WITH t AS ({split_sql(STANDARDIZE_COLUMNS)}),
m AS (SELECT {', '.join(f"avg({c}) FILTER (WHERE split = 'train') AS m_{c}, "
                        f"stddev_pop({c}) FILTER (WHERE split = 'train') AS s_{c}" for c in STANDARDIZE_COLUMNS)}
      FROM t)
SELECT TransactionID, {', '.join(f"CASE WHEN {c} IS NULL OR m_{c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 "
                                  f"ELSE ({c} - m_{c}) / s_{c} END AS {c}_z" for c in STANDARDIZE_COLUMNS)}
FROM t, m
"""


def _fit_card_buckets(txn: DataFrame, boundary, limits: dict[str, int]) -> DataFrame:
    """Fit buckets on the rows of ``txn`` whose ``split`` is 'train'."""
    stats = enc.category_stats(txn.filter(F.col("split") == "train"), list(limits), LABEL)
    return save_table(enc.bucket_table(stats, limits), "fitted/buckets")


def bucket_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and address codes rare in train become 'other'; codes train never saw become null."""
    limits = {**CARD_LIMITS, **ADDR_LIMITS}
    txn, boundary = split_transactions(spark, data_dir, [LABEL, *limits])
    table = _fit_card_buckets(txn, boundary, limits)
    return enc.bucket_columns(txn, table, list(limits)).select(KEY, *limits)


def _bucket_sql(src: str, limits: dict[str, int]) -> str:
    """SQL CTE text: ``st(c, v, n, p)`` train counts and ``bk(c, v, b)`` buckets for the given columns."""
    st = " UNION ALL ".join(
        f"SELECT '{c}' AS c, {c} AS v, count(*) AS n, sum(isFraud) AS p FROM {src} "
        f"WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c}" for c in limits)
    lim = " ".join(f"WHEN '{c}' THEN {n}" for c, n in limits.items())
    return (f"st AS ({st}), bk AS (SELECT c, v, CASE WHEN n >= (CASE c {lim} END) THEN v ELSE 'other' END AS b, "
            f"n, p FROM st), "
            "br AS (SELECT c, b, sum(p) / sum(n) AS rate, sum(n) AS rows FROM bk GROUP BY c, b)")


def _bucket_of(c: str, src: str = "t") -> str:
    return f"(SELECT b FROM bk WHERE bk.c = '{c}' AND bk.v = {src}.{c})"


def _rate_of(c: str, src: str = "t") -> str:
    return (f"(SELECT br.rate FROM bk JOIN br ON br.c = bk.c AND br.b = bk.b "
            f"WHERE bk.c = '{c}' AND bk.v = {src}.{c})")


BUCKET_RARE_CATEGORIES_SQL = f"""
WITH t AS ({split_sql(['isFraud', *CARD_LIMITS, *ADDR_LIMITS])}), {_bucket_sql('t', {**CARD_LIMITS, **ADDR_LIMITS})}
SELECT TransactionID, {', '.join(f"{_bucket_of(c)} AS {c}" for c in [*CARD_LIMITS, *ADDR_LIMITS])} FROM t
"""


def target_encode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card codes replaced by the train fraud rate of their bucket (no smoothing)."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, *CARD_LIMITS])
    table = _fit_card_buckets(txn, boundary, CARD_LIMITS)
    out = enc.target_encode_columns(txn, table, list(CARD_LIMITS))
    return out.select(KEY, *[f"{c}_target_encoded" for c in CARD_LIMITS])


TARGET_ENCODE_CARDS_SQL = f"""
WITH t AS ({split_sql(['isFraud', *CARD_LIMITS])}), {_bucket_sql('t', CARD_LIMITS)}
SELECT TransactionID, {', '.join(f"{_rate_of(c)} AS {c}_target_encoded" for c in CARD_LIMITS)} FROM t
"""


def fit_address_encoding(txn: DataFrame, boundary) -> tuple[DataFrame, DataFrame]:
    """Bucket addr1 and addr2, build ``addr = addr2_addr1``, bucket it too; return rows and fitted table.

    Returns the transactions with bucketed ``addr1``, ``addr2`` and ``addr``,
    and the fitted table of all three columns (values, buckets, rates).
    """
    table = _fit_card_buckets(txn, boundary, ADDR_LIMITS)
    bucketed = enc.bucket_columns(txn, table, list(ADDR_LIMITS))
    bucketed = bucketed.withColumn("addr", tx.composite_key("addr2", "addr1"))
    addr_table = _fit_card_buckets(bucketed, boundary, {"addr": ADDR_COMBINED_LIMIT})
    return bucketed, table.unionByName(addr_table)


def address_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, country and their combination encoded by the train fraud rate of their buckets."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, *ADDR_LIMITS])
    table = _fit_card_buckets(txn, boundary, ADDR_LIMITS)
    rates = enc.target_rate_table(table)
    buckets = enc.bucket_columns(txn, table, list(ADDR_LIMITS)).select(
        KEY, LABEL, "split", tx.composite_key("addr2", "addr1").alias("addr"))
    addr_table = _fit_card_buckets(buckets, boundary, {"addr": ADDR_COMBINED_LIMIT})
    out = txn
    for c in ADDR_LIMITS:
        out = enc.apply_lookup(out, c, rates, c, "rate", f"{c}_target_encoded")
    addr_rates = enc.apply_lookup(buckets, "addr", enc.target_rate_table(addr_table), "addr", "rate",
                                  "addr_target_encoded").select(KEY, "addr_target_encoded")
    return out.join(addr_rates, KEY).select(KEY, "addr1_target_encoded", "addr2_target_encoded",
                                            "addr_target_encoded")


ADDRESS_TARGET_ENCODING_SQL = f"""
WITH t AS ({split_sql(['isFraud', *ADDR_LIMITS])}), {_bucket_sql('t', ADDR_LIMITS)},
a AS (SELECT TransactionID, isFraud, split, {_rate_of('addr1')} AS e1, {_rate_of('addr2')} AS e2,
        CASE WHEN {_bucket_of('addr1')} IS NULL AND {_bucket_of('addr2')} IS NULL THEN NULL
             ELSE coalesce({_bucket_of('addr2')}, 'nan') || '_' || coalesce({_bucket_of('addr1')}, 'nan') END AS addr
      FROM t),
sa AS (SELECT addr, count(*) AS n, sum(isFraud) AS p FROM a WHERE split = 'train' AND addr IS NOT NULL GROUP BY addr),
ba AS (SELECT addr, CASE WHEN n >= 50 THEN addr ELSE 'other' END AS b FROM sa),
ra AS (SELECT ba.b, sum(p) / sum(n) AS rate FROM sa JOIN ba USING (addr) GROUP BY ba.b)
SELECT a.TransactionID, a.e1 AS addr1_target_encoded, a.e2 AS addr2_target_encoded, ra.rate AS addr_target_encoded
FROM a LEFT JOIN ba USING (addr) LEFT JOIN ra ON ra.b = ba.b
"""


def fit_target_lookups(txn: DataFrame, boundary) -> DataFrame:
    """Per encoded column and bucketed train value: train rows and fraud rate."""
    card_table = _fit_card_buckets(txn, boundary, CARD_LIMITS)
    bucketed, addr_table = fit_address_encoding(txn, boundary)
    table = card_table.unionByName(addr_table)
    return (enc.bucket_rate_by_bucket(table)
            .select("column", F.col("bucket").alias("category"), F.col("bucket_rows").alias("rows"), "rate"))


def export_target_lookups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit category-to-fraud-rate lookups on train and write one JSON object per column."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, *CARD_LIMITS, *ADDR_LIMITS])
    lookups = fit_target_lookups(txn, boundary)
    target = out_dir or work_path(spark, "target_lookups", unique=True)
    write_lookups(lookups, target)
    return lookups


EXPORT_TARGET_LOOKUPS_SQL = f"""
WITH t AS ({split_sql(['isFraud', *CARD_LIMITS, *ADDR_LIMITS])}), {_bucket_sql('t', {**CARD_LIMITS, **ADDR_LIMITS})},
a AS (SELECT isFraud, split,
        CASE WHEN {_bucket_of('addr1')} IS NULL AND {_bucket_of('addr2')} IS NULL THEN NULL
             ELSE coalesce({_bucket_of('addr2')}, 'nan') || '_' || coalesce({_bucket_of('addr1')}, 'nan') END AS addr
      FROM t),
sa AS (SELECT addr, count(*) AS n, sum(isFraud) AS p FROM a WHERE split = 'train' AND addr IS NOT NULL GROUP BY addr)
SELECT c AS "column", b AS category, CAST(rows AS BIGINT) AS rows, rate FROM br
UNION ALL
SELECT 'addr', b, CAST(sum(n) AS BIGINT), sum(p) / sum(n)
FROM (SELECT CASE WHEN n >= 50 THEN addr ELSE 'other' END AS b, n, p FROM sa) GROUP BY b
"""


def bucket_by_share(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """Mail domains holding under half a percent of a column's non-null rows become 'other'."""
    cols = ["P_emaildomain", "R_emaildomain"]
    txn = transactions(spark, data_dir, cols)
    table = save_table(enc.fit_share_buckets(txn, cols, min_share), "fitted/shares")
    return enc.bucket_columns(txn, table, cols).select(KEY, *cols)


BUCKET_BY_SHARE_SQL = f"""
WITH t AS ({dedup_sql(['P_emaildomain', 'R_emaildomain'])}),
s AS (SELECT 'P' AS c, P_emaildomain AS v, count(*) AS n FROM t WHERE P_emaildomain IS NOT NULL GROUP BY ALL
      UNION ALL SELECT 'R', R_emaildomain, count(*) FROM t WHERE R_emaildomain IS NOT NULL GROUP BY ALL),
k AS (SELECT c, v, CASE WHEN n >= 0.005 * sum(n) OVER (PARTITION BY c) THEN v ELSE 'other' END AS b FROM s)
SELECT TransactionID, (SELECT b FROM k WHERE c = 'P' AND v = P_emaildomain) AS P_emaildomain,
       (SELECT b FROM k WHERE c = 'R' AND v = R_emaildomain) AS R_emaildomain
FROM t
"""

FREQUENCY_COLUMNS = ["card1", "card2", "addr1", "P_emaildomain"]


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card, address and mail values encoded by their share of all transactions, null included."""
    txn = transactions(spark, data_dir, FREQUENCY_COLUMNS)
    total = txn.count()
    table = save_table(enc.frequency_table(txn, FREQUENCY_COLUMNS), "fitted/frequencies")
    out = enc.frequency_encode_columns(txn, table, FREQUENCY_COLUMNS, total)
    return out.select(KEY, *[f"{c}_freq_encoded" for c in FREQUENCY_COLUMNS])


FREQUENCY_ENCODE_SQL = f"""
WITH t AS ({dedup_sql(FREQUENCY_COLUMNS)})
SELECT TransactionID, {', '.join(f"count(*) OVER (PARTITION BY {c}) / count(*) OVER () AS {c}_freq_encoded"
                                  for c in FREQUENCY_COLUMNS)}
FROM t
"""

ONE_HOT_COLUMNS = ["ProductCD", "card4", "card6", *M_COLS]


def _one_hot_input(df: DataFrame, cols: list[str]) -> DataFrame:
    """The columns as they are encoded: rare card types folded, ``M1 = 'F'`` made null."""
    changes = {}
    if "card6" in cols:
        changes["card6"] = tx.remap_values("card6", CARD_TYPE_REMAP)
    if "M1" in cols:
        changes["M1"] = F.when(F.col("M1") != F.lit("F"), F.col("M1"))
    return df.withColumns(changes) if changes else df


def one_hot_frame(txn: DataFrame, train: DataFrame,
                  cols: list[str] = ONE_HOT_COLUMNS) -> tuple[DataFrame, dict[str, str]]:
    """Categorical columns as 0/1 flags with levels learned on train.

    Card type is remapped first and ``M1 = 'F'`` made null; every column but
    the product also gets a ``_nan`` flag. Returns the frame with the flags
    added, and their names by column, in column order, levels ascending, ``_nan`` last.
    A column is called like its flag unless that name has a dot or quote or differs from
    an earlier one only in case; then it is numbered.
    """
    levels = enc.fit_levels(_one_hot_input(train, cols), cols)
    flags = enc.one_hot_flags(levels, null_level=[c for c in cols if c != "ProductCD"])
    columns, taken = {}, {c.lower() for c in txn.columns}
    for i, (name, _) in enumerate(flags):
        plain = not set(name) & set(".`") and name.lower() not in taken
        columns[name if plain else f"flag_{i}"] = name
        taken.add(name.lower())
    out = _one_hot_input(txn, cols).select(*txn.columns, *[expr.alias(c) for c, (_, expr) in zip(columns, flags)])
    return out, columns


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction and flag with its 0/1 value."""
    txn, boundary = split_transactions(spark, data_dir, ONE_HOT_COLUMNS)
    txn = _one_hot_input(txn, ONE_HOT_COLUMNS)
    return enc.one_hot_rows(txn, train_part(txn, boundary), ONE_HOT_COLUMNS, [KEY],
                            null_level=[c for c in ONE_HOT_COLUMNS if c != "ProductCD"])


def _one_hot_sql() -> str:
    prep = ("SELECT TransactionID, split, ProductCD, card4, "
            "CASE WHEN card6 IN ('debit or credit', 'charge card') THEN 'debit' ELSE card6 END AS card6, "
            "CASE WHEN M1 <> 'F' THEN M1 END AS M1, " + ", ".join(M_COLS[1:]) + " FROM s")
    longs = " UNION ALL ".join(f"SELECT TransactionID, split, '{c}' AS c, {c} AS v FROM p" for c in ONE_HOT_COLUMNS)
    return f"""
WITH s AS ({split_sql(ONE_HOT_COLUMNS)}), p AS ({prep}), l AS ({longs}),
lv AS (SELECT DISTINCT c, v FROM l WHERE split = 'train' AND v IS NOT NULL
       UNION ALL SELECT DISTINCT c, NULL FROM l WHERE c <> 'ProductCD')
SELECT t.TransactionID, lv.c || '_' || coalesce(lv.v, 'nan') AS flag,
       CAST(CASE WHEN lv.v IS NULL THEN t.v IS NULL ELSE coalesce(t.v = lv.v, false) END AS INTEGER) AS value
FROM l t JOIN lv ON lv.c = t.c
"""


ONE_HOT_ENCODE_SQL = _one_hot_sql()
