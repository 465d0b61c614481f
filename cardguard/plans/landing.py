"""Landing jobs: raw transactions and identity records into clean Parquet tables, and their join.

Each landing job reads with a declared schema bound by column name, checks the
key, writes its table with ``overwrite`` (so a rerun after an interrupted run
replaces the output instead of adding to it), and returns a summary read back
from what it wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.functions.time import offset_to_timestamp
from cardguard.operators.profile import null_count_sum
from cardguard.session import save_table, work_path
from cardguard.sources.archives import read_zipped_csv
from cardguard.sources.delimited import read_typed_csv
from cardguard.sources.tables import (IDENTITY_COLUMNS, KEY, TIME, TXN_COLUMNS, drop_copies, identity, identity_schema,
                                      raw_transactions, transaction_schema, transactions)

log = logging.getLogger(__name__)


def land_transactions(raw: DataFrame, out_path: str) -> DataFrame:
    """Write one row per TransactionID with all source columns plus ``DT``; return the written table.

    Re-delivered copies are equal in every column, so keeping any one is exact.
    """
    table = drop_copies(raw).select(*TXN_COLUMNS, offset_to_timestamp(TIME).alias("DT"))
    table.write.mode("overwrite").parquet(out_path)
    return raw.sparkSession.read.parquet(out_path)


def transaction_summary(table: DataFrame) -> DataFrame:
    return table.select(KEY, "DT", "isFraud", TIME, "TransactionAmt", "ProductCD", "card1", "P_emaildomain",
                        null_count_sum(TXN_COLUMNS).alias("null_columns"))


def ingest_transactions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Land card_txn as one row per transaction with its timestamp; report copies dropped."""
    raw = raw_transactions(spark, data_dir, declared=True)
    target = out_path or work_path(spark, "transactions", unique=True)
    table = land_transactions(raw, target)
    rows, keys = raw.count(), table.count()
    report = spark.createDataFrame([(rows, keys, rows - keys)], "rows long, distinct_keys long, copies_dropped long")
    report.coalesce(1).write.mode("overwrite").json(f"{target}_report")
    return transaction_summary(table)


INGEST_TRANSACTIONS_SQL = f"""
SELECT TransactionID, TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT) AS DT, isFraud, TransactionDT,
       TransactionAmt, ProductCD, card1, P_emaildomain,
       CAST({' + '.join(f'("{c}" IS NULL)::INTEGER' for c in TXN_COLUMNS)} AS INTEGER) AS null_columns
FROM (SELECT DISTINCT * FROM card_txn)
"""


def ingest_zipped_csv(spark: SparkSession, archives: str, out_path: str | None = None) -> DataFrame:
    """Land transactions delivered as CSV files in the zip archives of a folder, like ``ingest_transactions``."""
    raw = save_table(read_zipped_csv(spark, archives, transaction_schema()), "unpacked")
    return transaction_summary(land_transactions(raw, out_path or work_path(spark, "transactions", unique=True)))


def ingest_csv(spark: SparkSession, transactions_path: str, identity_path: str, out_path: str | None = None) -> DataFrame:
    """Land transactions and identity records delivered as CSV files as one joined table, and summarise its rows.

    Copies of a transaction count once; a repeated identity key fails the job.
    """
    txn = drop_copies(save_table(read_typed_csv(spark, transactions_path, transaction_schema(), escaped_lines=True), "delivered"))
    ident = save_table(read_typed_csv(spark, identity_path, identity_schema(), escaped_lines=True), "identity")
    check_identity_key(ident)
    target = out_path or work_path(spark, "transactions_with_identity", unique=True)
    txn.join(ident, KEY, "left").select(*TXN_COLUMNS, *IDENTITY_COLUMNS[1:]).write.mode("overwrite").parquet(target)
    table = spark.read.parquet(target)
    return table.select(KEY, "isFraud", TIME, "TransactionAmt", "card2", "P_emaildomain", "id_02", "id_31", "DeviceInfo",
                        null_count_sum(table.columns).alias("null_columns"))


INGEST_CSV_SQL = f"""
WITH j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM (SELECT DISTINCT * FROM card_txn) t
           LEFT JOIN card_identity i USING (TransactionID))
SELECT TransactionID, isFraud, TransactionDT, TransactionAmt, card2, P_emaildomain, id_02, id_31, DeviceInfo,
       CAST({' + '.join(f'("{c}" IS NULL)::INTEGER' for c in TXN_COLUMNS + IDENTITY_COLUMNS[1:])} AS INTEGER) AS null_columns
FROM j
"""


def check_identity_key(ident: DataFrame) -> None:
    if ident.groupBy(KEY).count().filter(F.col("count") > 1).limit(1).count():
        raise ValueError("card_identity: TransactionID repeats")


def ingest_identity(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Land card_identity with a key check and a flag for records with no transaction."""
    ident = identity(spark, data_dir, declared=True)
    keys = transactions(spark, data_dir, []).select(KEY, F.lit(True).alias("has_transaction"))
    check_identity_key(ident)
    flagged = (ident.join(keys, KEY, "left")
               .withColumn("has_transaction", F.coalesce("has_transaction", F.lit(False))))
    target = out_path or work_path(spark, "identity", unique=True)
    flagged.select(*IDENTITY_COLUMNS, "has_transaction").write.mode("overwrite").parquet(target)
    table = spark.read.parquet(target)
    log.info("identity: %d keys without a transaction", table.filter(~F.col("has_transaction")).count())
    return table


INGEST_IDENTITY_SQL = f"""
SELECT {', '.join(f'i."{c}"' for c in IDENTITY_COLUMNS)},
       i.TransactionID IN (SELECT TransactionID FROM card_txn) AS has_transaction
FROM card_identity i
"""


def orphan_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity keys that no transaction has."""
    keys = transactions(spark, data_dir, []).select(KEY)
    return identity(spark, data_dir).select(KEY).join(keys, KEY, "left_anti")


ORPHAN_IDENTITY_KEYS_SQL = ("SELECT TransactionID FROM card_identity "
                            "WHERE TransactionID NOT IN (SELECT TransactionID FROM card_txn)")


def enrich_with_identity(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Join identity fields to every transaction (keeping those without), write it, and summarise the rows."""
    txn = transactions(spark, data_dir)
    ident = identity(spark, data_dir)
    id_cols = [c for c in ident.columns if c != KEY]
    joined = txn.join(ident, KEY, "left").select(*txn.columns, *id_cols)
    target = out_path or work_path(spark, "transactions_with_identity", unique=True)
    joined.write.mode("overwrite").parquet(target)
    table = spark.read.parquet(target)
    return table.select(KEY, "isFraud", "TransactionAmt", "ProductCD", "id_01", "id_12", "id_31", "DeviceType",
                        "DeviceInfo", null_count_sum(table.columns).alias("null_columns"))


ENRICH_WITH_IDENTITY_SQL = f"""
WITH j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM (SELECT DISTINCT * FROM card_txn) t
           LEFT JOIN card_identity i USING (TransactionID))
SELECT TransactionID, isFraud, TransactionAmt, ProductCD, id_01, id_12, id_31, DeviceType, DeviceInfo,
       CAST({' + '.join(f'("{c}" IS NULL)::INTEGER' for c in TXN_COLUMNS + IDENTITY_COLUMNS[1:])} AS INTEGER)
         AS null_columns
FROM j
"""
