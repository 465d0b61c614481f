"""Reading the input tables.

Every job reads its tables from one folder holding ``<name>.parquet`` files.
The transaction and identity tables have declared schemas; reading with them
binds columns by name, so a file with columns in another order, or a missing
optional column, still lands with the declared types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardguard.session import save_table

KEY = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
WIDE = 64   # columns from which rows are too wide to be shuffled only to find their copies

C_COLS = [f"C{i}" for i in range(1, 15)]
D_COLS = [f"D{i}" for i in range(1, 16)]
M_COLS = [f"M{i}" for i in range(1, 10)]
V_COLS = [f"V{i}" for i in range(1, 340)]
CARD_COLS = [f"card{i}" for i in range(1, 7)]
ID_NUMERIC_COLS = [f"id_{i:02d}" for i in range(1, 12)]
ID_TEXT_COLS = [f"id_{i:02d}" for i in range(12, 39)]


def transaction_schema() -> T.StructType:
    """The 394 transaction columns in table order with their types."""
    fields = [
        T.StructField(KEY, T.LongType()),
        T.StructField(LABEL, T.LongType()),
        T.StructField(TIME, T.LongType()),
        T.StructField("TransactionAmt", T.DoubleType()),
        T.StructField("ProductCD", T.StringType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in CARD_COLS]
    fields += [T.StructField("addr1", T.StringType()), T.StructField("addr2", T.StringType()),
               T.StructField("dist1", T.DoubleType()), T.StructField("dist2", T.DoubleType()),
               T.StructField("P_emaildomain", T.StringType()),
               T.StructField("R_emaildomain", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in C_COLS + D_COLS]
    fields += [T.StructField(c, T.StringType()) for c in M_COLS]
    fields += [T.StructField(c, T.FloatType()) for c in V_COLS]
    return T.StructType(fields)


def identity_schema() -> T.StructType:
    """The 41 identity columns with their types, in numeric name order."""
    fields = [T.StructField(KEY, T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ID_NUMERIC_COLS]
    fields += [T.StructField(c, T.StringType()) for c in ID_TEXT_COLS]
    fields += [T.StructField("DeviceType", T.StringType()),
               T.StructField("DeviceInfo", T.StringType())]
    return T.StructType(fields)


TXN_COLUMNS = [f.name for f in transaction_schema().fields]
IDENTITY_COLUMNS = [f.name for f in identity_schema().fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the columns bind by name to those types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def raw_transactions(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    """card_txn as delivered, re-delivered copies included."""
    return read_table(spark, data_dir, "card_txn", transaction_schema() if declared else None)


def drop_copies(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key, where rows with equal keys are copies of each other.

    Rows of a wide table that is read from Parquet files stay where they are: the keys alone
    are shuffled, and all copies but the first are then left out by their file and row number.
    """
    if len(df.columns) < WIDE:
        return df.dropDuplicates([key])
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("file_"), F.col("_metadata.row_index").alias("row_"))
    except AnalysisException:   # not read from files
        return df.dropDuplicates([key])
    repeated = save_table(df.groupBy(F.col(key).alias("key_")).count().filter("count > 1").select("key_"), "repeated-keys")
    copies = placed.select(key, "file_", "row_").join(repeated, F.col(key).eqNullSafe(F.col("key_")))
    first = copies.groupBy("key_").agg(F.min(F.struct("file_", "row_")).alias("first")).select("first.*")
    others = save_table(copies.select("file_", "row_").join(first, ["file_", "row_"], "left_anti"), "copies")
    return placed.join(others, ["file_", "row_"], "left_anti").select(*df.columns)


def transactions(spark: SparkSession, data_dir: str,
                 columns: Sequence[str] | None = None, declared: bool = False) -> DataFrame:
    """One row per transaction: re-delivered copies collapse to one row.

    Copies are equal in every column, so keeping any one of them is exact.
    A few named columns are projected before the de-duplication, so only they
    are read from Parquet and shuffled; the partial aggregation collapses
    copies inside each map task before the exchange, which also defuses a key
    with very many copies. Many columns are never shuffled: see :func:`drop_copies`.
    """
    df = raw_transactions(spark, data_dir, declared)
    if columns is None:
        return drop_copies(df)
    cols = list(dict.fromkeys([KEY, *columns]))
    return drop_copies(df).select(*cols) if len(cols) >= WIDE else df.select(*cols).dropDuplicates([KEY])


def identity(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "card_identity", identity_schema() if declared else None)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged probabilities, copies collapsed; a NaN or null probability is no score."""
    df = read_table(spark, data_dir, "model_scores")
    return (df.select("TransactionID", "model", "proba")
            .dropDuplicates(["TransactionID", "model"])
            .withColumn("proba", F.nanvl(F.col("proba"), F.lit(None).cast("double")))
            .filter(F.col("proba").isNotNull()))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received requests, resent copies collapsed by request id."""
    df = read_table(spark, data_dir, "score_requests")
    return df.select("request_id", "received_at", "body").dropDuplicates(["request_id"])


def request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_fields")


def email_domain_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "email_domain_map").select("domain", "provider")
