"""Reading header CSV files delivered inside zip archives."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 8 << 20  # text parsed at once; it must hold a whole row


def read_zipped_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the CSV members of the zip archives under ``path``, in any store that Spark reads.

    Columns bind by header name to the declared types: their order may differ between
    archives, a missing one is null, others are ignored. An unquoted empty field is null,
    a quoted one is empty text. A value that does not fit its type fails the job.

    Each archive is unpacked by a task of its own, block by block, so only its compressed
    bytes are held whole (Spark's limit for them is 2 GB).
    """
    fields = to_arrow_schema(schema)
    read = pc.ReadOptions(block_size=BLOCK_BYTES)
    parse = pc.ParseOptions(newlines_in_values=True)
    convert = pc.ConvertOptions(column_types=fields, include_columns=fields.names, include_missing_columns=True,
                                null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as archive:
                    for member in archive.infolist():
                        if member.filename.lower().endswith(".csv") and member.file_size:
                            with archive.open(member) as text:
                                yield from pc.open_csv(text, read, parse, convert)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    # A scan packs small files together, so archives are dealt out by their number before they are unpacked.
    paths = sorted(r["path"] for r in files.select("path").collect())
    numbers = spark.createDataFrame(list(enumerate(paths)), "task int, path string")
    dealt = files.select("path", "content").join(numbers, "path").repartitionById(max(1, len(paths)), F.col("task"))
    return dealt.select("content").mapInArrow(rows, schema)
