"""Reading header CSV files whose column order differs from file to file."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY = "\x01"   # stands for a quoted empty field until it is told apart from a missing one


def unescape_lines(text: Column) -> Column:
    """Undo the escapes of line breaks: ``\\n``, ``\\r`` and a doubled backslash."""
    parts = F.split(text, r"\\\\", -1)
    plain = F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))), "\\")
    return F.when(F.contains(text, F.lit("\\")), plain).otherwise(text)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, escaped_lines: bool = False) -> DataFrame:
    """All rows of the CSV files under ``path``, each file bound to the declared types by its own header.

    Files with the same header are read together, and large ones are split over several tasks:
    a record is one line, with line breaks inside text escaped if ``escaped_lines``. A missing
    column is null, others are ignored. An unquoted empty field is null, a quoted one is empty
    text. A value that does not fit its type fails the job.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").text(path).inputFiles()
    by_header = defaultdict(list)
    for file in files:
        first = spark.read.text(file).first()   # stops after the first line
        if first:
            by_header[first[0].lstrip("﻿")].append(file)
    types = {f.name: f.dataType for f in schema.fields}

    def read(header: str, group: list[str]) -> DataFrame:
        names = next(csv.reader([header]))
        bound = T.StructType([T.StructField(str(i), types.get(n, T.StringType())) for i, n in enumerate(names)])
        rows = (spark.read.schema(bound).option("header", True).option("enforceSchema", True).option("mode", "FAILFAST")
                .option("escape", '"').option("emptyValue", EMPTY).option("positiveInf", "Infinity").option("negativeInf", "-Infinity")
                .csv(group))

        def column(field: T.StructField) -> Column:
            if field.name not in names:
                return F.lit(None).cast(field.dataType).alias(field.name)
            value = F.col(f"`{names.index(field.name)}`")
            if isinstance(field.dataType, T.StringType):
                value = F.when(value == EMPTY, "").otherwise(unescape_lines(value) if escaped_lines else value)
            return value.alias(field.name)

        return rows.select(*map(column, schema.fields))

    return reduce(DataFrame.unionByName, [read(h, g) for h, g in sorted(by_header.items())], spark.createDataFrame([], schema))
