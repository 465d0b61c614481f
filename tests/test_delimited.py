"""Plain CSV files: binding by each file's own header, nulls, empty text and escaped line breaks."""

import pytest
from pyspark.sql.types import StructType

from cardguard.sources.delimited import read_typed_csv

SCHEMA = StructType().add("id", "long").add("amount", "double").add("share", "float").add("name", "string")


def test_files_with_different_orders_land_in_the_same_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,amount,share,name\n1,0.1,0.1,"x, ""y"" z"\n2,,,\n')
    (tmp_path / "b.csv").write_text('name,extra,id\n"",7,3\n" NA\\\\n\\n",8,9007199254740993\n')
    (tmp_path / "c.csv").write_text('id,amount,share,name\n4,1e5,NaN,"87.0"\n')
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "notes.txt").write_text("id\n99\n")
    rows = {r["id"]: tuple(r)[1:] for r in read_typed_csv(spark, str(tmp_path), SCHEMA, escaped_lines=True).collect()}
    assert rows.keys() == {1, 2, 3, 4, 9007199254740993}
    assert rows[1][0] == 0.1 and rows[1][2] == 'x, "y" z' and rows[2] == (None, None, None) and rows[3] == (None, None, "")
    assert rows[4][2] == "87.0" and rows[9007199254740993] == (None, None, " NA\\n\n")


def test_large_files_are_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,id\n" + "".join(f"row {i},{i}\n" for i in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        rows = read_typed_csv(spark, str(tmp_path), SCHEMA)
        assert rows.rdd.getNumPartitions() > 4 and rows.where("name = concat('row ', id)").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_value_of_another_type_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\nseven\n")
    with pytest.raises(Exception, match="seven"):
        read_typed_csv(spark, str(tmp_path), SCHEMA).collect()
