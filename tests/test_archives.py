"""CSV files in zip archives: binding by name, nulls and empty text, odd members."""

import zipfile

import pytest

from cardguard.sources.archives import read_zipped_csv
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA = StructType().add("id", "long").add("amount", "double").add("share", "float").add("name", "string")


def archive(path, **members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name.replace("_", "."), text)


def test_members_bind_by_header_name(spark, tmp_path):
    archive(tmp_path / "a.zip", a_csv='id,amount,share,name\n1,0.1,0.1,"x, ""y""\nz"\n2,,,\n', notes_txt="not,a,table\n")
    archive(tmp_path / "b.zip", b_csv='name,extra,id\n"",7,3\n"NA",8,9007199254740993\n', c_csv="", d_csv="id,name\n")
    (tmp_path / "c.csv").write_text("id\n99\n")
    rows = sorted(tuple(r) for r in read_zipped_csv(spark, str(tmp_path), SCHEMA).collect())
    tenth = spark.sql("select cast('0.1' as float)").first()[0]
    assert rows == [(1, 0.1, tenth, 'x, "y"\nz'), (2, None, None, None), (3, None, None, ""),
                    (9007199254740993, None, None, "NA")]


def test_a_value_of_another_type_fails(spark, tmp_path):
    archive(tmp_path / "a.zip", a_csv="id\n1\nseven\n")
    with pytest.raises(Exception, match="seven"):
        read_zipped_csv(spark, str(tmp_path), SCHEMA).collect()


def test_each_archive_has_its_own_task(spark, tmp_path):
    for i in range(6):
        archive(tmp_path / f"{i}.zip", a_csv=f"id\n{i}\n")
    tasks = read_zipped_csv(spark, str(tmp_path), SCHEMA).select("id", F.spark_partition_id().alias("task")).collect()
    assert len({r["task"] for r in tasks}) == len(tasks) == 6
