"""Raw file readers, with files written by the tests and round trips of the
landed line tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabulon.plans import cars, fuel, hr
from tabulon.sources.files import scan_csv_header, scan_json_lines, scan_text_lines
from tabulon.sources.json_records import parse_json_strings
from tabulon.sources.landed import distinct_lines, drop_header_lines, without_copies


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_json_lines_keep_quoted_numbers_as_text(spark, scratch):
    # Made-up employee rows for the test.
    path = _write(
        os.path.join(scratch, "staff.json"),
        ' {"nome":"Ana","idade":"41","deptid":"1000"}\r\n{"nome":"Rui","idade":"60","deptid":"2000"}\r\n',
    )
    df = scan_json_lines(spark, path)
    assert df.columns == ["deptid", "idade", "nome"]
    assert dict(df.dtypes)["idade"] == "string"
    assert sorted(r["nome"] for r in df.collect()) == ["Ana", "Rui"]
    typed = scan_json_lines(spark, path, "nome string, idade string")
    assert typed.columns == ["nome", "idade"]


def test_csv_header_reads_all_columns_as_text(spark, scratch):
    path = _write(os.path.join(scratch, "cars.csv"), "MAKE,HP\r\nalpha,111\r\nbeta,?\r\n")
    df = scan_csv_header(spark, path)
    assert df.columns == ["MAKE", "HP"]
    assert [r["HP"] for r in df.orderBy("MAKE").collect()] == ["111", "?"]


def test_text_lines_keep_headers_and_drop_line_ends(spark, scratch):
    path = _write(os.path.join(scratch, "fuel.csv"), "MPG,CYL\r\n18.0,8\r\nMPG,CYL\r\n20.5,4")
    lines = scan_text_lines(spark, path)
    assert lines.columns == ["file_name", "value"]
    values = [r["value"] for r in lines.collect()]
    assert values == ["MPG,CYL", "18.0,8", "MPG,CYL", "20.5,4"]
    kept = drop_header_lines(lines, "MPG,CYL", line_col="value")
    assert [r["value"] for r in kept.collect()] == ["18.0,8", "20.5,4"]


def test_json_strings_with_a_schema_type_the_fields(spark):
    df = spark.createDataFrame([(1, "{'id': 7, 'nome': 'A'}"), (2, "[1]")], "k int, j string")
    out = parse_json_strings(df, "j", "id int, nome string")
    assert [tuple(r) for r in out.collect()] == [(1, 7, "A")]


def test_landed_lines_round_trip_through_text_files(spark, tables, scratch):
    lines = distinct_lines(spark.read.parquet(os.path.join(tables, "staff_lines.parquet")))
    one_file = lines.select("file_name").orderBy("file_name").first()["file_name"]
    original = lines.filter(F.col("file_name") == one_file).orderBy("line_no")
    folder = os.path.join(scratch, "staff_text")
    original.select("line").coalesce(1).write.text(folder)
    back = scan_text_lines(spark, folder).select(F.col("value").alias("line"))
    stripped = [r["line"].rstrip("\r") for r in original.collect()]
    assert sorted(r["line"] for r in back.collect()) == sorted(stripped)
    parsed = hr.parse_staff_lines(
        back.select(F.lit(one_file).alias("file_name"), F.monotonically_increasing_id().cast("int").alias("line_no"), "line")
    )
    assert parsed.records.count() + parsed.rejects.count() == len(stripped)


def test_copies_are_dropped_by_all_shuffle_partitions(spark, tables):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = [fuel.fuel_records(spark, tables), cars.car_features(spark, tables)]
    assert [df.rdd.getNumPartitions() for df in records] == [tasks, tasks]
    twice = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x")], "file_name string, line_no int, line string")
    assert sorted(map(tuple, without_copies(twice).collect())) == [("a", 1, "x"), ("a", 2, "x")]
