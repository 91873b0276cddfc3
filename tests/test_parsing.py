"""Line clean-up, number reading, JSON objects and delimited parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.parsing import decimal_number, without_trailing_cr
from tabulon.operators.cleaning import (
    Field,
    encode_binary,
    impute_sentinel,
    parse_delimited,
    sentinel_or_number,
)
from tabulon.sources.json_records import found_fields, parse_json_objects, parse_json_strings, read_found_fields
from tabulon.sources.landed import drop_file_headers, drop_lines_containing
from tabulon.sources.schema import apply_schema


def _values(df, col):
    return [r[col] for r in df.collect()]


def test_decimal_number_reads_plain_decimals_only(spark):
    texts = ["60", "060", " 60.0 ", "2646.", ".5", "-3", "+4", "30.5", "x", "", "n/a", "1e3", "NaN", "6 0", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["v"] for r in df.select("i", decimal_number("t").alias("v")).orderBy("i").collect()]
    assert got == [60.0, 60.0, 60.0, 2646.0, 0.5, -3.0, 4.0, 30.5, None, None, None, None, None, None, None]


def test_trailing_carriage_return_is_removed_once(spark):
    df = spark.createDataFrame([("a\r",), ("b",), ("",), ("c\r\r",), ("\r",)], "line string")
    assert _values(df.select(without_trailing_cr("line").alias("v")), "v") == ["a", "b", "", "c\r", ""]


def test_json_objects_single_quotes_missing_fields_and_rejects(spark):
    # Made up for the test, with deliberately broken lines among them.
    rows = [
        (1, "{'id':'7','nome':'A'}"),
        (2, ' {"id":"8"} \r'),
        (3, '{"id": 4100, "nome": null, "extra": [1]}'),
        (4, "[]"),
        (5, ""),
        (6, '{"id":"9","nome":"Tr'),
        (7, '{"id":"1"} junk'),
        (8, "not json"),
        (9, '{"nome":"caf\\u00e9", "id":" 12"}'),
    ]
    df = spark.createDataFrame(rows, "k int, text string")
    parsed = parse_json_objects(df, "text", ["id", "nome"], keep=["k"])
    got = {r["k"]: (r["id"], r["nome"]) for r in parsed.records.collect()}
    assert got == {1: ("7", "A"), 2: ("8", None), 3: ("4100", None), 9: (" 12", "café")}
    assert sorted(_values(parsed.rejects, "k")) == [4, 5, 6, 7, 8]


def test_json_strings_without_schema_read_sorted_keys_as_text(spark):
    df = spark.createDataFrame([(1, "{'nome': 'Jardim', 'id': 'b7'}"), (2, "{ 'nome':'Doca','id':'c9' }")], "k int, j string")
    out = parse_json_strings(df, "j")
    assert out.columns == ["k", "id", "nome"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "b7", "Jardim"), (2, "c9", "Doca")]


def test_headers_by_token_drop_data_lines_that_contain_it(spark):
    lines = spark.createDataFrame(
        [("f", 1, "MPG,CYLINDERS"), ("f", 2, "1,2"), ("f", 3, "MPG,CYLINDERS"), ("f", 4, "9,CYLINDERS x")],
        "file_name string, line_no int, line string",
    )
    assert sorted(_values(drop_lines_containing(lines, "CYLINDERS"), "line_no")) == [2]


def test_file_headers_drop_only_copies_of_each_files_first_line(spark):
    lines = spark.createDataFrame(
        [
            ("a", 1, "H,X"), ("a", 2, "1,2"), ("a", 3, "H,X"), ("a", 4, "H,X,extra"),
            ("b", 1, "h,x"), ("b", 2, "H,X"), ("b", 3, "h,x"),
            ("c", 2, "H,X"),  # no first line landed for file c
        ],
        "file_name string, line_no int, line string",
    )
    expected = [("a", 2), ("a", 4), ("b", 2), ("c", 2)]
    out = drop_file_headers(lines)
    assert sorted((r["file_name"], r["line_no"]) for r in out.collect()) == expected


def test_parse_delimited_short_extra_and_bad_fields(spark):
    # Made-up lines, some deliberately malformed.
    lines = spark.createDataFrame(
        [
            ("f", 1, "1.5,2,?,4"),
            ("f", 2, "1.5,2,3,4,extra,more"),
            ("f", 3, "1.5,2"),
            ("f", 4, "abc,2,3,4"),
            ("f", 5, ""),
            ("f", 6, "1, 2 ,1?,4"),
            ("f", 7, "1,2,3,"),
        ],
        "file_name string, line_no int, line string",
    )
    fields = [Field(0, "a"), Field(1, "b"), Field(2, "c", sentinel_or_number("?", 80.0)), Field(3, "d")]
    parsed = parse_delimited(lines, fields)
    got = {r["line_no"]: (r["a"], r["b"], r["c"], r["d"]) for r in parsed.records.collect()}
    assert got == {1: (1.5, 2.0, 80.0, 4.0), 2: (1.5, 2.0, 3.0, 4.0), 6: (1.0, 2.0, 80.0, 4.0)}
    assert sorted(_values(parsed.rejects, "line_no")) == [3, 4, 5, 7]


def test_impute_sentinel(spark):
    df = spark.createDataFrame([("?",), ("1?",), ("95",), (None,), (" ?",)], "hp string")
    assert _values(impute_sentinel(df, "hp"), "hp") == [80.0, 80.0, 95.0, None, 80.0]


def test_encode_binary_is_a_substring_flag(spark):
    df = spark.createDataFrame([("two",), ("two-door",), ("Two",), ("four",), (None,)], "doors string")
    assert _values(encode_binary(df, {"doors": "two"}), "doors") == [0.0, 0.0, 1.0, 1.0, None]


def test_apply_schema_names_the_null_field(spark):
    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("nome", T.StringType(), False)])
    good = apply_schema(spark.createDataFrame([(1, "a"), (1, "a")], "x long, y string"), schema)
    assert good.schema == schema
    assert good.count() == 2
    bad = apply_schema(spark.createDataFrame([(1, "a"), (2, None)], "x long, y string"), schema)
    with pytest.raises(Exception, match="nome"):
        bad.collect()
    with pytest.raises(Exception, match="nome"):
        bad.count()
    ok_nulls = T.StructType([T.StructField("id", T.LongType(), True), T.StructField("nome", T.StringType(), True)])
    assert apply_schema(spark.createDataFrame([(None, None)], "x long, y string"), ok_nulls).count() == 1


def test_no_python_evaluation_in_parsing_plans(spark):
    lines = spark.createDataFrame([("f", 1, "1,2")], "file_name string, line_no int, line string")
    plan = parse_delimited(lines, [Field(0, "a"), Field(1, "b")]).records._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "ArrowEval" not in plan


def test_numbers_end_where_the_text_ends(spark):
    """Made-up texts with line breaks of several kinds after a number."""
    texts = ["60", "60\n", "60\r", "60\u0085", "60\u2028", " 60 "]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    read = [r["n"] for r in df.orderBy("i").select(decimal_number("t").alias("n")).collect()]
    assert read == [60.0, None, None, None, None, 60.0]


def test_a_line_is_one_json_object_with_numbers_as_written(spark):
    """Made-up lines, some broken on purpose."""
    lines = {
        '{"v":60.50}': "60.50",
        '{"v": 1E3, "o":"a: 2.5, b"}': "1E3",
        '{"o":"it\'s: 1.5","v":0.00001}': "0.00001",
        '{"v":7}': "7",
        "{'v':'x'}": "x",
        '{"v":"a"} {"v":"b"}': None,
        '{"v":"a"},{"v":"b"}': None,
        '{"v":"a"}}': None,
        '{"v":-0}': "-0",
        '{"v": -0.0, "o":-0}': "-0.0",
        '{"v":-01}': None,
        '{"v":01.5}': None,
        '{"v":"a"}]': None,
        '{"v":"a"}] x }': None,
        '{"v":"a"}],"x":{}': None,
        '{"v":"a"},{"_end_":"1"}] {}': None,
        '{"v":"a"': None,
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string").select("line", F.col("line").alias("id"))
    parsed = parse_json_objects(df, "line", ["v"], ["id"])
    assert {r["id"]: r["v"] for r in parsed.records.collect()} == {k: v for k, v in lines.items() if v}
    assert {r["id"] for r in parsed.rejects.collect()} == {k for k, v in lines.items() if v is None}


def test_fields_and_types_are_found_in_the_data(spark):
    """Made-up lines, some broken on purpose."""
    lines = [
        """{'a': 1, "b": 2.50, "c": "7", "d": [1], "e": {"x": 1}, "f": true, "g": null, "h": 3, "it's": 1e3}""",
        '{"h": "three", "A": false, "b": 12345678901234567890123, "a": -0, "d": [], "e": null, "f": null}',
        '{"h": 4, "late": 9223372036854775807, "big": 9223372036854775808}',
        '{"broken": 1',
        '{"broken": 1}] x }',
        '{"broken": 1},{"broken": 1}',
        "[1]",
        "",
    ]
    expected = {
        "a": "bigint", "A": "boolean", "b": "double", "c": "string", "d": "array", "e": "struct", "f": "boolean", "g": "string",
        "h": "string", "it's": "double", "late": "bigint", "big": "double",
    }
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    for order in (df, df.repartition(5), df.unionByName(df)):
        assert {r.field: r.type for r in found_fields(order, "line").collect()} == expected
    rows = {r[0]: r[1:] for r in read_found_fields(df, "line", [("a", "bigint"), ("h", "string"), ("b", "double"), ("A", "boolean")], ["i"]).collect()}
    assert rows == {0: (1, "3", 2.5, None), 1: (0, "three", 12345678901234567890123.0, False), 2: (None, "4", None, None)}
