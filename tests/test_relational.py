"""Filters on text-held numbers, grouped aggregates, joins and the report."""

from __future__ import annotations

from tabulon.operators.relational import (
    count_rows,
    filter_equals,
    filter_greater_than,
    group_avg_max,
    group_count,
    inner_equi_join,
    limit_rows,
    select_columns,
)
from tabulon.plans.hr import department_report_from

AGES = "k int, age string"


def test_text_numbers_compare_as_numbers(spark):
    df = spark.createDataFrame([(1, "60"), (2, "060"), (3, "30.5"), (4, "30"), (5, "x"), (6, None)], AGES)
    assert sorted(r["k"] for r in filter_equals(df, "age", 60).collect()) == [1, 2]
    assert sorted(r["k"] for r in filter_greater_than(df, "age", 30).collect()) == [1, 2, 3]


def test_text_maximum_against_numeric_maximum(spark):
    rows = [("d", "9", "10"), ("d", "72", "20"), ("d", "100", "x"), ("e", None, None), (None, "5", "7")]
    df = spark.createDataFrame(rows, "dept string, age string, salary string")
    text = {r["dept"]: (r["avg_salary"], r["max_age"]) for r in group_avg_max(df, ["dept"], "salary", "age").collect()}
    assert text == {"d": (15.0, "9"), "e": (None, None), None: (7.0, "5")}
    num = {r["dept"]: r["max_age"] for r in group_avg_max(df, ["dept"], "salary", "age", numeric_max=True).collect()}
    assert num == {"d": 100.0, "e": None, None: 5.0}


def test_group_count_keeps_null_and_case(spark):
    df = spark.createDataFrame([("male",), ("Male",), (" male",), (None,), ("male",)], "sexo string")
    got = {r["sexo"]: r["n"] for r in group_count(df, ["sexo"]).collect()}
    assert got == {"male": 2, "Male": 1, " male": 1, None: 1}


def test_join_drops_unmatched_and_null_keys_and_repeats_matches(spark):
    staff = spark.createDataFrame([(1, "a", "10"), (2, "b", "20"), (3, "c", None), (4, "d", " 10")], "k int, name string, dept string")
    depts = spark.createDataFrame([("10", "X"), ("10", "Y"), ("30", "Z")], "id string, name string")
    out = inner_equi_join(staff, depts, "dept", "id")
    assert out.columns == ["k", "name", "dept", "id", "right_name"]
    assert sorted((r["k"], r["right_name"]) for r in out.collect()) == [(1, "X"), (1, "Y")]


def test_report_counts_a_repeated_department_record_without_changing_results(spark):
    staff = spark.createDataFrame(
        [("1", "40", "100"), ("1", "31", "300"), ("1", "30", "999"), ("2", "50", "10"), ("3", "99", "1"), (None, "60", "5")],
        "deptid string, idade string, salario string",
    )
    once = spark.createDataFrame([("1", "A"), ("2", "B")], "id string, nome string")
    twice = spark.createDataFrame([("1", "A"), ("1", "A2"), ("2", "B")], "id string, nome string")
    expected = {"1": (200.0, "40"), "2": (10.0, "50")}
    for depts in (once, twice):
        got = {r["deptid"]: (r["avg_salary"], r["max_age"]) for r in department_report_from(staff, depts).collect()}
        assert got == expected


def test_small_helpers(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(10)], "k int, v string")
    assert count_rows(df).first()["n"] == 10
    assert select_columns(df, ["v", "k"]).columns == ["v", "k"]
    assert [r["k"] for r in limit_rows(df, 3, ["k"]).collect()] == [0, 1, 2]


def test_department_report_plan_has_no_cartesian_product(spark, tables):
    from tabulon.plans.hr import department_report

    plan = department_report(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan
