"""Property tests against plain-Python statements of the parsing rules, the
evaluators of MLlib, and the shape of the physical plans."""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from tabulon.operators.classification import classification_accuracy
from tabulon.operators.regression import regression_r2
from tabulon.plans import cars, flowers, fuel, hr

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def _number(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def _fuel_line(line: str) -> tuple | None:
    """The fuel record rules, written out directly."""
    f = line.split(",")
    if len(f) < 7:
        return None
    hp = 80.0 if "?" in f[3] else _number(f[3])
    values = (_number(f[0]), _number(f[1]), hp, _number(f[5]), _number(f[6]))
    return None if any(v is None for v in values) else values


FIELD = st.one_of(
    st.from_regex(r"\A ?[0-9]{1,3}(\.[0-9]?)? ?\Z"),
    st.sampled_from(["?", " ?", "1?", "", "x", "n/a", "-", ".", "+7", "07", "1e3", "NaN"]),
)
LINE = st.lists(FIELD, min_size=0, max_size=9).map(",".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE, min_size=30, max_size=60))
def test_fuel_parsing_matches_the_rules(spark, lines):
    # Generated lines, many deliberately malformed.
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = fuel.parse_fuel(df)
    got = {r["line_no"]: (r["mpg"], r["cylinders"], r["hp"], r["acceleration"], r["model_year"]) for r in parsed.records.collect()}
    rejected = {r["line_no"] for r in parsed.rejects.collect()}
    for i, line in enumerate(lines, start=1):
        expected = None if "CYLINDERS" in line else _fuel_line(line)
        if expected is None:
            assert i not in got
            assert ("CYLINDERS" in line) or i in rejected
        else:
            assert got[i] == expected, line


def test_evaluators_agree_with_mllib(spark):
    rows = [(float(i % 7), float(i % 7) + (0.5 if i % 3 else -0.25)) for i in range(60)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    r2 = regression_r2(df).first()["r2"]
    assert math.isclose(r2, RegressionEvaluator(metricName="r2").evaluate(df), rel_tol=1e-9)
    classes = spark.createDataFrame([(float(i % 3), float((i * 7) % 3)) for i in range(50)], "label double, prediction double")
    acc = classification_accuracy(classes).first()["accuracy"]
    assert math.isclose(acc, MulticlassClassificationEvaluator(metricName="accuracy").evaluate(classes), rel_tol=1e-12)


BATCH_JOBS = [
    hr.staff_records, hr.dept_records, hr.staff_dept_join, hr.department_report, hr.staff_dept_salary_age,
    fuel.fuel_records, fuel.fuel_mpg_correlations, fuel.fuel_split, fuel.fuel_predict_all, fuel.fuel_regression_report,
    flowers.flower_records, flowers.flower_feature_vectors, flowers.flower_tree,
    cars.car_features, cars.car_standardized, cars.car_segments,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plans_run_no_python_and_no_cartesian_product(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{job.__name__} runs {node}"


VALUE = st.one_of(
    st.none(),
    st.integers(min_value=-5, max_value=200),
    st.text(alphabet="ab çé'-0123456789 ", max_size=8),
)
RECORD = st.dictionaries(st.sampled_from(["deptid", "idade", "nome", "salario", "sexo", "obs"]), VALUE, max_size=6)


def _render(record: dict, single: bool, pad: str) -> str:
    import json

    text = json.dumps(record, ensure_ascii=False)
    if single and all("'" not in str(v) and '"' not in str(v) for v in record.values()):
        text = text.replace('"', "'")
    return pad + text + pad


def _expected(line: str):
    """The employee-record rules, written out directly with Python's json."""
    import json

    t = line[:-1] if line.endswith("\r") else line
    t = t.strip(" \t\n\r\f")
    if t.startswith("{'"):
        t = t.replace("'", '"')
    try:
        obj = json.loads(t)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return tuple(None if obj.get(f) is None else str(obj[f]) for f in hr.STAFF_FIELDS)


JSON_LINE = st.one_of(
    st.builds(_render, RECORD, st.booleans(), st.sampled_from(["", " ", "  "])),
    st.sampled_from(["", "[]", "[1,2]", "not json", '{"nome":"Ana', "42", '"x"', "\r"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(JSON_LINE, st.booleans()), min_size=20, max_size=40))
def test_staff_parsing_matches_python_json(spark, lines):
    # Made-up employee lines for the test; some end in a carriage return.
    texts = [t + ("\r" if cr else "") for t, cr in lines]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no int, line string")
    parsed = hr.parse_staff(df)
    got = {r["line_no"]: tuple(r[f] for f in hr.STAFF_FIELDS) for r in parsed.records.collect()}
    rejected = {r["line_no"] for r in parsed.rejects.collect()}
    for i, text in enumerate(texts, start=1):
        expected = _expected(text)
        if expected is None:
            assert i in rejected and i not in got, text
        else:
            assert got.get(i) == expected, text


CAR_FIELD = st.one_of(
    st.from_regex(r"\A[0-9]{1,4}\Z"),
    st.sampled_from(["two", "four", "Two", "two-door", "sedan", "wagon", "?", "", " 5 ", "x"]),
)
CAR_LINE = st.lists(CAR_FIELD, min_size=0, max_size=12).map(",".join)


def _car_line(line: str):
    f = line.split(",")
    if len(f) < 10:
        return None
    nums = [_number(f[i]) for i in (7, 8, 9)]
    if any(v is None for v in nums):
        return None
    return (0.0 if "two" in f[3] else 1.0, 0.0 if "sedan" in f[4] else 1.0, *nums)


@settings(max_examples=5, deadline=None)
@given(st.lists(CAR_LINE, min_size=20, max_size=40), st.sampled_from(["H,E,A,D", "two,sedan,1,2,3,4,5,6,7,8"]))
def test_car_parsing_matches_the_rules(spark, lines, header):
    # Made-up car lines; the first line of each file is its header, and a
    # copy of it appears again later in the file.
    texts = [header] + lines + [header]
    rows = [("f", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = cars.parse_cars(df)
    got = {r["line_no"]: (r["doors"], r["body"], r["hp"], r["rpm"], r["mpg"]) for r in parsed.records.collect()}
    rejected = {r["line_no"] for r in parsed.rejects.collect()}
    for i, text in enumerate(texts, start=1):
        if text == header:
            assert i not in got and i not in rejected
            continue
        expected = _car_line(text)
        if expected is None:
            assert i in rejected and i not in got, text
        else:
            assert got.get(i) == expected, text


def test_each_line_is_parsed_once(spark, tables):
    plan = hr.staff_records(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    report = hr.department_report(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert report.count("from_json(ArrayType(StructType(StructField(deptid") == 1
