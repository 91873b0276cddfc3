"""Fits on every choice of columns, and with a constant per group, against
plain least squares."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tabulon.operators.regression import grouped_linreg_fit, subset_fits
from tabulon.plans import cars, fuel


def errors(columns, y):
    """The squared errors of least squares with an intercept."""
    x = np.column_stack([np.ones(len(y)), *columns])
    return float(((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum())


def test_every_choice_of_columns_equals_its_own_fit(spark, tables):
    records = fuel.parse_fuel_lines(fuel._lines(spark, tables), fuel.MORE_FIELDS).records.distinct().toPandas()
    assert len(records) > 1000
    y, n = records["mpg"].to_numpy(), len(records)
    found = fuel.fuel_model_selection(spark, tables).collect()
    assert len({r.features for r in found}) == len(found) == 63
    for r in found:
        names = r.features.split("+")
        assert names == [c for c in fuel.CANDIDATES if c in names]
        error = errors([records[c] for c in names], y)
        assert r.r2 == pytest.approx(1 - error / ((y - y.mean()) ** 2).sum(), abs=1e-9)
        assert r.bic == pytest.approx(n * math.log(error / n) + (len(names) + 1) * math.log(n), rel=1e-9)
    assert [r.bic for r in found if r.best] == [min(r.bic for r in found)]


def test_collinear_and_constant_columns_add_nothing(spark):
    draw = random.Random(2)
    rows = [(a := draw.random(), b := draw.random(), 2 * a - 3 * b, 5.0, a + 4 * b + draw.random()) for _ in range(200)]
    fits = {f.features: f.r2 for f in subset_fits(spark.createDataFrame(rows, "a double, b double, both double, one double, y double"), ["a", "b", "both", "one"], "y")}
    pair = fits["a", "b"]
    for names in (("a", "both"), ("b", "both"), ("a", "b", "both"), ("a", "b", "both", "one")):
        assert fits[names] == pytest.approx(pair, abs=1e-9)
    assert fits["one",] == pytest.approx(0, abs=1e-12)
    for names, r2 in fits.items():
        assert all(r2 >= other - 1e-12 for less, other in fits.items() if set(less) <= set(names))


@pytest.mark.parametrize("rows", [[], [(1.0, 3.0), (2.0, 3.0)]])
def test_nothing_to_explain_gives_no_figures(spark, rows):
    fits = subset_fits(spark.createDataFrame(rows, "a double, y double"), ["a"], "y")
    assert [(f.features, f.r2, f.bic) for f in fits] == [(("a",), None, None)]


def test_price_estimates_equal_a_column_per_make(spark, tables):
    records = cars.parse_cars(cars._lines(spark, tables), (cars.MAKE, cars.PRICE)).records.collect()
    priced = [r for r in records if r.price is not None]
    makes = sorted({r.make for r in priced})

    def row(r):
        return [float(r.make == m) for m in makes] + [r[c] for c in cars.INPUTS]

    weights = np.linalg.lstsq(np.array([row(r) for r in priced]), np.array([r.price for r in priced]), rcond=None)[0]
    found = {(r.file_name, r.line_no): r for r in cars.car_price_estimates(spark, tables).collect()}
    assert found.keys() == {(r.file_name, r.line_no) for r in records if r.price is None} and found
    for r in records:
        if r.price is None:
            estimate = found[r.file_name, r.line_no]
            assert estimate.make == r.make
            assert estimate.price == (pytest.approx(float(np.dot(row(r), weights)), rel=1e-6) if r.make in makes else None)


def test_very_many_groups_and_unknown_ones(spark):
    rows = spark.range(100_000).selectExpr("id div 2 as g", "cast(id % 7 as double) as x").selectExpr("g", "x", "3 * x + g % 10 as y")
    model = grouped_linreg_fit(rows, ["x"], "y", "g")
    assert model.coefficients[0] == pytest.approx(3)
    asked = spark.createDataFrame([(13, 2.0), (-1, 2.0), (None, 1.0)], "g long, x double")
    found = {r.g: r.prediction for r in model.predict(asked).collect()}
    assert found == {13: pytest.approx(9), -1: None, None: None}
    assert grouped_linreg_fit(rows.limit(0), ["x"], "y", "g").predict(asked).where("prediction is not null").isEmpty()


def test_backtest_equals_a_fit_for_every_month(spark, tables):
    lines = fuel.drop_lines_containing(fuel._lines(spark, tables), fuel.HEADER_TOKEN)
    loaded = {(r.file_name, r.line_no): r.loaded_at for r in lines.selectExpr("file_name", "line_no", "date_format(loaded_at, 'yyyy-MM-01') as loaded_at").collect()}
    records = fuel.fuel_records(spark, tables).collect()
    month = np.array([loaded[r.file_name, r.line_no] for r in records])
    x, y = np.array([[1.0, *(r[c] for c in fuel.FEATURES)] for r in records]), np.array([r.mpg for r in records])
    found = fuel.fuel_backtest(spark, tables).collect()
    assert [str(r.month) for r in found] == sorted(set(month)) and len(found) > 2
    assert found[0][1:] == (0, int((month == str(found[0].month)).sum()), None, None, None)
    for r in found[1:]:
        before, now = month < str(r.month), month == str(r.month)
        error = x[now] @ np.linalg.lstsq(x[before], y[before], rcond=None)[0] - y[now]
        assert (r.train_rows, r.test_rows) == (before.sum(), now.sum())
        assert (r.rmse, r.bias) == (pytest.approx(np.sqrt((error**2).mean()), rel=1e-6), pytest.approx(error.mean(), abs=1e-6))
        assert r.r2 == pytest.approx(1 - (error**2).sum() / ((y[now] - y[now].mean()) ** 2).sum(), rel=1e-6) if now.sum() > 1 else r.r2 is None
