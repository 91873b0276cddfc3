"""Laws of the end-to-end jobs on the smallest tables, checked against
brute-force computations on the collected rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.plans import cars, flowers, fuel, hr


@pytest.fixture(scope="module")
def fuel_rows(spark, tables):
    return {(r["file_name"], r["line_no"]): r for r in fuel.fuel_records(spark, tables).collect()}


def _ols(rows):
    x = np.array([[1.0] + [r[f] for f in fuel.FEATURES] for r in rows])
    y = np.array([r["mpg"] for r in rows])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    return w


def test_fuel_split_covers_every_record_once(spark, tables, fuel_rows):
    parts = fuel.fuel_split(spark, tables).collect()
    keys = [(r["file_name"], r["line_no"]) for r in parts]
    assert len(keys) == len(set(keys)) == len(fuel_rows)
    n, t = len(parts), sum(r["part"] == "test" for r in parts)
    assert {r["part"] for r in parts} <= {"train", "test"}
    assert abs(t - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_fuel_coefficients_match_brute_force_least_squares(spark, tables, fuel_rows):
    got = {r["term"]: r["coefficient"] for r in fuel.fuel_linreg_coefficients(spark, tables).collect()}
    w = _ols(list(fuel_rows.values()))
    for i, term in enumerate(("intercept", *fuel.FEATURES)):
        assert math.isclose(got[term], w[i], rel_tol=1e-6, abs_tol=1e-8)


def test_fuel_regression_fits_on_exactly_the_records_not_returned(spark, tables, fuel_rows):
    out = fuel.fuel_regression(spark, tables).collect()
    test_keys = {(r["file_name"], r["line_no"]) for r in out}
    train = [r for k, r in fuel_rows.items() if k not in test_keys]
    w = _ols(train)
    for r in out:
        rec = fuel_rows[(r["file_name"], r["line_no"])]
        expected = w[0] + sum(w[i + 1] * rec[f] for i, f in enumerate(fuel.FEATURES))
        assert r["label"] == rec["mpg"]
        assert math.isclose(r["prediction"], expected, rel_tol=1e-6, abs_tol=1e-6)
    report = {r["metric"]: r["value"] for r in fuel.fuel_regression_report(spark, tables).collect()}
    assert report["test_rows"] == len(out) and report["train_rows"] == len(train)
    test_r2 = fuel.fuel_test_r2(spark, tables).first()["r2"]
    assert math.isclose(report["test_r2"], test_r2, rel_tol=1e-9)
    y = np.array([r["label"] for r in out])
    p = np.array([r["prediction"] for r in out])
    assert math.isclose(test_r2, 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-6)


def test_fuel_residuals_by_year_match_brute_force(spark, tables, fuel_rows):
    w = _ols(list(fuel_rows.values()))
    by_year: dict[float, list[float]] = {}
    for r in fuel_rows.values():
        fit = w[0] + sum(w[i + 1] * r[f] for i, f in enumerate(fuel.FEATURES))
        by_year.setdefault(r["model_year"], []).append(r["mpg"] - fit)
    got = {r["model_year"]: r for r in fuel.fuel_residuals_by_year(spark, tables).collect()}
    assert got.keys() == by_year.keys()
    for year, res in by_year.items():
        row, arr = got[year], np.array(res)
        assert row["n"] == len(res)
        assert math.isclose(row["mean_residual"], arr.mean(), abs_tol=1e-6)
        assert math.isclose(row["rmse"], math.sqrt((arr ** 2).mean()), rel_tol=1e-6)
        if len(res) > 1:
            assert math.isclose(row["residual_stddev"], arr.std(ddof=1), rel_tol=1e-6)


def test_flower_tree_laws(spark, tables):
    records = {(r["file_name"], r["line_no"]): r for r in flowers.flower_records(spark, tables).collect()}
    out = flowers.flower_tree(spark, tables).collect()
    test_keys = {(r["file_name"], r["line_no"]) for r in out}
    train_species = {r["species"] for k, r in records.items() if k not in test_keys}
    assert {r["predicted"] for r in out} <= train_species
    assert len({r["predicted"] for r in out}) <= 4
    by_measure = {}
    for r in out:
        rec = records[(r["file_name"], r["line_no"])]
        key = tuple(rec[m] for m in flowers.MEASURES)
        assert by_measure.setdefault(key, r["predicted"]) == r["predicted"]
    acc = flowers.flower_accuracy(spark, tables).first()["accuracy"]
    confusion = flowers.flower_confusion_matrix(spark, tables).collect()
    assert sum(r["n"] for r in confusion) == len(out)
    diagonal = sum(r["n"] for r in confusion if r["species"] == r["predicted"])
    assert math.isclose(acc, diagonal / len(out), rel_tol=1e-12)
    size = flowers.flower_tree_size(spark, tables).first()
    assert size["depth"] <= 2 and size["num_nodes"] <= 7
    report = {r["metric"]: r["value"] for r in flowers.flower_tree_report(spark, tables).collect()}
    assert report["test_rows"] == len(out)
    assert report["train_rows"] + report["test_rows"] == len(records)
    assert math.isclose(report["accuracy"], acc, rel_tol=1e-12)
    assert (report["num_nodes"], report["depth"]) == (size["num_nodes"], size["depth"])


def test_flower_species_index_orders_by_count_then_text(spark, tables):
    rows = flowers.flower_species_counts(spark, tables).collect()
    ordered = sorted(rows, key=lambda r: r["indexed"])
    assert [r["indexed"] for r in ordered] == [float(i) for i in range(len(rows))]
    assert ordered == sorted(rows, key=lambda r: (-r["n"], r["species"]))


def test_car_segments_are_a_kmeans_fixed_point(spark, tables):
    z = {(r["file_name"], r["line_no"]): r for r in cars.car_standardized(spark, tables).collect()}
    seg = {(r["file_name"], r["line_no"]): r["cluster"] for r in cars.car_segments(spark, tables).collect()}
    assert seg.keys() == z.keys()
    assert set(seg.values()) <= {0, 1, 2, 3}
    pts = {k: np.array([z[k][c] for c in cars.INPUTS]) for k in z}
    centres = {c: np.mean([pts[k] for k, v in seg.items() if v == c], axis=0) for c in set(seg.values())}
    for k, c in seg.items():
        own = np.linalg.norm(pts[k] - centres[c])
        for other, centre in centres.items():
            assert own <= np.linalg.norm(pts[k] - centre) * (1 + 1e-3) + 1e-12, (k, c, other)
    sizes = {r["cluster"]: r["n"] for r in cars.car_cluster_sizes(spark, tables).collect()}
    assert sum(sizes.values()) == len(z)
    centres_table = {(r["cluster"], r["feature"]): r["center"] for r in cars.car_kmeans_centers(spark, tables).collect()}
    for c, centre in centres.items():
        for i, f in enumerate(cars.INPUTS):
            assert math.isclose(centres_table[(c, f)], centre[i], rel_tol=1e-9, abs_tol=1e-9)


def test_segment_profile_is_the_centres_in_input_units(spark, tables):
    records = cars.car_features(spark, tables)
    model = cars.fit_segments(records)
    profile = {r["cluster"]: r for r in cars.car_segment_profile(spark, tables).collect()}
    assert sum(r["n"] for r in profile.values()) == records.count()
    for c, row in profile.items():
        for i, f in enumerate(cars.INPUTS):
            mean, std = model.stats[f]
            assert math.isclose(row[f], model.centers[c][i] * std + mean, rel_tol=1e-6, abs_tol=1e-6)


def test_standardized_columns_have_mean_zero_and_deviation_one(spark, tables):
    z = cars.car_standardized(spark, tables)
    row = z.agg(*[F.avg(c).alias(f"m_{c}") for c in cars.INPUTS], *[F.stddev_samp(c).alias(f"s_{c}") for c in cars.INPUTS]).first()
    for c in cars.INPUTS:
        assert abs(row[f"m_{c}"]) < 1e-9 and math.isclose(row[f"s_{c}"], 1.0, rel_tol=1e-9)


def test_staff_counts_sum_to_records(spark, tables):
    n = hr.staff_records(spark, tables).count()
    assert sum(r["n"] for r in hr.staff_count_by_sex(spark, tables).collect()) == n
    keys = hr.staff_records(spark, tables).select("file_name", "line_no")
    assert keys.distinct().count() == n


def test_products_checked_fails_on_a_null_name(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    if spark.read.parquet(os.path.join(odd, "products.parquet")).filter("name IS NULL").count() == 0:
        pytest.skip("the dirty copy has no NULL product name")
    with pytest.raises(Exception, match="nome"):
        hr.products_checked(spark, odd).collect()


def test_tables_without_records_give_empty_results(spark, scratch):
    header = [("a.csv", 1, "SepalLength,SepalWidth,PetalLength,PetalWidth,Species")]
    lines = spark.createDataFrame(header, "file_name string, line_no int, line string")
    lines.write.parquet(f"{scratch}/flower_lines.parquet")
    for job in (flowers.flower_tree, flowers.flower_tree_predict_all, flowers.flower_confusion_matrix, flowers.flower_tree_size, flowers.flower_species_counts):
        assert job(spark, scratch).collect() == []
    assert flowers.flower_accuracy(spark, scratch).collect() == [(None,)]


def test_segments_do_not_depend_on_partitions(spark, tables):
    records = cars.car_features(spark, tables).persist()
    fits = [cars.fit_segments(records.repartition(n)).centers for n in (3, 16)]
    for a, b in zip(*fits, strict=True):
        assert a == pytest.approx(b, rel=1e-9)


def test_every_flower_gets_the_largest_share_of_its_leaf(spark, tables):
    labels = {r["indexed"]: r["species"] for r in flowers.flower_species_counts(spark, tables).collect()}
    rows = flowers.flower_tree_predict_all(spark, tables).collect()
    assert len(rows) == flowers.flower_records(spark, tables).count()
    for r in rows:
        assert sum(r["class_shares"]) == pytest.approx(1)
        assert r["prediction"] == r["class_shares"].index(max(r["class_shares"]))
        assert r["predicted"] == labels[r["prediction"]]


def test_the_staff_preview_is_the_head_of_the_records(spark, tables):
    records = sorted(hr.staff_records(spark, tables).collect(), key=lambda r: (r["file_name"], r["line_no"]))
    assert hr.staff_preview(spark, tables).collect() == records[:20]


def test_depth_choice_predicts_every_record_once_and_takes_the_lowest_best(spark, tables):
    n = flowers.flower_records(spark, tables).count()
    rows = sorted(flowers.flower_depth_choice(spark, tables).collect())
    assert [(r.depth, r.n) for r in rows] == [(d, n) for d in range(1, 6)]
    best = max(r.accuracy for r in rows)
    assert [r.depth for r in rows if r.chosen] == [min(r.depth for r in rows if r.accuracy == best)]
    one_run = flowers.flower_accuracy(spark, tables).first()["accuracy"]
    assert abs(rows[1].accuracy - one_run) < 0.05 + 2 / math.sqrt(n)


def test_staff_schema_counts_each_line_once(spark, tables):
    found = {r.field: (r.type, r.n) for r in hr.staff_schema(spark, tables).collect()}
    records = hr.staff_records(spark, tables).collect()
    assert set(hr.STAFF_FIELDS) <= set(found)
    for field in hr.STAFF_FIELDS:
        assert found[field] == ("string", sum(r[field] is not None for r in records))
