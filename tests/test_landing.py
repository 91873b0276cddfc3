"""The landing load: every line once, whatever happens to a run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabulon.plans import cars, flowers, fuel, hr, landing
from tabulon.sources.publication import Publication, Run

RECORDS = {"fuel": fuel.fuel_records, "car": cars.car_features, "flower": flowers.flower_records, "staff": hr.staff_records}
REJECTED = {"fuel": fuel.fuel_malformed_lines, "car": cars.car_malformed_lines, "flower": flowers.flower_malformed_lines, "staff": hr.staff_rejected_lines}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def two_days(spark, tables, scratch):
    """The given tables, first without every third file, then whole."""
    folders = []
    for day, later in enumerate((F.xxhash64("file_name") % 3 != 0, F.lit(True))):
        folders.append(os.path.join(scratch, f"day{day}"))
        for data_set in landing.DATA_SETS.values():
            spark.read.parquet(f"{tables}/{data_set.table}.parquet").where(later).write.parquet(f"{folders[-1]}/{data_set.table}.parquet")
    return folders


def check(spark, loaded: landing.LandedTables, folder: str):
    """The tables hold each record and rejected line of ``folder`` once, and the accounts say so."""
    counts = {}
    for name in landing.DATA_SETS:
        records, expected = loaded.records(name), RECORDS[name](spark, folder)
        assert records.columns == expected.columns and rows(records) == rows(expected)
        for r in records.groupBy("file_name").count().collect():
            counts[name, r.file_name, "records"] = r["count"]
    rejected = loaded.rejected()
    for name in landing.DATA_SETS:
        assert rows(rejected.where(F.col("data_set") == name).drop("data_set")) == rows(REJECTED[name](spark, folder))
    for r in rejected.groupBy("data_set", "file_name").count().collect():
        counts[r.data_set, r.file_name, "rejected"] = r["count"]
    accounts = loaded.accounts().collect()
    assert len({(a.data_set, a.file_name) for a in accounts}) == len(accounts)
    for a in accounts:
        assert a.lines == a.headers + a.records + a.rejected
        assert (a.records, a.rejected) == tuple(counts.get((a.data_set, a.file_name, kind), 0) for kind in ("records", "rejected"))


def test_later_runs_add_new_files_only(spark, two_days, scratch):
    loaded = landing.LandedTables(spark, f"{scratch}/out")
    assert loaded.accounts().isEmpty() and loaded.records("car").isEmpty()
    for day, folder in enumerate(two_days):
        loaded.load(folder)
        check(spark, loaded, folder)
        loaded.load(folder)
        assert len(loaded.published.finished()) == day + 1
    check(spark, loaded, two_days[1])


def test_a_run_that_dies_leaves_nothing_behind(spark, tables, scratch, monkeypatch):
    loaded = landing.LandedTables(spark, f"{scratch}/out")
    write = Run.write

    def dies(run, table, *args, **kwargs):
        if table == "staff":
            raise OSError("the machine is gone")
        write(run, table, *args, **kwargs)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(Run, "write", dies)
        loaded.load(tables)
    assert loaded.accounts().isEmpty() and loaded.records("fuel").isEmpty()
    loaded.load(tables)
    check(spark, loaded, tables)


def test_of_two_runs_at_once_one_publishes(spark, scratch):
    published = Publication(spark, f"{scratch}/out")
    first, second = published.begin(), published.begin()
    for run, n in ((first, 3), (second, 4)):
        run.write("t", spark.range(n))
    first.publish()
    with pytest.raises(Exception, match="exist"):
        second.publish()
    assert published.read("t", "id bigint").count() == 3
    published.begin().discard()
    assert published.read("t", "id bigint").count() == 3


def test_before_the_first_run_there_is_nothing_to_join_with(spark, scratch):
    published = Publication(spark, f"{scratch}/out")
    new = spark.range(5).join(published.read("t", "id bigint"), "id", "left_anti")
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()
    assert new.count() == 5
