"""Streaming jobs over files that land in several steps, with a restart in
between and a file registered twice: the final output equals the batch job
over the whole table, with no row lost or repeated."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabulon.plans import cars, flowers, fuel, hr
from tabulon.streaming import jobs

CHUNKS = 6


def _chunks(tables: str, table: str) -> list[pa.Table]:
    """The table with the newest files first, cut into pieces at file borders,
    plus a repeat of one piece (a file registered twice)."""
    data = pq.read_table(os.path.join(tables, f"{table}.parquet")).sort_by([("loaded_at", "descending"), ("file_name", "ascending"), ("line_no", "ascending")])
    files = data.column("file_name").to_pylist()
    cuts, step = [0], max(1, len(files) // CHUNKS)
    for i in range(step, len(files), step):
        while i < len(files) and files[i] == files[i - 1]:
            i += 1
        if i < len(files) and i > cuts[-1]:
            cuts.append(i)
    cuts.append(len(files))
    pieces = [data.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]
    return pieces[:2] + [pieces[1]] + pieces[2:]


def _land(folder: str, pieces: list[pa.Table], start: int) -> None:
    for i, piece in enumerate(pieces, start=start):
        path = os.path.join(folder, f"landed-{i:04d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _run_in_two_steps(tables, table, scratch, start):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    pieces = _chunks(tables, table)
    half = len(pieces) // 2
    out = os.path.join(scratch, "out")
    _land(landing, pieces[:half], 0)
    jobs._run(start(landing, out))
    _land(landing, pieces[half:], half)
    jobs._run(start(landing, out))
    return out


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_staff_ingest_equals_batch_records(spark, tables, scratch):
    out = _run_in_two_steps(tables, "staff_lines", scratch, lambda src, o: jobs.start_staff_ingest(spark, src, o, max_files_per_trigger=1))
    got = jobs.read_batches(spark, f"{out}/records", jobs.STAFF_SCHEMA)
    expected = hr.staff_records(spark, tables)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    bad = jobs.read_batches(spark, f"{out}/quarantine", jobs.REJECT_SCHEMA)
    assert _rows(bad, ["file_name", "line_no"]) == _rows(hr.staff_rejected_lines(spark, tables), ["file_name", "line_no"])


def test_fuel_ingest_equals_batch_records(spark, tables, scratch):
    out = _run_in_two_steps(tables, "fuel_lines", scratch, lambda src, o: jobs.start_fuel_ingest(spark, src, o, max_files_per_trigger=1))
    got = jobs.read_batches(spark, f"{out}/records", jobs.FUEL_SCHEMA)
    expected = fuel.fuel_records(spark, tables)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_fuel_scores_equal_batch_predictions(spark, tables, scratch):
    model = fuel.fit_fuel_model(fuel.fuel_records(spark, tables))
    out = _run_in_two_steps(tables, "fuel_lines", scratch, lambda src, o: jobs.start_fuel_score(spark, src, o, model, max_files_per_trigger=2))
    got = _rows(jobs.read_batches(spark, f"{out}/predictions", jobs.SCORE_SCHEMA), ["file_name", "line_no", "label", "prediction"])
    expected = _rows(fuel.fuel_predict_all(spark, tables), ["file_name", "line_no", "label", "prediction"])
    assert len(got) == len(expected)
    for a, b in zip(got, expected, strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], rel=1e-9)


def test_flower_stream_uses_the_fixed_tree(spark, tables, scratch):
    run = flowers.run_classification(spark, tables)
    out = _run_in_two_steps(tables, "flower_lines", scratch, lambda src, o: jobs.start_flower_classify(spark, src, o, run.model, run.labels, max_files_per_trigger=2))
    got = _rows(jobs.read_batches(spark, f"{out}/predictions", jobs.CLASSIFY_SCHEMA), ["file_name", "line_no", "species", "predicted"])
    expected = _rows(run.scored, ["file_name", "line_no", "species", "predicted"])
    assert got == expected


def test_car_stream_assigns_with_fixed_segments(spark, tables, scratch):
    records = cars.car_features(spark, tables)
    model = cars.fit_segments(records)
    out = _run_in_two_steps(tables, "car_lines", scratch, lambda src, o: jobs.start_car_assign(spark, src, o, model, max_files_per_trigger=1))
    got = _rows(jobs.read_batches(spark, f"{out}/assignments", jobs.ASSIGN_SCHEMA), ["file_name", "line_no", "cluster"])
    expected = _rows(cars.assign_segments(records, model), ["file_name", "line_no", "cluster"])
    assert got == expected


def test_running_counts_survive_a_restart(spark, tables, scratch):
    out = _run_in_two_steps(tables, "staff_lines", scratch, lambda src, o: jobs.start_staff_count_by_sex(spark, src, o, max_files_per_trigger=1))
    got = jobs.latest_snapshot(spark, f"{out}/snapshots", jobs.SEX_COUNT_SCHEMA)
    assert _rows(got, ["sexo", "n"]) == _rows(hr.staff_count_by_sex(spark, tables), ["sexo", "n"])


def test_department_report_stream_equals_batch_report(spark, tables, scratch):
    depts = hr.dept_records(spark, tables)
    out = _run_in_two_steps(tables, "staff_lines", scratch, lambda src, o: jobs.start_department_report(spark, src, o, depts, max_files_per_trigger=1))
    got = _rows(jobs.latest_snapshot(spark, f"{out}/snapshots", jobs.REPORT_SCHEMA), ["deptid", "avg_salary", "max_age"])
    expected = _rows(hr.department_report(spark, tables), ["deptid", "avg_salary", "max_age"])
    assert [(a[0], a[2]) for a in got] == [(b[0], b[2]) for b in expected]
    for a, b in zip(got, expected, strict=True):
        assert a[1] == pytest.approx(b[1], rel=1e-9)


def test_state_folder_changes_when_the_source_is_replaced(spark, scratch):
    from tabulon.streaming.runtime import job_folder

    path = os.path.join(scratch, "lines.parquet")
    pq.write_table(pa.table({"x": [1, 2, 3]}), path)
    first = job_folder(spark, "job", path)
    assert job_folder(spark, "job", path) == first
    pq.write_table(pa.table({"x": [1, 2, 3, 4, 5, 6]}), path)
    os.utime(path, (1_800_000_000, 1_800_000_000))
    assert job_folder(spark, "job", path) != first
    assert job_folder(spark, "other", path) != job_folder(spark, "job", path)


def test_a_table_in_part_files_is_streamed_whole(spark, tables, scratch):
    spark.read.parquet(f"{tables}/fuel_lines.parquet").repartition(5).write.parquet(f"{scratch}/fuel_lines.parquet")
    got, expected = jobs.fuel_stream_ingest(spark, scratch), fuel.fuel_records(spark, tables)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="FileNotFound|does not exist"):
        jobs.staff_stream_ingest(spark, scratch)


def test_car_lines_wait_for_the_first_line_of_their_file(spark, tables, scratch):
    data = pq.read_table(os.path.join(tables, "car_lines.parquet")).sort_by([("line_no", "descending")])
    os.makedirs(f"{scratch}/landing")
    third = len(data) // 3 + 1
    _land(f"{scratch}/landing", [data.slice(i * third, third) for i in range(3)], 0)
    records = cars.car_features(spark, tables)
    model = cars.fit_segments(records)
    jobs._run(jobs.start_car_assign(spark, f"{scratch}/landing", f"{scratch}/out", model, max_files_per_trigger=1))
    got = _rows(jobs.car_assignments(spark, f"{scratch}/out", model), ["file_name", "line_no", "cluster"])
    assert got == _rows(cars.assign_segments(records, model), ["file_name", "line_no", "cluster"])


def test_a_half_written_model_is_not_used(spark, tables, scratch):
    # A made-up leftover: the tree's folder is there, the labels never came.
    os.makedirs(f"{scratch}/model/attempt/tree/metadata")
    os.makedirs(f"{scratch}/model/attempt/labels")
    first, labels = jobs.flower_model(spark, tables, f"{scratch}/model")
    again, same = jobs.flower_model(spark, tables, f"{scratch}/model")
    assert labels == same and first.toDebugString.split("\n")[1:] == again.toDebugString.split("\n")[1:]
