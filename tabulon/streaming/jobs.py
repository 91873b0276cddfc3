"""The HR, fuel, flower and car jobs as Structured Streaming queries.

Landed line files are read as they arrive. Copies of a line (a file
registered twice) are dropped by keyed de-duplication. Every micro-batch is written into its own ``batch_id``
partition, so a batch replayed after a failure replaces its first attempt:
with the checkpoint, a stop and restart neither loses nor repeats rows.
Running aggregates write a complete snapshot per batch instead, and readers
take the newest one.

Each job has a ``start_*`` function for a long-running deployment (explicit
source and output; ``available_now=False`` with a ``processing_time`` such
as ``"1 minute"`` keeps it running) and a ``(spark, tables_dir)`` function
that processes everything landed so far, stops, and returns the output
table.
Models used by the scoring jobs are fitted once over the whole table before
the stream starts and saved beside the job's state, so a restarted stream
keeps using the same model.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabulon.functions.parsing import decimal_number
from tabulon.operators.regression import TERMS_SCHEMA, LinearFit, prediction_expr
from tabulon.plans import cars, flowers, fuel, hr
from tabulon.streaming.runtime import (
    finished_save,
    job_folder,
    landed_table,
    latest_snapshot,
    line_stream,
    new_save,
    read_batches,
    start_batches,
    unique_lines,
    write_batch,
)

STAFF_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in hr.STAFF_FIELDS]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
FUEL_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f.name, T.DoubleType()) for f in fuel.FUEL_FIELDS]
)
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)
CLASSIFY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("species", T.StringType()),
        T.StructField("predicted", T.StringType()),
    ]
)
ASSIGN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)
SEX_COUNT_SCHEMA = T.StructType(
    [T.StructField("sexo", T.StringType()), T.StructField("n", T.LongType())]
)
# Files that a registered job takes into one micro-batch.
FILES_PER_BATCH = 1000

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("deptid", T.StringType()),
        T.StructField("avg_salary", T.DoubleType()),
        T.StructField("max_age", T.StringType()),
    ]
)


def _lines(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    max_files_per_trigger: int | None,
    lateness: str | None,
) -> DataFrame:
    stream = line_stream(spark, source_dir, pattern, max_files_per_trigger)
    return unique_lines(stream, lateness).select("file_name", "line_no", "line")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingestion


def start_staff_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Employee lines to typed rows (``records``) and bad lines
    (``quarantine``) under ``out_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        parsed = hr.parse_staff_lines(batch)
        write_batch(parsed.records, f"{out_dir}/records", batch_id)
        write_batch(parsed.rejects, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    lines = _lines(spark, source_dir, pattern, max_files_per_trigger, lateness)
    return start_batches(lines, handle, f"{out_dir}/_checkpoint", available_now, processing_time)


def start_fuel_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Fuel lines to numeric records (``records``) and unparseable data
    lines (``quarantine``) under ``out_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        parsed = fuel.parse_fuel_lines(batch)
        write_batch(parsed.records, f"{out_dir}/records", batch_id)
        write_batch(parsed.rejects, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    lines = _lines(spark, source_dir, pattern, max_files_per_trigger, lateness)
    return start_batches(lines, handle, f"{out_dir}/_checkpoint", available_now, processing_time)


def staff_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``staff_lines`` to completion; returns the written rows."""
    out = job_folder(spark, "staff_ingest", f"{tables_dir}/staff_lines.parquet")
    source, pattern = landed_table(spark, tables_dir, "staff_lines")
    _run(start_staff_ingest(spark, source, out, pattern, max_files_per_trigger=FILES_PER_BATCH))
    return read_batches(spark, f"{out}/records", STAFF_SCHEMA)


def fuel_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``fuel_lines`` to completion; returns the written records."""
    out = job_folder(spark, "fuel_ingest", f"{tables_dir}/fuel_lines.parquet")
    source, pattern = landed_table(spark, tables_dir, "fuel_lines")
    _run(start_fuel_ingest(spark, source, out, pattern, max_files_per_trigger=FILES_PER_BATCH))
    return read_batches(spark, f"{out}/records", FUEL_SCHEMA)


# ------------------------------------------------------------------ scoring


def fuel_model(spark: SparkSession, tables_dir: str, model_dir: str) -> LinearFit:
    """The fuel model saved under ``model_dir`` as ``(term, coefficient)`` rows,
    fitted over all fuel records of ``tables_dir`` the first time."""
    if saved := finished_save(spark, model_dir, "terms"):
        rows = spark.read.schema(TERMS_SCHEMA).parquet(f"{saved}/terms").collect()
        by_term = {r["term"]: r["coefficient"] for r in rows}
        return LinearFit.from_terms([(t, by_term[t]) for t in ("intercept", *fuel.FEATURES)])
    model = fuel.fit_fuel_model(fuel.fuel_records(spark, tables_dir))
    spark.createDataFrame(model.terms(), TERMS_SCHEMA).coalesce(1).write.parquet(f"{new_save(model_dir)}/terms")
    return model


def start_fuel_score(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    model: LinearFit,
    pattern: str = "*.parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Scores fuel records with a fixed model as their lines land."""
    predict = prediction_expr(model, fuel.FEATURES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = fuel.parse_fuel_lines(batch).records
        scored = records.select(
            "file_name", "line_no", F.col(fuel.LABEL).alias("label"), predict.alias("prediction")
        )
        write_batch(scored, f"{out_dir}/predictions", batch_id)

    lines = _lines(spark, source_dir, pattern, max_files_per_trigger, lateness)
    return start_batches(lines, handle, f"{out_dir}/_checkpoint", available_now, processing_time)


def fuel_stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the fuel model over ``fuel_lines``, then streams the lines and
    scores them; returns the written predictions."""
    out = job_folder(spark, "fuel_score", f"{tables_dir}/fuel_lines.parquet")
    model = fuel_model(spark, tables_dir, f"{out}/model")
    source, pattern = landed_table(spark, tables_dir, "fuel_lines")
    _run(start_fuel_score(spark, source, out, model, pattern, max_files_per_trigger=FILES_PER_BATCH))
    return read_batches(spark, f"{out}/predictions", SCORE_SCHEMA)


def flower_model(
    spark: SparkSession, tables_dir: str, model_dir: str
) -> tuple[DecisionTreeClassificationModel | None, list[str]]:
    """The species tree and label list saved under ``model_dir``, fitted as in
    the classification job (labels over all records, tree on the 70% part)
    the first time. Without training records there is no tree to save."""
    if saved := finished_save(spark, model_dir, "labels"):
        labels = [r["label"] for r in spark.read.parquet(f"{saved}/labels").orderBy("idx").collect()]
        return DecisionTreeClassificationModel.load(f"{saved}/tree"), labels
    run = flowers.run_classification(spark, tables_dir)
    if run.model is not None:
        saved = new_save(model_dir)
        run.model.write().save(f"{saved}/tree")
        labels = spark.createDataFrame(list(enumerate(run.labels)), "idx int, label string")
        labels.coalesce(1).write.parquet(f"{saved}/labels")
    return run.model, run.labels


def start_flower_classify(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    model: DecisionTreeClassificationModel | None,
    labels: list[str],
    pattern: str = "*.parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Predicts the species of flower records with a fixed tree as their
    lines land."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = flowers.parse_flower_lines(batch).records
        scored = flowers.predict_species(model, labels, records)
        write_batch(scored.select("file_name", "line_no", "species", "predicted"), f"{out_dir}/predictions", batch_id)

    lines = _lines(spark, source_dir, pattern, max_files_per_trigger, lateness)
    return start_batches(lines, handle, f"{out_dir}/_checkpoint", available_now, processing_time)


def flower_stream_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the species tree, then streams ``flower_lines`` and classifies
    them; returns the written predictions."""
    out = job_folder(spark, "flower_classify", f"{tables_dir}/flower_lines.parquet")
    model, labels = flower_model(spark, tables_dir, f"{out}/model")
    source, pattern = landed_table(spark, tables_dir, "flower_lines")
    _run(start_flower_classify(spark, source, out, model, labels, pattern, max_files_per_trigger=FILES_PER_BATCH))
    return read_batches(spark, f"{out}/predictions", CLASSIFY_SCHEMA)


def segment_model(spark: SparkSession, tables_dir: str, model_dir: str) -> cars.SegmentModel:
    """Means, deviations and centres saved under ``model_dir``, fitted over all
    car records of ``tables_dir`` the first time."""
    if saved := finished_save(spark, model_dir, "segments"):
        row = spark.read.parquet(f"{saved}/segments").first()
        stats = {s["feature"]: (s["mean"], s["stddev"]) for s in row["stats"]}
        return cars.SegmentModel(stats, [list(c) for c in row["centers"]])
    model = cars.fit_segments(cars.car_features(spark, tables_dir))
    stats = [(f, model.stats[f][0], model.stats[f][1]) for f in cars.INPUTS]
    spark.createDataFrame(
        [(stats, model.centers)],
        "stats array<struct<feature:string, mean:double, stddev:double>>, centers array<array<double>>",
    ).coalesce(1).write.parquet(f"{new_save(model_dir)}/segments")
    return model


def start_car_assign(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    model: cars.SegmentModel,
    pattern: str = "*.parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Assigns car lines to fixed segments as they land.

    A file's first line is its header, and lines equal to it are dropped. So
    a file's lines wait in ``waiting`` until its first line is there. Both the
    first lines seen so far, one small row per file, and the waiting lines are
    written as a snapshot per batch, and the next batch starts from these.
    """
    firsts_dir, waiting_dir = f"{out_dir}/first_lines", f"{out_dir}/waiting"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        firsts = latest_snapshot(spark, firsts_dir, REJECT_SCHEMA, before=batch_id)
        write_batch(firsts.unionByName(batch.filter(F.col("line_no") == 1)), firsts_dir, batch_id)
        firsts = latest_snapshot(spark, firsts_dir, REJECT_SCHEMA)
        lines = latest_snapshot(spark, waiting_dir, REJECT_SCHEMA, before=batch_id).unionByName(batch)
        known = firsts.select("file_name")
        write_batch(lines.join(known, "file_name", "left_anti"), waiting_dir, batch_id)
        records = cars.parse_car_lines(lines.join(known, "file_name", "left_semi"), firsts).records
        assigned = cars.assign_segments(records, model)
        write_batch(assigned.select("file_name", "line_no", "cluster"), f"{out_dir}/assignments", batch_id)
        batch.unpersist()

    lines = _lines(spark, source_dir, pattern, max_files_per_trigger, lateness)
    return start_batches(lines, handle, f"{out_dir}/_checkpoint", available_now, processing_time)


def car_assignments(spark: SparkSession, out_dir: str, model: cars.SegmentModel) -> DataFrame:
    """The segments written by ``start_car_assign``, and those of the lines
    that still wait: as long as a file has no first line, it has no header."""
    waiting = cars.parse_car_lines(latest_snapshot(spark, f"{out_dir}/waiting", REJECT_SCHEMA)).records
    assigned = cars.assign_segments(waiting, model).select("file_name", "line_no", "cluster")
    return read_batches(spark, f"{out_dir}/assignments", ASSIGN_SCHEMA).unionByName(assigned)


def car_stream_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the segments, then streams ``car_lines`` and assigns them;
    returns the written assignments."""
    out = job_folder(spark, "car_assign", f"{tables_dir}/car_lines.parquet")
    model = segment_model(spark, tables_dir, f"{out}/model")
    source, pattern = landed_table(spark, tables_dir, "car_lines")
    _run(start_car_assign(spark, source, out, model, pattern, max_files_per_trigger=FILES_PER_BATCH))
    return car_assignments(spark, out, model)


# ------------------------------------------------------- running aggregates


def start_staff_count_by_sex(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Running count of employees per exact ``sexo`` value.

    The counts are streaming aggregation state in the checkpoint; each batch
    writes a complete snapshot of the (few) groups under ``out_dir``.
    """
    lines = _lines(spark, source_dir, pattern, max_files_per_trigger, lateness)
    counts = hr.parse_staff_lines(lines).records.groupBy("sexo").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/snapshots", batch_id)

    return start_batches(counts, handle, f"{out_dir}/_checkpoint", available_now, processing_time, output_mode="complete")


def staff_stream_count_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``staff_lines`` to completion; returns the current counts."""
    out = job_folder(spark, "staff_count_by_sex", f"{tables_dir}/staff_lines.parquet")
    source, pattern = landed_table(spark, tables_dir, "staff_lines")
    _run(start_staff_count_by_sex(spark, source, out, pattern, max_files_per_trigger=FILES_PER_BATCH))
    return latest_snapshot(spark, f"{out}/snapshots", SEX_COUNT_SCHEMA)


def start_department_report(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    departments: DataFrame,
    pattern: str = "*.parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
    older_than: float = 30,
) -> StreamingQuery:
    """The department report kept up to date as employee lines land.

    Employees older than ``older_than`` in a known department (a semi join
    with the fixed dictionary) are aggregated
    per department in streaming state; each batch writes a complete
    snapshot of the report under ``out_dir``.
    """
    lines = _lines(spark, source_dir, pattern, max_files_per_trigger, lateness)
    staff = hr.parse_staff_lines(lines).records
    older = staff.filter(decimal_number("idade") > F.lit(float(older_than)))
    known = departments.select(F.col("id").alias("deptid")).filter(F.col("deptid").isNotNull()).distinct()
    matched = older.join(known, "deptid", "left_semi")
    report = matched.groupBy("deptid").agg(
        F.avg(decimal_number("salario")).alias("avg_salary"), F.max("idade").alias("max_age")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/snapshots", batch_id)

    return start_batches(report, handle, f"{out_dir}/_checkpoint", available_now, processing_time, output_mode="complete")


def department_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``staff_lines`` against ``dept_json`` to completion; returns
    the current report."""
    out = job_folder(spark, "department_report", f"{tables_dir}/staff_lines.parquet", f"{tables_dir}/dept_json.parquet")
    depts = hr.dept_records(spark, tables_dir)
    source, pattern = landed_table(spark, tables_dir, "staff_lines")
    _run(start_department_report(spark, source, out, depts, pattern, max_files_per_trigger=FILES_PER_BATCH))
    return latest_snapshot(spark, f"{out}/snapshots", REPORT_SCHEMA)
