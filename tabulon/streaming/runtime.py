"""Building blocks of the streaming jobs: where state lives, how landed
lines are read as a stream and de-duplicated, and how each micro-batch is
written so that a replayed batch replaces itself instead of adding rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabulon import __version__
from tabulon.session import shared_folder
from tabulon.sources.landed import LINE_KEY, LINE_SCHEMA

BATCH_COLUMN = "batch_id"


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, fitted models and output tables go below it, so
    that they survive executor and driver restarts. The setting must name
    storage every node can reach. Without it, the folder set by
    ``SparkContext.setCheckpointDir`` is used; that one is private to the
    application, so state then survives only within it.
    """
    root = shared_folder(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state")
    return root


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Path, total size and latest modification time of ``path``: a source
    that is replaced in place gets a new fingerprint."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return path
    size = fs.getContentSummary(p).getLength()
    return f"{path}|{size}|{fs.getFileStatus(p).getModificationTime()}"


def job_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """A stable folder for one job over its sources; rerunning the job with
    the same, unchanged sources resumes from the state kept there."""
    key = "\n".join(source_fingerprint(spark, s) for s in sources)
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{state_root(spark)}/tabulon-streams/v{__version__}/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def landed_table(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern by which a stream reads a table, whether it is
    one Parquet file or a folder of part files. Fails if there is neither."""
    file = f"{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{file}")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (f"{tables_dir}/{file}", "*.parquet") if status.isDirectory() else (tables_dir, file)


def line_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed lines as a stream: every new Parquet file under ``source_dir``
    whose name matches ``pattern`` is read once."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def unique_lines(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Drops copies of a line (same file name and line number).

    Every line is kept, however late its file lands; the state, one key per
    line, is best held in RocksDB. A caller who knows that nothing lands later
    than ``lateness`` behind the newest ``loaded_at`` can bound the state by
    it; lines that are later still are then lost.
    """
    if lateness is None:
        return lines.dropDuplicates(list(LINE_KEY))
    return lines.withWatermark("loaded_at", lateness).dropDuplicatesWithinWatermark(list(LINE_KEY))


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Writes one micro-batch into its own ``batch_id`` partition.

    Overwriting that one partition makes the write idempotent: if the batch
    is replayed after a failure, its output replaces the earlier attempt.
    """
    df.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``table_dir``."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).option("basePath", table_dir).parquet(table_dir).select(
        *[f.name for f in schema.fields]
    )


def finished_save(spark: SparkSession, folder: str, last: str) -> str | None:
    """A subfolder of ``folder`` in which the table ``last`` was written to its
    end, or None. Each attempt to save a model has a subfolder of its own and
    writes ``last`` at the end, so one that died halfway is never read."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempts = sorted(s.getPath().toString() for s in fs.listStatus(root)) if fs.exists(root) else []
    return next((a for a in attempts if path_exists(spark, f"{a}/{last}/_SUCCESS")), None)


def new_save(folder: str) -> str:
    """The subfolder of ``folder`` for a new attempt to save a model."""
    return f"{folder}/{uuid.uuid4().hex}"


def latest_snapshot(
    spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The newest complete snapshot written by ``write_batch`` under
    ``table_dir``: only that one ``batch_id`` partition is read, found by
    listing the partition folders, so reading stays as small as one
    snapshot however many batches ran. With ``before``, only snapshots of
    earlier batches count, so a replayed batch starts from what it saw first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest = None
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
                done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                batch = int(name.split("=", 1)[1])
                if fs.exists(done) and (newest is None or batch > newest) and (before is None or batch < before):
                    newest = batch
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/{BATCH_COLUMN}={newest}")


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Starts ``stream`` with ``handle(batch, batch_id)`` run on each
    micro-batch. By default it processes what has landed and stops."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
