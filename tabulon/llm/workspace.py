"""Intermediate tables in the folder that all executors share.

A job with several passes writes what the passes have in common once, as
Parquet. That cuts the lineage, and a lost executor loses none of it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import shared_folder


#: Up to so many rows of a few fixed-width columns, some 100 MB, are broadcast.
BROADCAST_ROWS = 1_000_000


def bounded(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``keys``, a narrow table, marked for broadcasting if it is small.

    Joining long texts with a few keys then moves no text. Beyond ``rows``
    the table is left as it is, and Spark joins by a shuffle.
    """
    return F.broadcast(keys) if keys.limit(rows + 1).count() <= rows else keys


class Workspace:
    """A new folder of its own inside the shared checkpoint folder.

    The session names the shared folder in ``spark.checkpoint.dir``; only
    where it names none, as in local runs, a temporary folder is set.
    """

    def __init__(self, spark: SparkSession, name: str):
        root = shared_folder(spark)
        if root is None:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabulon-"))
            root = shared_folder(spark)
        self.spark = spark
        self.path = f"{root}/{name}-{uuid.uuid4().hex}"
        self._written = 0

    def stage(self, df: DataFrame) -> DataFrame:
        """``df`` written as a Parquet table and read back."""
        self._written += 1
        path = f"{self.path}/{self._written:03d}"
        df.write.parquet(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        staged.staged_at = path
        return staged

    def discard(self, staged: DataFrame) -> None:
        """Deletes a table that ``stage`` of this workspace returned."""
        path = getattr(staged, "staged_at", "")
        if path.startswith(f"{self.path}/"):
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
