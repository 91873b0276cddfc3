"""Tables that are published together, or not at all.

A run writes its part of each table into a folder that no reader looks into.
Only its last step, the renaming of one small file, puts the run on the list
of finished ones, and with it all its tables at once. So readers never see
half a run, and one that died leaves nothing but folders off the list:

    <table>/run=<name>/...   what a run wrote, finished or not
    finished/000000          the name of the first finished run, and so on

Runs that overlap can't both publish: they aim at the same place on the list,
and the file system gives it to one of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Publication:
    """The published tables in ``folder``, which all executors must reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path("").getFileSystem(self._settings)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def finished(self) -> list[str]:
        """The names of all finished runs, oldest first."""
        listed = self._path("finished")
        if not self._files.exists(listed):
            return []
        found = []
        for status in sorted(self._files.listStatus(listed), key=lambda s: s.getPath().getName()):
            file = self._files.open(status.getPath())
            found.append(file.readLine())
            file.close()
        return found

    def read(self, table: str, schema: str) -> DataFrame:
        """A table as all finished runs together hold it."""
        columns = T.StructType.fromDDL(schema)
        paths = [f"{self.folder}/{table}/run={run}" for run in self.finished()]
        if not paths:
            # With the limit, Spark plans with an empty table, not one of unknown size: joins with it shuffle nothing.
            return self.spark.createDataFrame([], columns).limit(0)
        return self.spark.read.schema(columns).option("basePath", f"{self.folder}/{table}").parquet(*paths).select(*columns.names)

    def begin(self) -> Run:
        """A new run, with a folder of its own."""
        return Run(self, uuid.uuid4().hex, len(self.finished()))


class Run:
    """Tables that are being written, for ``publish`` or ``discard``."""

    def __init__(self, publication: Publication, name: str, number: int):
        self._publication, self._name, self._number = publication, name, number
        self._tables: list[str] = []

    def folder(self, table: str) -> str:
        """Where this run writes a table."""
        return f"{self._publication.folder}/{table}/run={self._name}"

    def write(self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Writes one table of this run."""
        self._tables.append(table)
        rows.write.partitionBy(*partition_by).parquet(self.folder(table))

    def publish(self) -> None:
        """Makes all tables of this run visible in one step. Fails, and shows
        nothing, if another run has published since this one began."""
        to = self._publication
        to._files.mkdirs(to._path("finished"))
        note, place = to._path(f"started/{self._name}"), to._path(f"finished/{self._number:06d}")
        file = to._files.create(note, False)
        file.writeBytes(self._name)
        file.close()
        options = to.spark.sparkContext._gateway.new_array(to._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        files = to._jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), to._settings)
        files.rename(note, place, options)

    def discard(self) -> None:
        """Removes what this run has written."""
        for table in self._tables:
            self._publication._files.delete(self._publication._path(f"{table}/run={self._name}"), True)
