"""Parquet tables with a fixed schema, read and written by path.

A table is always read with its explicit schema. That makes an empty or
partially written table readable, and lets older files that lack newer
columns read those columns as null (schema evolution on read). A table may
also name read-only seed locations, such as a snapshot restored from
elsewhere: they are read together with the table's own path, and writes go
only to the table's own path, so a large snapshot never has to be copied.

Limits: appends are not atomic across files and assume one writer per table;
an overwrite replaces the previous files in place. Delta, Iceberg or Hudi can
be used through ``format`` where installed; only Parquet is exercised here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _located(spark: SparkSession, path: str):
    """``path`` and the file system that holds it (local, HDFS or an object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, files = _located(spark, path)
    return bool(files.exists(hadoop_path))


def find_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*`` in it."""
    hadoop_path, files = _located(spark, pattern)
    return [str(found.getPath()) for found in files.globStatus(hadoop_path) or []]


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``."""
    hadoop_path, files = _located(spark, path)
    return [found.getPath().getName() for found in files.listStatus(hadoop_path) if found.isDirectory()]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, making the folders above the new place."""
    (old, files), (new, _) = _located(spark, source), _located(spark, target)
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def set_file_times(spark: SparkSession, paths: Sequence[str], millis: int) -> None:
    """Give files a modification time, by which a file stream orders them. Object stores may not keep it."""
    for path in paths:
        hadoop_path, files = _located(spark, path)
        files.setTimes(hadoop_path, millis, -1)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    hadoop_path, files = _located(spark, path)
    files.delete(hadoop_path, True)


@dataclass(frozen=True)
class Table:
    """A table at ``path`` with ``schema``, optionally partitioned, plus read-only seeds."""

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    seed_paths: tuple[str, ...] = ()
    format: str = "parquet"
    read_options: dict = field(default_factory=dict)
    #: Whether appended rows may bring columns beyond ``schema``.
    evolving: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _read_one(self, spark: SparkSession, path: str, added: bool) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.read_options)
        schema = self.schema
        if self.evolving and added:
            found = reader.option("mergeSchema", "true").load(path).schema
            schema = StructType(schema.fields + [f for f in found.fields if f.name not in self.columns])
        return reader.schema(schema).load(path).select(*schema.fieldNames())

    def locations(self, spark: SparkSession) -> list[str]:
        return [p for p in (*self.seed_paths, self.path) if path_exists(spark, p)]

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.locations(spark))

    def read(self, spark: SparkSession, added: bool = True) -> DataFrame:
        """All rows of the seeds and of the table's own path, in schema column order.

        The added columns of an evolving table follow; rows written before
        them are null there. Finding them means looking into every file, so
        pass ``added=False`` where only known columns are needed.
        """
        parts = [self._read_one(spark, p, added) for p in self.locations(spark)]
        if not parts:
            return spark.createDataFrame([], self.schema)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def append(self, df: DataFrame) -> None:
        """Append rows; the table is created by its first append."""
        self.write(df, self.path)

    def write(self, df: DataFrame, path: str) -> None:
        """Add rows to ``path`` in the table's layout; an evolving table keeps columns that are new to it."""
        added = [c for c in df.columns if c not in self.columns] if self.evolving else []
        writer = df.select(*self.columns, *added).write.mode("append").format(self.format)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(path)

    def overwrite(self, df: DataFrame, only_touched: bool = False) -> None:
        """Replace every row and the stored schema, or just the partitions that ``df`` has rows for."""
        writer = (
            df.write.mode("overwrite")
            .format(self.format)
            .option("partitionOverwriteMode", "dynamic" if only_touched else "static")
        )
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(self.path)

