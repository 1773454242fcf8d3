"""Appending each micro-batch of a stream to a table exactly once.

A micro-batch becomes one folder of the table. It is written aside under a
name that readers skip, and then moved into place whole. The folder is named
after the query's checkpoint and the batch's number, so when Spark repeats a
batch after a failure, what is already there is seen and left alone.

Spark's own file sink keeps a list of every file it ever wrote and has to read
and rewrite it for ever. Here the folders are the record: those of one load
date lie together in that date's folder, and nothing grows with the table.

The move is atomic on file systems with a real rename, such as HDFS.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventflow.sources.tables import Table, child_folders, find_folders, move_folder, remove_folder


def batch_name(checkpoint_path: str, batch_id: int) -> str:
    """The folder of one micro-batch; the same for all spellings of the checkpoint with or without a last slash."""
    tag = hashlib.sha1(checkpoint_path.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"stream-{tag}-{batch_id:012d}"


class BatchAppender:
    """A ``foreachBatch`` function that appends to ``table``; batches without rows write nothing.

    All rows of one batch must belong to one partition of the table, as they do
    where it is partitioned by load date.
    """

    def __init__(self, table: Table, checkpoint_path: str):
        self.table = table
        self.checkpoint_path = checkpoint_path
        self.first = True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, batch_name(self.checkpoint_path, batch_id)
        # Only the first batch after a start can be one that was written before.
        first, self.first = self.first, False
        parents = "/*" * len(self.table.partition_by)
        if first and find_folders(spark, f"{self.table.path}{parents}/{name}"):
            return
        written = Observation()
        aside = f"{self.table.path}/_unfinished-{name}-{uuid.uuid4().hex[:8]}"
        self.table.write(batch.observe(written, F.count(F.lit(1)).alias("rows")), aside)
        if written.get["rows"]:
            if self.table.partition_by:
                (partition,) = child_folders(spark, aside)
                move_folder(spark, f"{aside}/{partition}", f"{self.table.path}/{partition}/{name}")
            else:
                move_folder(spark, aside, f"{self.table.path}/{name}")
        if self.table.partition_by or not written.get["rows"]:
            remove_folder(spark, aside)
