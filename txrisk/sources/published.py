"""A table that is replaced as a whole, with one current version at any time.

Each version is written to a folder of its own and becomes current only when a
record of it is added to the table's log, after all its data are stored.  A job
that fails halfway leaves the earlier version current, readers that are under way
keep their files, and nothing is deleted: old versions are left to the storage's
retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class PublishedTable:
    """The table stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> str | None:
        """Folder of the version published last, or None before the first."""
        try:
            log = self.spark.read.schema("number long, version string").parquet(f"{self.folder}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        last = log.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
        return f"{self.folder}/{last['version']}" if last else None

    def read(self) -> DataFrame:
        """The current version."""
        path = self.current()
        if path is None:
            raise FileNotFoundError(f"no version of {self.folder} was published yet")
        return self.spark.read.parquet(path)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, make them the current version and return them as stored."""
        version = f"version-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{version}")
        # Numbers only grow, whatever the clocks of the machines that publish.
        earlier = self.current()
        number = 1
        if earlier is not None:
            number += self.spark.read.parquet(f"{self.folder}/log").agg(F.max("number")).first()[0]
        record = self.spark.createDataFrame([(number, version)], "number long, version string")
        record.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return self.spark.read.parquet(f"{self.folder}/{version}")
