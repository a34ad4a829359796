"""Intermediate tables of one operator run, removed once their results are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordscale.session import run_folder


class Scratch:
    """Writes tables under the shared checkpoint folder and removes those it wrote."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back, so that a lost executor costs a re-read only."""
        path = run_folder(self.spark, name)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def remove(self) -> None:
        """Delete the tables written so far; nothing may read them afterwards."""
        context = self.spark.sparkContext
        for path in self.paths:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths = []
