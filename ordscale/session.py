"""Session helpers shared by jobs: shared checkpoint folder and run-scoped paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must survive executor loss write intermediate tables there.  The
    setting is read from the session; a job never invents a machine-local one.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared checkpoint folder")
    return d.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ordscale-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint root and read it back.

    Cuts the lineage of an expensive intermediate, so a lost executor costs a
    re-read of the written table instead of a recomputation.
    """
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
