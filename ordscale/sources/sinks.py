"""Writers at the end of a job: report tables and ordered prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def write_table(df: DataFrame, path: str, order_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``; with ``order_by`` the part files are
    written in that global order (range-partitioned, not funnelled into one task)."""
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(path)
    else:
        writer.format(fmt).save(path)


def write_predictions(df: DataFrame, path: str, order_col: str = "row_pos") -> None:
    """Write ``post_id, label`` as CSV with a header, in ``order_col`` order.

    Rows are range-partitioned by the order column and sorted within each part
    file; the part files' names follow the partition order, so reading them in
    name order reproduces the delivery order.
    """
    (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .select(F.col("post_id").cast("bigint"), F.col("label").cast("int"))
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def read_in_file_order(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV folder with a 0-based ``file_pos`` giving each row's position
    in the concatenation of its part files (by name), split by split.

    Positions come from per-split row numbers plus per-split offsets; the offset
    table has one row per input split, so it stays small.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", False)
    df = reader.csv(path).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    split = Window.partitionBy("_file", "_block").orderBy("_mono")
    numbered = df.withColumn("_rn", F.row_number().over(split) - 1)
    sizes = numbered.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_file", "_block", "_off")
    return (
        numbered.join(F.broadcast(offsets), ["_file", "_block"])
        .withColumn("file_pos", F.col("_off") + F.col("_rn"))
        .drop("_file", "_block", "_mono", "_rn", "_off")
    )
