"""Readers for the workflow's input tables.

Inputs are bound by column name and cast to a fixed schema, so extra or
reordered columns are harmless.  A missing input fails before any work starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordscale.scale import DEFAULT_ALIASES, NA_TOKENS

LABELED_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("collected_at", T.StringType()),
    ]
)

UNLABELED_SCHEMA = T.StructType(
    [
        T.StructField("row_pos", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# Largest alias table accepted for a literal lookup map.
MAX_ALIASES = 10_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_input(spark: SparkSession, path: str) -> None:
    """Fail early when an input path does not exist (local or any Hadoop FS)."""
    if "://" not in path and not path.startswith("/"):
        path = os.path.abspath(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"input table not found: {path}")


def bind_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name (case-insensitive) and cast them."""
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in lower]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {df.columns}")
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = table_path(tables_dir, name)
    require_input(spark, path)
    return spark.read.parquet(path)


def read_posts_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bind_columns(read_table(spark, tables_dir, "posts_raw"), LABELED_SCHEMA)


def read_eval_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bind_columns(read_table(spark, tables_dir, "eval_posts"), UNLABELED_SCHEMA)


def null_na_tokens(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn whole values equal to a missing-value token into NULL (exact match)."""
    tokens = list(NA_TOKENS)
    return df.select(
        *[
            F.when(F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw labelled posts from CSV with a header: quoted newlines and doubled
    quotes are honoured, white space is kept, and NA tokens become NULL."""
    require_input(spark, path)
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in LABELED_SCHEMA.fields])
    bound = null_na_tokens(bind_columns(raw, as_text), as_text.fieldNames())
    return bound.withColumn("post_id", F.col("post_id").cast("bigint"))


def load_aliases(spark: SparkSession, tables_dir: str | None) -> dict[str, int]:
    """The scale's word forms from the ``label_aliases`` table, else the defaults.

    The table has a fixed, small size; it is checked before it becomes a
    literal map in the plan.
    """
    if tables_dir is None:
        return dict(DEFAULT_ALIASES)
    path = table_path(tables_dir, "label_aliases")
    try:
        require_input(spark, path)
    except FileNotFoundError:
        return dict(DEFAULT_ALIASES)
    df = spark.read.parquet(path).select(F.lower(F.col("alias")).alias("alias"), F.col("label").cast("int"))
    rows = df.limit(MAX_ALIASES + 1).collect()
    if len(rows) > MAX_ALIASES:
        raise ValueError(f"label_aliases holds more than {MAX_ALIASES} rows")
    return {r["alias"]: r["label"] for r in rows if r["alias"] is not None and r["label"] is not None}


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                      files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream.  A table stored as a folder of part files is
    streamed as is; one stored as a single file is streamed from its folder
    with a file-name filter (the file source needs a folder).

    Every micro-batch reads the tables that it joins and goes through the whole
    state, so it takes all files that have arrived, unless their number is given.
    """
    path = table_path(tables_dir, name)
    require_input(spark, path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
