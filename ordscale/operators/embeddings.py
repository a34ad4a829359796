"""Ready-made post embeddings: usability checks, joins and centroids."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIM = 24


def embedding_status(dim: int = DIM):
    """'ok', 'null', 'nan' or 'bad_length' for a joined embedding; 'missing' without a row."""
    e = F.col("embedding")
    has_nan = F.exists(e, lambda v: F.isnan(v))
    return (
        F.when(F.col("encoder").isNull() & e.isNull(), F.lit("missing"))
        .when(e.isNull(), F.lit("null"))
        .when(has_nan, F.lit("nan"))
        .when(F.size(e) != dim, F.lit("bad_length"))
        .otherwise(F.lit("ok"))
    )


def read_embeddings(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("post_id").cast("bigint"),
        F.col("encoder").cast("string"),
        F.col("embedding").cast("array<double>"),
    )


def with_embeddings(posts: DataFrame, embeddings: DataFrame, dim: int = DIM) -> DataFrame:
    """Left join on post_id (at most one embedding row per post), adding ``status``."""
    return posts.join(embeddings, "post_id", "left").withColumn("status", embedding_status(dim))


def usable(posts: DataFrame, embeddings: DataFrame, dim: int = DIM) -> DataFrame:
    """Posts that have an 'ok' embedding, with column ``x`` (array<double>)."""
    return (
        with_embeddings(posts, embeddings, dim)
        .filter(F.col("status") == "ok")
        .withColumn("x", F.col("embedding"))
        .drop("embedding", "status")
    )


def coverage(sets: DataFrame, embeddings: DataFrame, dim: int = DIM) -> DataFrame:
    """``sets`` holds (set, post_id) with distinct ids per set; counts per set, encoder, status."""
    j = with_embeddings(sets, embeddings, dim)
    return j.groupBy("set", "encoder", "status").agg(F.count(F.lit(1)).alias("posts"))


def centroids(rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Element-wise mean of ``x`` per label, with the post count."""
    v = rows.select(label_col, array_to_vector("x").alias("_v"))
    agg = v.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("posts"), Summarizer.mean(F.col("_v")).alias("_m")
    )
    return agg.select(label_col, "posts", vector_to_array("_m").alias("centroid"))
