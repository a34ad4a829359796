"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage is a function of a session, the documents its predecessor kept and
the folder of tables.  ``run`` writes each stage's result as Parquet and reads it
again for the next, so a failed run can resume from files and no plan grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordscale.llm import bpe, decontamination, line_dedup, shingle_join, toxicity
from ordscale.llm.queries import tokenizer_file
from ordscale.session import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on their labels, doesn't reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier place."""
    return line_dedup.drop_repeated_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.drop_similar(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens and ids (4 bytes each, little-endian)."""
    encoded = bpe.encode_documents(docs, tokenizer_file())
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_similar_documents),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
