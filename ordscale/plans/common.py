"""Shared inputs of the table-level jobs: annotated raw posts and the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordscale.operators import cleaning
from ordscale.scale import DEFAULT_SCALE, Scale
from ordscale.sources.tables import load_aliases, read_posts_raw


def annotated_posts(spark: SparkSession, tables_dir: str, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """posts_raw with ``label_clean`` and ``text_clean`` added."""
    aliases = load_aliases(spark, tables_dir)
    return cleaning.annotate_posts(read_posts_raw(spark, tables_dir), scale, aliases)


def verdicts(spark: SparkSession, tables_dir: str, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    return cleaning.text_verdicts(annotated_posts(spark, tables_dir, scale))


def corpus(spark: SparkSession, tables_dir: str, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """The clean corpus of posts_raw: post_id, text, label, source, collected_at."""
    return cleaning.corpus_from_verdicts(verdicts(spark, tables_dir, scale))
