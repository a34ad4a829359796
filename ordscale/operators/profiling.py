"""Profiling reports over raw posts and the clean corpus.

Every report is a grouped aggregate.  Shares use a window over the already
aggregated rows (at most one row per group), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordscale.functions.text import char_length, has_entity, has_handle, has_link
from ordscale.functions.times import month_start, parse_collected_at
from ordscale.scale import DEFAULT_SCALE, Scale


def _share(count_col: str, *partition: str):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.col(count_col) / F.sum(count_col).over(w)


def class_distribution(corpus: DataFrame) -> DataFrame:
    """Count and share of each label present, in label order."""
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("label", "count", _share("count").alias("share")).orderBy("label")


def source_class_distribution(corpus: DataFrame) -> DataFrame:
    counts = corpus.groupBy("source", "label").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("source", "label", "count", _share("count", "source").alias("share"))


def monthly_class_distribution(corpus: DataFrame) -> DataFrame:
    month = month_start(parse_collected_at("collected_at"))
    counts = corpus.groupBy(month.alias("month"), "label").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("month", "label", "count", _share("count", "month").alias("share"))


def balanced_weights(corpus: DataFrame, label_col: str = "label") -> DataFrame:
    """Weight of a class = rows / (classes present * class rows)."""
    counts = corpus.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    weight = F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))
    return counts.select(F.col(label_col).alias("label"), "rows", weight.cast("double").alias("weight"))


def text_length_profile(corpus: DataFrame) -> DataFrame:
    n = char_length("text")
    return corpus.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min(n).cast("int").alias("min_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.avg(n).cast("double").alias("mean_chars"),
    )


def case_variant_texts(corpus: DataFrame) -> DataFrame:
    """Corpus texts equal up to letter case, which cleaning keeps apart."""
    return (
        corpus.groupBy(F.lower("text").alias("folded"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.size(F.collect_set("label")).cast("int").alias("labels"),
            F.min("label").alias("min_label"),
            F.max("label").alias("max_label"),
        )
        .filter(F.col("variants") >= 2)
    )


def duplicate_group_sizes(annotated: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` cleaned texts with most raw rows, with their label spread."""
    nonempty = annotated.filter(F.length("text_clean") > 0)
    groups = nonempty.groupBy("text_clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("post_id").alias("distinct_posts"),
        F.count("label_clean").alias("valid_labels"),
        F.size(F.collect_set("label_clean")).cast("int").alias("distinct_labels"),
    )
    return groups.orderBy(F.desc("rows"), F.asc("text_clean")).limit(top)


def hot_text_report(annotated: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Label mix of the single most repeated non-empty cleaned text.

    One aggregate per text carries its row count and a count per label (the
    labels are the K scale values or NULL, so the buffer is fixed-width and
    combines map-side); an ordered limit picks the top text, whose label counts
    become the rows.  The total row count is a scan-only count.
    """
    total = annotated.count()
    lab = F.col("label_clean")
    cells = [F.sum(F.when(lab == i, 1).otherwise(0)).alias(f"_n{i}") for i in range(scale.k)]
    cells.append(F.sum(F.when(lab.isNull(), 1).otherwise(0)).alias("_nnull"))
    top = (
        annotated.filter(F.length("text_clean") > 0)
        .groupBy("text_clean")
        .agg(F.count(F.lit(1)).alias("_n"), *cells)
        .orderBy(F.desc("_n"), F.asc("text_clean"))
        .limit(1)
    )
    per_label = F.array(
        *[F.struct(F.lit(i).cast("int").alias("label_clean"), F.col(f"_n{i}").alias("rows")) for i in range(scale.k)],
        F.struct(F.lit(None).cast("int").alias("label_clean"), F.col("_nnull").alias("rows")),
    )
    mix = top.select("text_clean", F.inline(per_label)).filter(F.col("rows") > 0)
    return mix.select(
        "text_clean", "label_clean", F.col("rows").cast("bigint"), (F.col("rows") / F.lit(float(total))).alias("share")
    )


def invalid_label_report(annotated: DataFrame) -> DataFrame:
    return annotated.filter(F.col("label_clean").isNull()).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def label_noise_by_source(annotated: DataFrame) -> DataFrame:
    """Per source: rows lost to invalid labels, empty text, conflicts, duplicates.

    One aggregate per (text, source) carries the counts, the usable label range
    and the smallest kept-row candidate; a window over each text's few rows (one
    per source) turns those into the text's verdict.  So the input is read and
    normalised once, no join is needed, and a hot text is combined map-side.
    """
    usable = F.col("label_clean").isNotNull() & F.coalesce(F.length("text_clean") > 0, F.lit(False))
    per_ts = annotated.groupBy("text_clean", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("label_clean").isNull(), 1).otherwise(0)).alias("invalid_label"),
        F.sum(F.when(F.col("label_clean").isNotNull() & ~usable, 1).otherwise(0)).alias("empty_text"),
        F.sum(F.when(usable, 1).otherwise(0)).alias("usable"),
        F.min(F.when(usable, F.col("label_clean"))).alias("lo"),
        F.max(F.when(usable, F.col("label_clean"))).alias("hi"),
        F.min(
            F.when(usable, F.struct(F.col("post_id"), F.col("source"), F.col("collected_at"), F.col("label_clean")))
        ).alias("keep"),
    )
    text = Window.partitionBy("text_clean")
    j = per_ts.select(
        "source", "rows", "invalid_label", "empty_text", "usable",
        F.coalesce(F.min("lo").over(text) != F.max("hi").over(text), F.lit(False)).alias("conflict"),
        F.min("keep").over(text)["source"].alias("kept_source"),
    )
    conflict = F.col("conflict")
    kept_here = (~conflict) & (F.col("usable") > 0) & F.col("kept_source").eqNullSafe(F.col("source"))
    kept_n = F.when(kept_here, 1).otherwise(0)
    return j.groupBy("source").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("invalid_label").cast("bigint").alias("invalid_label"),
        F.sum("empty_text").cast("bigint").alias("empty_text"),
        F.sum(F.when(conflict, F.col("usable")).otherwise(0)).cast("bigint").alias("conflict"),
        F.sum(F.when(~conflict, F.col("usable") - kept_n).otherwise(0)).cast("bigint").alias("duplicate"),
        F.sum(kept_n).cast("bigint").alias("kept"),
    )


def reannotation_agreement(annotated: DataFrame) -> DataFrame:
    """For ids with two or more valid labels: share whose labels all agree, per source."""
    per_id = annotated.groupBy("post_id").agg(
        F.count("label_clean").alias("valid"),
        F.min("label_clean").alias("lo"),
        F.max("label_clean").alias("hi"),
        F.min("source").alias("source"),
    )
    ids = per_id.filter(F.col("valid") >= 2)
    out = ids.groupBy("source").agg(
        F.count(F.lit(1)).alias("ids"),
        F.sum(F.when(F.col("lo") == F.col("hi"), 1).otherwise(0)).cast("bigint").alias("agreeing_ids"),
    )
    return out.withColumn("share", F.col("agreeing_ids") / F.col("ids"))


def artifact_rates_by_source(annotated: DataFrame) -> DataFrame:
    """Per source: raw rows with links, handles, entities, or blank after cleaning."""
    t = F.col("text")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return annotated.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(has_link(t)).alias("with_link"),
        count_if(has_handle(t)).alias("with_handle"),
        count_if(has_entity(t)).alias("with_entity"),
        count_if(F.col("text_clean").isNull() | (F.length("text_clean") == 0)).alias("blank"),
    )


def approx_distinct_texts(annotated: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct cleaned texts per source."""
    return (
        annotated.filter(F.col("text_clean").isNotNull())
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("text_clean", rsd).cast("bigint").alias("distinct_texts"),
        )
    )


def eval_corpus_overlap(eval_clean: DataFrame, corpus: DataFrame) -> DataFrame:
    """Eval rows whose cleaned text already is a corpus text, with its label."""
    c = corpus.select(F.col("text").alias("text_clean"), F.col("post_id").alias("corpus_post_id"),
                      F.col("label").alias("corpus_label"))
    return eval_clean.filter(F.length("text_clean") > 0).join(c, "text_clean", "inner").select(
        "row_pos", "post_id", "corpus_post_id", "corpus_label"
    )
