"""Corpus cleaning: canonical labels, normalised text, conflicts and duplicates.

The policy, in order:

1. rows whose label does not map to the scale are dropped (so an invalid label
   never causes a conflict);
2. rows whose normalised text is NULL or empty are dropped;
3. a normalised text (exact, case-sensitive) carried by two or more distinct
   labels is a conflict and all its rows go; there is no majority vote;
4. of each remaining text the row with the smallest post id is kept.

Steps 3 and 4, the audit and most reports derive from one aggregate per text
(``text_verdicts``).  It combines map-side, so a text repeated by a third of
all rows (a viral repost) costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordscale.functions.labels import canonical_label
from ordscale.functions.text import normalize_text
from ordscale.scale import DEFAULT_SCALE, Scale

CORPUS_COLUMNS = ["post_id", "text", "label", "source", "collected_at"]

# A text with more than this part of all rows is joined by broadcast.
HOT_PART = 1000

STEP_NAMES = [
    "raw_loaded",
    "drop_missing_or_unrecognized_labels",
    "drop_missing_or_empty_text",
    "drop_conflicting_duplicate_texts",
    "deduplicate_consistent_texts",
]


def annotate_posts(raw: DataFrame, scale: Scale = DEFAULT_SCALE, aliases: dict[str, int] | None = None) -> DataFrame:
    """Add ``label_clean`` (0..K-1 or NULL) and ``text_clean`` to raw posts."""
    return raw.withColumn("label_clean", canonical_label("label", scale, aliases)).withColumn(
        "text_clean", normalize_text("text")
    )


def _usable(df: DataFrame) -> DataFrame:
    """Rows that survive the first two steps: valid label, non-empty text."""
    return df.filter(F.col("label_clean").isNotNull() & (F.length("text_clean") > 0))


def text_verdicts(annotated: DataFrame) -> DataFrame:
    """One row per ``text_clean`` (NULL and empty included) with its counts,
    label range over usable rows and the row cleaning would keep.

    Columns: text_clean, rows, valid_label_rows, usable_rows, labels,
    min_label, max_label, keep (struct of post_id, source, collected_at, label).
    """
    usable = F.col("label_clean").isNotNull() & (F.length("text_clean") > 0)
    label_if_usable = F.when(usable, F.col("label_clean"))
    return annotated.groupBy("text_clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("label_clean").alias("valid_label_rows"),
        F.count(label_if_usable).alias("usable_rows"),
        F.size(F.collect_set(label_if_usable)).cast("int").alias("labels"),
        F.min(label_if_usable).alias("min_label"),
        F.max(label_if_usable).alias("max_label"),
        F.min(
            F.when(
                usable,
                F.struct(
                    F.col("post_id"),
                    F.col("source"),
                    F.col("collected_at"),
                    F.col("label_clean").alias("label"),
                ),
            )
        ).alias("keep"),
    )


def conflicting_texts(verdicts: DataFrame) -> DataFrame:
    """Usable texts with at least two distinct labels."""
    return verdicts.filter((F.col("usable_rows") > 0) & (F.col("min_label") != F.col("max_label"))).select(
        "text_clean",
        F.col("usable_rows").alias("rows"),
        "labels",
        "min_label",
        "max_label",
    )


def corpus_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """The clean corpus: one row per consistent usable text, from its smallest id."""
    return verdicts.filter((F.col("usable_rows") > 0) & (F.col("min_label") == F.col("max_label"))).select(
        F.col("keep.post_id").alias("post_id"),
        F.col("text_clean").alias("text"),
        F.col("min_label").cast("int").alias("label"),
        F.col("keep.source").alias("source"),
        F.col("keep.collected_at").alias("collected_at"),
    )


def clean_corpus(raw: DataFrame, scale: Scale = DEFAULT_SCALE, aliases: dict[str, int] | None = None) -> DataFrame:
    """Raw labelled posts to the clean corpus (post_id, text, label, source, collected_at)."""
    return corpus_from_verdicts(text_verdicts(annotate_posts(raw, scale, aliases)))


def usable_rows(annotated: DataFrame) -> DataFrame:
    """Rows after dropping invalid labels and empty texts, repeats kept."""
    return _usable(annotated)


def _of_texts(usable: DataFrame, verdicts: DataFrame, conflicting: bool) -> DataFrame:
    """The usable rows whose text is, or isn't, a conflicting one.

    Texts that hold more than a thousandth of the rows are fewer than a thousand,
    so their verdicts are broadcast and their rows stay where they are.  Only the
    rows of all other texts are shuffled to meet theirs.
    """
    total = verdicts.agg(F.sum("usable_rows")).first()[0] or 0
    frequent = F.broadcast(
        verdicts.filter(F.col("usable_rows") * HOT_PART > total).select(
            "text_clean", (F.col("min_label") != F.col("max_label")).alias("_conflict")
        )
    )
    hot = usable.join(frequent, "text_clean").filter(F.col("_conflict") == conflicting).drop("_conflict")
    rest = usable.join(frequent, "text_clean", "left_anti").join(
        conflicting_texts(verdicts).select("text_clean"), "text_clean", "left_semi" if conflicting else "left_anti"
    )
    return hot.unionByName(rest)


def drop_conflicts(annotated: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Usable rows minus every row of a conflicting text."""
    return _of_texts(_usable(annotated), verdicts, conflicting=False)


def conflict_examples(annotated: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every usable raw row of a conflicting text, raw and cleaned, sorted by text."""
    return (
        _of_texts(_usable(annotated), verdicts, conflicting=True)
        .select("post_id", "text", "label", "label_clean", "text_clean")
        .orderBy("text_clean", "post_id")
    )


def dedup_texts(rows: DataFrame) -> DataFrame:
    """Keep the row with the smallest post id of each ``text_clean``."""
    return rows.groupBy("text_clean").agg(
        F.min(F.struct("post_id", "source", "collected_at", "label_clean")).alias("k")
    ).select(
        F.col("k.post_id").alias("post_id"),
        "text_clean",
        F.col("k.label_clean").alias("label_clean"),
        F.col("k.source").alias("source"),
        F.col("k.collected_at").alias("collected_at"),
    )


def cleaning_audit(verdicts: DataFrame) -> DataFrame:
    """Rows, distinct texts, missing labels and missing texts after each step.

    Computed as conditional sums over the per-text aggregate: one small pass.
    """
    t = F.col("text_clean")
    nonempty = t.isNotNull() & (F.length(t) > 0)
    usable = nonempty & (F.col("usable_rows") > 0)
    consistent = usable & (F.col("min_label") == F.col("max_label"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    def sum_if(cond, col):
        return F.sum(F.when(cond, F.col(col)).otherwise(0)).cast("bigint")

    agg = verdicts.agg(
        F.sum("rows").cast("bigint").alias("r0"),
        count_if(t.isNotNull()).alias("u0"),
        (F.sum("rows") - F.sum("valid_label_rows")).cast("bigint").alias("l0"),
        sum_if(t.isNull(), "rows").alias("m0"),
        F.sum("valid_label_rows").cast("bigint").alias("r1"),
        count_if(t.isNotNull() & (F.col("valid_label_rows") > 0)).alias("u1"),
        sum_if(t.isNull(), "valid_label_rows").alias("m1"),
        sum_if(usable, "usable_rows").alias("r2"),
        count_if(usable).alias("u2"),
        sum_if(consistent, "usable_rows").alias("r3"),
        count_if(consistent).alias("u3"),
    )
    zero = F.lit(0).cast("bigint")
    steps = [
        (STEP_NAMES[0], F.col("r0"), F.col("u0"), F.col("l0"), F.col("m0")),
        (STEP_NAMES[1], F.col("r1"), F.col("u1"), zero, F.col("m1")),
        (STEP_NAMES[2], F.col("r2"), F.col("u2"), zero, zero),
        (STEP_NAMES[3], F.col("r3"), F.col("u3"), zero, zero),
        (STEP_NAMES[4], F.col("u3"), F.col("u3"), zero, zero),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("step_order"),
                F.lit(name).alias("step"),
                F.coalesce(r, zero).alias("rows"),
                F.coalesce(u, zero).alias("unique_texts"),
                F.coalesce(ml, zero).alias("missing_labels"),
                F.coalesce(mt, zero).alias("missing_texts"),
            )
            for i, (name, r, u, ml, mt) in enumerate(steps)
        ]
    )
    return (
        agg.select(F.inline(rows))
        .orderBy("step_order")
        .select("step", "rows", "unique_texts", "missing_labels", "missing_texts")
    )
