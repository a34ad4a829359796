"""Positions and top rows of a table too large to be ordered in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordscale.session import materialize

_STEPS = 8  # histogram steps per doubling


def numbered(df: DataFrame, order: list[str | Column], position: str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 0.

    Rows are sorted in ranges and written with their place in the range; a range
    then begins where the earlier ones end.  There is one count per range, so
    those are added up in one task and broadcast.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the number of the range above its lowest 33 bits.
    rows = materialize(ranges.withColumn("_id", F.monotonically_increasing_id()), df.sparkSession, "ordered")
    part = F.shiftright("_id", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    place = F.col("_begin") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("_part", part).join(F.broadcast(begins), "_part").select(
        *df.columns, place.cast("bigint").alias(position)
    )


def top_rows(df: DataFrame, n: int, by: str, ties: str) -> DataFrame:
    """The ``n`` rows with the largest ``by`` (positive numbers), among equals those with the smallest ``ties``.

    A histogram of ``by`` tells below which value no row can be among them, so
    only about ``n`` rows are sorted, and no task receives them all.
    """
    table = materialize(df, df.sparkSession, "candidates")
    step = F.floor(F.log2(by) * _STEPS)
    counts = dict(table.groupBy(step).count().collect())
    found, lowest = 0, None
    for lowest in sorted(counts, reverse=True):
        found += counts[lowest]
        if found >= n:
            break
    if lowest is None or found <= n:
        return table if lowest is None else table.filter(step >= lowest)
    return numbered(table.filter(step >= lowest), [F.desc(by), F.asc(ties)], "_place").filter(F.col("_place") < n).drop("_place")
