"""Consecutive numbers for the rows of a table, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.session import stage_table


def number_rows(rows: DataFrame, group: str, order: list[str] | None = None) -> DataFrame:
    """Add ``place``, a row's number from 0 within its ``group``, and ``size``, the group's number of rows.

    Rows are numbered by the columns ``order``, or as they are stored without any;
    rows equal in all of them follow one another in no fixed order. ``group`` may not
    be null. Tasks hold ranges of rows, so neither a large group nor one of equal
    rows ends up in one task.
    """
    if order is not None:
        by = [group, *order, "_tie"]
        rows = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by).drop("_tie")
    # The number holds the task in its upper bits and the row's place in the task below.
    stored = stage_table(rows.withColumn("_at", F.monotonically_increasing_id()), "numbered") \
        .withColumn("_task", F.shiftright("_at", 33))
    runs = stored.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(group, "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(whole).alias("size"))
    return stored.join(shifts, [group, "_task"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
