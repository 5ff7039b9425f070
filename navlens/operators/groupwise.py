"""Exact ranks and medians within groups of any size.

Equal values are counted first, so the rows of a group shrink to its distinct
values and ties can neither fill a task nor be broken. The values of each group
are cut into ranges whose number grows with the data; the counts of earlier
ranges and a running sum inside a range give the position of every value.

Ordering follows Spark's: NaN above every number; nulls are handled apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.session import stage_table

# Distinct values of a group that one task puts in order.
RANGE_VALUES = 100_000


def join_on_groups(left: DataFrame, right: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Join on ``cols`` treating null as a value of its own (null matches null)."""
    renamed = right.select(*[F.col(c).alias(f"_j_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_j_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_j_{c}" for c in cols])


def _positions(long: DataFrame, part: list[str], range_values: int) -> DataFrame:
    """Each distinct non-null ``_v`` of a group with its count ``_n``, the rows ``_below`` it and the group's ``_total``."""
    counts = stage_table(long.where("_v is not null").groupBy(*part, "_v").agg(F.count(F.lit(1)).alias("_n")), "value-counts")
    largest = counts.groupBy(*part).count().agg(F.max("count")).first()[0] or 0
    ranges = max(1, -(-largest // range_values))
    # The bounds are stored, because every task must cut a group in the same places.
    bounds = stage_table(counts.groupBy(*part).agg(F.percentile_approx(
        F.when(~F.isnan("_v"), F.col("_v")), [i / ranges for i in range(ranges)], 20 * ranges).alias("_bounds")), "bounds")
    below = F.size(F.filter(F.coalesce("_bounds", F.array().cast("array<double>")), lambda bound: bound < F.col("_v")))
    placed = join_on_groups(counts, bounds, part).withColumn("_range", below).drop("_bounds")
    sizes = placed.groupBy(*part, "_range").agg(F.sum("_n").alias("_rows"))
    earlier = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*part, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                          F.sum("_rows").over(Window.partitionBy(*part)).alias("_total"))
    inside = Window.partitionBy(*part, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumn("_inner", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    return join_on_groups(running, starts, [*part, "_range"]).select(
        *part, "_v", "_n", (F.col("_start") + F.col("_inner")).alias("_below"), "_total")


def peer_ranks(df: DataFrame, key: list[str], group: list[str], specs: list[tuple[str, str, bool]],
               range_values: int = RANGE_VALUES) -> DataFrame:
    """Add rank columns: ``specs`` is a list of (output, value column, descending).

    Each rank is ``rank()`` within ``group`` (nulls a group of their own) by the
    value, equal values sharing the lowest rank, nulls last and tied. ``key``
    must identify a row. The input is stored once, because it is read twice.
    """
    df = stage_table(df)
    values = list(dict.fromkeys(value for _, value, _ in specs))
    entries = F.explode(F.array(*[F.struct(F.lit(i).alias("_m"), F.col(v).cast("double").alias("_v"))
                                  for i, v in enumerate(values)]))
    long = df.select(*key, *group, entries.alias("_e")).select(*key, *group, "_e.*")
    part = ["_m", *group]
    positions = stage_table(_positions(long, part, range_values), "positions")
    found = join_on_groups(long.where("_v is not null"), positions, [*part, "_v"])

    def rank(value: str, descending: bool):
        place = F.col("_total") - F.col("_below") - F.col("_n") if descending else F.col("_below")
        return F.max(F.when(F.col("_m") == values.index(value), place + 1))

    wide = found.groupBy(*key).agg(*[rank(value, descending).alias(f"_r_{out}") for out, value, descending in specs])
    totals = positions.groupBy(*group).agg(*[F.max(F.when(F.col("_m") == i, F.col("_total"))).alias(f"_t{i}")
                                             for i in range(len(values))])
    joined = join_on_groups(df.join(wide, key, "left"), totals, group)
    return joined.select(*df.columns, *[
        F.coalesce(f"_r_{out}", F.coalesce(f"_t{values.index(value)}", F.lit(0)) + 1).cast("bigint").alias(out)
        for out, value, _ in specs])


def group_medians(df: DataFrame, group: list[str], value: str, out: str, range_values: int = RANGE_VALUES) -> DataFrame:
    """Exact median of ``value`` per group over non-null values (mean of the two
    middle values for an even count); one row per group that has a value.
    """
    positions = _positions(df.select(*group, F.col(value).cast("double").alias("_v")), group, range_values)
    holds = [F.col("_below") < middle for middle in (F.floor((F.col("_total") + 1) / 2), F.ceil((F.col("_total") + 1) / 2))]
    reaches = [F.col("_below") + F.col("_n") >= middle
               for middle in (F.floor((F.col("_total") + 1) / 2), F.ceil((F.col("_total") + 1) / 2))]
    low, high = (F.max(F.when(a & b, F.col("_v"))) for a, b in zip(holds, reaches))
    return positions.groupBy(*group).agg(((low + high) / 2).alias(out))
