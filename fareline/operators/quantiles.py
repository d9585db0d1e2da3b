"""Exact medians that never hold a whole group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one in-memory
map on the task that merges the group.  That is fine for money amounts (a
bounded set of cent values) but not for a continuous measure such as the tip
ratio of a hot zone.  The median is computed here from ranges of values:

1. rows are reduced to (group, value) counts with partial aggregation;
2. these are range-partitioned by group and value and stored, so a large group
   is spread over as many ranges as its share of the data asks for;
3. a running sum over one count per group and range tells which range holds
   the middle ranks of each group;
4. only these ranges are sorted, and a running sum inside them finds the
   middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import checkpoint_root

RANGE = "_range"


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null (group keys may be null)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond).drop(*[f"_r_{i}" for i in range(len(keys))])


def value_ranges(counted: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Store (group, value, ...) rows in ranges of group and value, numbered in ``_range``.

    The stored copy fixes which range holds which rows for every later step.
    """
    checkpoint_root(counted.sparkSession)
    return (counted.repartitionByRange(*keys, value)
            .withColumn(RANGE, F.spark_partition_id()).checkpoint(eager=True))


def median_of_ranges(ranges: DataFrame, keys: Sequence[str], value: str, count: str,
                     name: str = "median") -> DataFrame:
    """Exact median per group of a table from :func:`value_ranges`; ``count`` holds row counts.

    For an even number of rows the median is the mean of the two middle values,
    computed as ``lo + 0.5 * (hi - lo)``.  Groups without a non-null value are absent.
    """
    keys = list(keys)
    rows = ranges.where(F.col(value).isNotNull()).select(
        *keys, RANGE, F.col(value).alias("_v"), F.col(count).alias("_c"))
    group = Window.partitionBy(*keys)
    total = F.sum("_n").over(group)
    middle = (rows.groupBy(*keys, RANGE).agg(F.sum("_c").alias("_n"))
              .select(*keys, RANGE, "_n",
                      (F.sum("_n").over(group.orderBy(RANGE)) - F.col("_n")).alias("_before"),
                      F.floor((total + 1) / 2).alias("_lo"), (F.floor(total / 2) + 1).alias("_hi"))
              .where("_before < _hi AND _before + _n >= _lo").drop("_n"))
    upto = Window.partitionBy(*keys, RANGE).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (_join_on_keys(rows, middle, [*keys, RANGE])
              .withColumn("_end", F.col("_before") + F.sum("_c").over(upto))
              .withColumn("_start", F.col("_end") - F.col("_c") + 1))
    low, high = (F.max(F.when(F.col(rank).between(F.col("_start"), F.col("_end")), F.col("_v")))
                 for rank in ("_lo", "_hi"))
    return (ranked.groupBy(*keys).agg(low.alias("_low"), high.alias("_high"))
            .select(*keys, (F.col("_low") + F.lit(0.5) * (F.col("_high") - F.col("_low"))).alias(name)))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (nulls skipped).

    ``weight`` names a column that tells how many rows each row stands for.
    """
    counted = (df.where(F.col(value).isNotNull())
               .select(*keys, F.col(value).alias("_v"),
                       (F.col(weight) if weight else F.lit(1)).cast("long").alias("_c"))
               .groupBy(*keys, "_v").agg(F.sum("_c").alias("_c")))
    return median_of_ranges(value_ranges(counted, keys, "_v"), keys, "_v", "_c", name)
