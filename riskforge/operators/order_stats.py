"""Exact ranks and order statistics without gathering a column into one task.

Rows are first counted per distinct value.  The counts are cut into value ranges,
one a task, and stored; the total of each range then tells where the next one
starts, and a running sum within each range does the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.session import run_dir


def totals_before(counts: DataFrame, group: Sequence[str], order: Sequence[Column], totals: Sequence[str]) -> DataFrame:
    """``counts`` with ``<total>_before``: the sum of each of ``totals`` over the rows before it in its group.

    ``order`` must tell all rows of a group apart.  Group columns must not be null.
    """
    spark, folder = counts.sparkSession, run_dir(counts.sparkSession, "totals_before")
    ranged = counts.repartitionByRange(*[F.col(g) for g in group], *order)
    # Stored, as ranges could be cut elsewhere when they are made again.
    ranged.withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)

    def earlier(columns: Sequence[str], within: Sequence[str], by: Sequence[Column]) -> list[Column]:
        rows = Window.partitionBy(*within).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(rows), F.lit(0)) for c in columns]

    # One row for each group and range.
    starts = ranged.groupBy(*group, "_range").agg(*[F.sum(t).alias(f"_{t}") for t in totals])
    starts = starts.select(*group, "_range", *[c.alias(f"_{t}") for t, c in zip(totals, earlier([f"_{t}" for t in totals], group, [F.col("_range")]))])
    inside = ranged.select("*", *[c.alias(f"{t}_before") for t, c in zip(totals, earlier(totals, [*group, "_range"], order))])
    summed = inside.join(starts, [*group, "_range"])
    return summed.select(*counts.columns, *[(F.col(f"{t}_before") + F.col(f"_{t}")).alias(f"{t}_before") for t in totals])


def kth_smallest(df: DataFrame, value: Column, k: int):
    """The k-th smallest (0-based) non-null value of ``value`` in ``df``; None when k is out of range."""
    counts = df.select(F.lit(0).alias("all"), value.alias("value")).where(F.col("value").isNotNull()).groupBy("all", "value").agg(F.count("*").alias("n"))
    found = totals_before(counts, ["all"], [F.col("value")], ["n"]).where((F.col("n_before") <= k) & (F.col("n_before") + F.col("n") > k)).first()
    return found["value"] if found else None


def lower_median(df: DataFrame, value: Column):
    """The lower middle non-null value (an actual value), exactly."""
    n = df.where(value.isNotNull()).count()
    return None if n == 0 else kth_smallest(df, value, (n - 1) // 2)
