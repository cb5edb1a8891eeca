"""Groups of columns that tend to go missing together in wide tables."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.missing import missing_flags
from riskforge.operators.common import parameter_table


def missing_together(df: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Sets of two or more columns missing at once in at least ``min_support`` of the rows.

    A set is listed only if no further column is missing in all of its rows, so
    each group comes once, in full.  Returns ``column_set`` (names in table
    order), ``set_size``, ``rows``, ``support`` and ``lift`` (support against what
    independent columns would give).

    Columns that are always missing together count as one item when frequent sets
    are searched for; a block of fifty such columns would else have 2**50 subsets.
    """
    spark, flags = df.sparkSession, missing_flags(df)
    pattern = F.concat(*[F.when(flags[c], "1").otherwise("0") for c in df.columns])
    patterns = df.groupBy(pattern.alias("pattern")).agg(F.count("*").alias("n"))
    # Columns with equal sums of pattern hashes are missing in the same rows.
    hashes = [F.sum(F.when(F.substring("pattern", i + 1, 1) == "1", F.xxhash64("pattern").cast("decimal(38,0)"))).alias(f"h{i}") for i in range(len(df.columns))]
    counts = [F.sum(F.when(F.substring("pattern", i + 1, 1) == "1", F.col("n"))).alias(f"n{i}") for i in range(len(df.columns))]
    found = patterns.agg(F.sum("n").alias("all"), *hashes, *counts).first()
    total = found["all"] or 0
    groups: dict[tuple, list[int]] = {}
    for i in range(len(df.columns)):
        if (found[f"n{i}"] or 0) > 0 and found[f"n{i}"] / total >= min_support:
            groups.setdefault((found[f"h{i}"], found[f"n{i}"]), []).append(i)
    schema = "column_set string, set_size int, rows bigint, support double, lift double"
    if not groups:
        return parameter_table(spark, [], schema)

    # An item is known by its first column.
    members = {g[0]: g for g in groups.values()}
    items = F.array_compact(F.array(*[F.when(flags[df.columns[i]], F.lit(i)) for i in members]))
    # A little below the limit, as the product with the number of rows is rounded up.
    sets = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(df.select(items.alias("items"))).freqItemsets
    sets = sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("rows")).where(F.col("rows") / F.lit(total) >= min_support)
    # A set is part of a larger one with the same rows if it is that one without some item.
    smaller = sets.select(F.explode("items").alias("item"), "items", "rows").select(F.array_remove("items", F.col("item")).alias("items"), "rows")
    closed = sets.join(smaller.distinct(), ["items", "rows"], "left_anti")

    whole = F.create_map(*[x for i, g in members.items() for x in (F.lit(i), F.array(*map(F.lit, g)))])
    columns = F.array_sort(F.flatten(F.transform("items", lambda i: whole[i])))
    shares = F.create_map(*[x for g in members.values() for i in g for x in (F.lit(i), F.lit(found[f"n{i}"] / total))])
    names = F.array(*map(F.lit, df.columns))
    closed = closed.withColumn("columns", columns).where(F.size("columns") > 1)
    alone = F.aggregate(F.transform("columns", lambda i: shares[i]), F.lit(1.0), lambda product, share: product * share)
    support = F.col("rows") / F.lit(total)
    return closed.select(
        F.array_join(F.transform("columns", lambda i: names[i]), ",").alias("column_set"),
        F.size("columns").alias("set_size"),
        "rows",
        support.alias("support"),
        (support / alone).alias("lift"),
    )


def missing_together_by_table(tables: dict[str, DataFrame], min_support: float = 0.1) -> DataFrame:
    """:func:`missing_together` of several tables, each row with its ``table_name``."""
    return reduce(DataFrame.union, [missing_together(df, min_support).select(F.lit(t).alias("table_name"), "*") for t, df in tables.items()])
