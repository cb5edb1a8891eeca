"""Exploratory profile of a table: shape, types, keys, nulls, duplicates, cardinalities.

Each statistic is a single aggregation over the table.  Per-column counts are
computed in one wide aggregate and then turned into one row per column, so a
151-column table is scanned once, not once per column.  Distinct counts over
many columns go through one unpivot and one grouped aggregate instead of a
``count_distinct`` per column (which would add an ``Expand`` per column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from riskforge.functions.missing import clean_numeric, missing_flags
from riskforge.operators.common import attach_total, parameter_table, qcol, unpivot

HIGH, MEDIUM, LOW, NONE = "high", "medium", "low", "none"


def null_band(pct):
    """Band of a null percentage: high (> 50), medium (20, 50], low (0, 20], none (0)."""
    return (
        F.when(pct > 50, HIGH)
        .when(pct > 20, MEDIUM)
        .when(pct > 0, LOW)
        .when(pct == 0, NONE)
    )


def column_stats(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, dtype, rows, null_count, non_null, null_pct.

    One scan of ``df``; missing means null, or NaN in float columns.
    """
    flags = missing_flags(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(flag).alias(f"m{i}") for i, flag in enumerate(flags.values())]
    wide = df.agg(*aggs)
    rows = [
        [F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"m{i}").cast("bigint")]
        for i, f in enumerate(df.schema.fields)
    ]
    if not rows:
        return parameter_table(
            df.sparkSession, [], "position int, column_name string, dtype string, rows bigint, "
            "null_count bigint, non_null bigint, null_pct double"
        )
    long = unpivot(wide, rows, ["position", "column_name", "dtype", "null_count"], keep=["rows"])
    return long.select(
        "position",
        "column_name",
        "dtype",
        "rows",
        "null_count",
        (F.col("rows") - F.col("null_count")).alias("non_null"),
        F.try_divide(F.col("null_count") * 100.0, F.col("rows")).alias("null_pct"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))


def schema_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-null count of every column."""
    return column_stats(df).select(
        F.col("position").cast("int"), "column_name", "dtype", F.col("non_null").cast("bigint")
    )


def dtype_counts(df: DataFrame) -> DataFrame:
    """Number of columns per Spark type name (from the table's schema)."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        counts[f.dataType.simpleString()] = counts.get(f.dataType.simpleString(), 0) + 1
    return parameter_table(df.sparkSession, sorted(counts.items()), "dtype string, columns int")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column, emptiest first, with a rank from 1."""
    stats = column_stats(df)
    order = Window.orderBy(F.col("null_pct").desc_nulls_last(), F.col("column_name").asc())
    return stats.select(
        "column_name",
        "null_count",
        "null_pct",
        (F.col("null_count") > 0).alias("has_nulls"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in float columns), in column order."""
    return column_stats(df).orderBy("position").select("column_name", "null_count")


def null_percentages(df: DataFrame) -> DataFrame:
    """Missing share x 100 per column, emptiest first (ties by name)."""
    return column_stats(df).orderBy(F.col("null_pct").desc_nulls_last(), "column_name").select("column_name", "null_pct")


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Profile rows of the columns that have at least one missing value."""
    return null_profile(df).where("null_pct > 0")


def top_null_columns(df: DataFrame, k: int = 20) -> DataFrame:
    """The k columns with the highest missing percentage, ties by name."""
    return (
        column_stats(df)
        .orderBy(F.col("null_pct").desc_nulls_last(), F.col("column_name").asc())
        .limit(k)
        .select("column_name", F.col("null_pct").alias("null_percentage"))
    )


def null_bands(df: DataFrame) -> DataFrame:
    """Three rows (high, medium, low): number of columns in the band and their names."""
    stats = column_stats(df).withColumn("band", null_band(F.col("null_pct")))
    one = stats.agg(
        *[
            F.array_sort(F.collect_list(F.when(F.col("band") == b, F.col("column_name")))).alias(b)
            for b in (HIGH, MEDIUM, LOW)
        ]
    )
    return unpivot(
        one, [[F.lit(b), F.size(F.col(b)).cast("int"), F.col(b)] for b in (HIGH, MEDIUM, LOW)], ["band", "columns", "column_names"]
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency per non-null value of ``col``, most frequent first."""
    return (
        df.where(qcol(col).isNotNull())
        .groupBy(qcol(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "value")
    )


def value_shares(df: DataFrame, col: str, digits: int = 2) -> DataFrame:
    """Count and percentage of each non-null value; ``pct`` rounded half to even."""
    counts = (
        df.where(qcol(col).isNotNull())
        .groupBy(qcol(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = counts.agg(F.sum("count").alias("__total"))
    shares = attach_total(counts, total)
    pct_exact = F.col("count") * 100.0 / F.col("__total")
    return shares.select(
        "value", "count", F.bround(pct_exact, digits).alias("pct"), pct_exact.alias("pct_exact")
    )


def distinct_count(df: DataFrame, cols: Sequence[str], approx: bool = False, rsd: float = 0.05) -> DataFrame:
    """Distinct non-null (non-NaN) values per listed column; 0 for an all-null column."""
    sub = df.select(*[qcol(c) for c in cols])
    if approx:
        return approx_distinct_counts(sub, rsd).withColumnRenamed("approx_distinct", "distinct_values")
    return _distinct_by_column(sub, list(cols)).orderBy("ord").select("column_name", "distinct_values")


def _key_rows(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Per candidate key: rows, distinct value combinations and rows with a null key.

    One grouping-sets aggregate over all candidates (null is a value equal to
    itself), then a second aggregate per grouping id.
    """
    spark = df.sparkSession
    cands: list[tuple[str, ...]] = []
    for k in keys:
        t = tuple([k] if isinstance(k, str) else k)
        if t not in cands:
            cands.append(t)
    allcols: list[str] = []
    for k in cands:
        for c in k:
            if c not in allcols:
                allcols.append(c)
    n = len(allcols)

    def gid_of(k: tuple[str, ...]) -> int:
        return sum(1 << (n - 1 - i) for i, c in enumerate(allcols) if c not in k)

    names = parameter_table(
        spark, [(gid_of(k), ",".join(k), i) for i, k in enumerate(cands)], "gid bigint, key_columns string, ord int"
    )
    grouped = df.groupingSets([[qcol(c) for c in k] for k in cands], *[qcol(c) for c in allcols]).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    null_flag = F.lit(False)
    for k in cands:
        any_null = F.lit(False)
        for c in k:
            any_null = any_null | qcol(c).isNull()
        null_flag = F.when(F.col("gid") == gid_of(k), any_null).otherwise(null_flag)
    per_key = grouped.groupBy(F.col("gid").cast("bigint").alias("gid")).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct"),
        F.sum(F.when(null_flag, F.col("n")).otherwise(0)).alias("null_rows"),
    )
    total = df.agg(F.count(F.lit(1)).alias("table_rows"))
    out = attach_total(names.join(per_key, "gid", "left"), total)
    return out.select(
        "key_columns",
        "ord",
        F.col("table_rows").alias("rows"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
    )


def key_profile(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Per candidate key: rows, distinct, duplicates, rows with a null key and whether it is a key."""
    r = _key_rows(df, keys)
    dup = F.col("rows") - F.col("distinct")
    return r.orderBy("ord").select(
        "key_columns",
        "rows",
        "distinct",
        dup.alias("duplicates"),
        "null_rows",
        ((dup == 0) & (F.col("null_rows") == 0)).alias("is_key"),
    )


def duplicate_keys(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Rows beyond the first for each key value (null equal to null)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return key_profile(df, [cols]).select("key_columns", "duplicates")


def duplicate_composite_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows beyond the first for a two- or three-column key (nulls equal to each other)."""
    return duplicate_keys(df, list(cols))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows (beyond the first copy) and their share of all rows."""
    groups = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    agg = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    dup = F.col("rows") - F.col("distinct_rows")
    return agg.select(
        "rows", "distinct_rows", dup.alias("duplicate_rows"), F.try_divide(dup * 100.0, F.col("rows")).alias("duplicate_pct")
    )


def rows_per_parent(df: DataFrame, fk: str) -> DataFrame:
    """Rows, distinct non-null parent ids and their ratio, for one foreign key column.

    Grouping by the key first keeps the work map-side even when one parent owns
    a large share of the rows.
    """
    per_parent = df.groupBy(qcol(fk).alias("fk")).agg(F.count(F.lit(1)).alias("n"))
    agg = per_parent.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("fk").cast("bigint").alias("parents"),
    )
    return agg.select("rows", "parents", F.try_divide(F.col("rows").cast("double"), F.col("parents")).alias("rows_per_parent"))


def categorical_columns(df: DataFrame) -> DataFrame:
    """The text columns of ``df`` (possibly none)."""
    return df.select(*[qcol(f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)])


def _stacked_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for the listed columns, values as text, NaN as null, -0.0 as 0.0."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def value(c: str) -> Column:
        number = clean_numeric(c, types[c])
        return number + F.lit(0).cast(types[c]) if isinstance(types[c], (DoubleType, FloatType)) else number

    return unpivot(df, [[F.lit(c), value(c).cast("string")] for c in cols], ["column_name", "value"])


def _distinct_by_column(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per listed column: distinct non-null values and null count, via one unpivot.

    Columns of an empty table still get a row (with zeros).
    """
    spark = df.sparkSession
    names = parameter_table(spark, [(c, i) for i, c in enumerate(cols)], "column_name string, ord int")
    if not cols:
        return names.select("column_name", "ord", F.lit(0).cast("bigint").alias("distinct_values"),
                            F.lit(0).cast("bigint").alias("null_count"))
    pairs = _stacked_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = pairs.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
    )
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        "ord",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
    )


def categorical_cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-null values (exact, as stored) and null count of every text column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return _distinct_by_column(df, cols).orderBy("ord").select("column_name", "distinct_values", "null_count")


def cardinality_classes(df: DataFrame, low: int = 10, high: int = 100) -> DataFrame:
    """Label each column identifier, low, medium or high cardinality."""
    d = _distinct_by_column(df, df.columns)
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    d = attach_total(d, total)
    cls = (
        F.when(
            (F.col("__rows") > 0) & (F.col("null_count") == 0) & (F.col("distinct_values") == F.col("__rows")),
            "identifier",
        )
        .when(F.col("distinct_values") <= low, "low")
        .when(F.col("distinct_values") <= high, "medium")
        .otherwise("high")
    )
    return d.orderBy("ord").select("column_name", "distinct_values", cls.alias("class"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null, non-NaN values per column, in one pass."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.approx_count_distinct(clean_numeric(c, types[c]), rsd).alias(f"d{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    return unpivot(wide, [[F.lit(c), F.col(f"d{i}").cast("bigint")] for i, c in enumerate(df.columns)], ["column_name", "approx_distinct"])


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows under an explicit (total) order."""
    return df.orderBy(*[qcol(c) for c in order_by]).limit(n)


def business_columns(df: DataFrame, cols: Sequence[str], order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Named columns of the first n rows under an explicit order."""
    return preview(df, order_by, n).select(*[qcol(c) for c in cols])


def table_profile(df: DataFrame, keys: Sequence[Sequence[str]] = ()) -> DataFrame:
    """The whole profile as one long table (section, column_name, metric, value, text_value)."""
    spark = df.sparkSession
    schema = "section string, column_name string, metric string, value double, text_value string"
    names = ["section", "column_name", "metric", "value", "text_value"]

    def row(section, column, metric, value, text=None):
        return [
            F.lit(section),
            F.lit(None).cast("string") if column is None else column,
            F.lit(metric),
            F.lit(None).cast("double") if value is None else value.cast("double"),
            F.lit(None).cast("string") if text is None else text,
        ]

    stats = column_stats(df)
    shape = unpivot(table_shape(df), [row("shape", None, "rows", F.col("rows")), row("shape", None, "columns", F.col("columns"))], names)
    per_col = unpivot(
        stats,
        [
            row("types", F.col("column_name"), "dtype", None, F.col("dtype")),
            row("types", F.col("column_name"), "non_null", F.col("non_null")),
            row("nulls", F.col("column_name"), "null_count", F.col("null_count")),
            row("nulls", F.col("column_name"), "null_pct", F.col("null_pct")),
        ],
        names,
    )
    band = null_band(F.col("null_pct"))
    bands = unpivot(
        stats.agg(*[F.count_if(band == b).alias(b) for b in (HIGH, MEDIUM, LOW)]),
        [row("bands", None, b, F.col(b)) for b in (HIGH, MEDIUM, LOW)],
        names,
    )
    parts = [shape, per_col, bands]
    if keys:
        kr = _key_rows(df, keys)
        parts.append(
            unpivot(
                kr,
                [
                    row("keys", F.col("key_columns"), "distinct", F.col("distinct")),
                    row("keys", F.col("key_columns"), "duplicates", F.col("rows") - F.col("distinct")),
                ],
                names,
            )
        )
    parts.append(unpivot(duplicate_rows(df), [row("duplicates", None, "duplicate_rows", F.col("duplicate_rows"))], names))
    card = categorical_cardinality(df)
    parts.append(unpivot(card, [row("cardinality", F.col("column_name"), "distinct_values", F.col("distinct_values"))], names))
    out = parameter_table(spark, [], schema)
    for p in parts:
        out = out.unionByName(p)
    return out
