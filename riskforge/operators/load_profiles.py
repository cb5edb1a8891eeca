"""Profiles that grow with every load, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskforge.functions.missing import clean_numeric
from riskforge.operators.common import unpivot

_SUMMARY = "column_name string, rows bigint, missing bigint, distinct_sketch binary, value_sketch binary, load string"


def summarise_loads(df: DataFrame, load: str, store: str) -> None:
    """Store one summary per load and column of ``df`` below ``store``, replacing those of loads delivered before.

    A summary has the rows, the missing values, a sketch of the distinct values
    and, for floating-point columns, one of their distribution: a few kilobytes,
    whatever the load's size.  ``load`` names the column that tells loads apart.
    """
    columns = [f for f in df.schema.fields if f.name != load]
    aggs = [F.count("*").alias("rows")]
    for i, f in enumerate(columns):
        value = clean_numeric(f.name, f.dataType)
        number = isinstance(f.dataType, (DoubleType, FloatType))
        # 0.0 and -0.0 are one value.
        text = (F.when(value == 0, F.lit(0.0)).otherwise(value) if number else value).cast("string")
        aggs += [F.count(value).alias(f"n{i}"), F.hll_sketch_agg(text).alias(f"d{i}")]
        aggs += [F.kll_sketch_agg_double(value.cast("double")).alias(f"v{i}")] if number else [F.lit(None).cast("binary").alias(f"v{i}")]
    wide = df.groupBy(load).agg(*aggs)
    rows = [[F.lit(f.name), F.col("rows"), F.col("rows") - F.col(f"n{i}"), F.col(f"d{i}"), F.col(f"v{i}")] for i, f in enumerate(columns)]
    summaries = unpivot(wide, rows, ["column_name", "rows", "missing", "distinct_sketch", "value_sketch"], [load])
    summaries.withColumnRenamed(load, "load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(store)


def profile_to_date(spark: SparkSession, store: str) -> DataFrame:
    """For each load and column, the profile of that load and all earlier ones, from stored summaries only.

    ``rows`` and ``missing`` are exact.  ``approx_distinct`` has a standard error
    of about 2 %, ``approx_median`` a rank error of about 1 %; the latter is null
    for columns that aren't floating-point and where all values are missing.
    """
    stored = spark.read.schema(_SUMMARY).parquet(store)
    # One small row a load.
    upto = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    merged = stored.select(
        "load",
        "column_name",
        F.sum("rows").over(upto).alias("rows"),
        F.sum("missing").over(upto).alias("missing"),
        F.hll_union_agg("distinct_sketch").over(upto).alias("distinct_sketch"),
        F.collect_list("value_sketch").over(upto).alias("value_sketches"),
    )
    filled = F.filter("value_sketches", lambda s: F.kll_sketch_get_n_double(s) > 0)
    together = F.aggregate(F.slice(filled, 2, F.greatest(F.lit(1), F.size(filled))), F.get(filled, F.lit(0)), F.kll_sketch_merge_double)
    return merged.select(
        "load",
        "column_name",
        "rows",
        "missing",
        F.when(F.col("rows") > F.col("missing"), F.hll_sketch_estimate("distinct_sketch")).otherwise(0).alias("approx_distinct"),
        F.when(F.size(filled) > 0, F.kll_sketch_get_quantile_double(together, F.lit(0.5))).alias("approx_median"),
    )
