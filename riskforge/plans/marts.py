"""Mart jobs: write the dimensions and the facts, and report their sizes and grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import marts as D
from riskforge.operators.common import parameter_table
from riskforge.session import run_dir
from riskforge.tables import ALL_TABLES, read_table


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in ALL_TABLES}


def build_dimensions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the six dimensions; one row per dimension with its key column, rows and distinct keys."""
    base = out or run_dir(spark, "build_dimensions")
    rows = []
    for name, df in D.build_dimensions(_tables(spark, root)).items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        written = spark.read.parquet(f"{base}/{name}")
        key = written.columns[0]
        r = written.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
        rows.append((name, key, r["rows"], r["keys"], len(written.columns)))
    return parameter_table(spark, rows, "dimension string, key_column string, rows bigint, distinct_keys bigint, columns int")


def build_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the nine facts; one row per fact with source rows, fact rows and whether the grain held."""
    base = out or run_dir(spark, "build_facts")
    tables = _tables(spark, root)
    rows = []
    for name, df in D.build_facts(tables).items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        source_name = D.FACT_SOURCES[name]
        source = tables[source_name]
        if source_name == "accepted":
            source = source.where(F.col("loan_amnt").isNotNull())
        n_source = source.count()
        n_fact = spark.read.parquet(f"{base}/{name}").count()
        rows.append((name, source_name, n_source, n_fact, n_source == n_fact))
    return parameter_table(spark, rows, "fact string, source_table string, source_rows bigint, fact_rows bigint, grain_kept boolean")
