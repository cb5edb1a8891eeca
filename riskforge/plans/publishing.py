"""Publishing the raw tables to the Bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskforge.session import run_dir
from riskforge.sources import landing
from riskforge.tables import ALL_TABLES, MARKETPLACE_TABLES, read_table


def bronze_publish(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land all nine tables as one version and report, per table, what its stored manifest lists."""
    lake = lake or run_dir(spark, "bronze_publish")
    tables = {t: ("marketplace" if t in MARKETPLACE_TABLES else "lender", read_table(spark, root, t)) for t in ALL_TABLES}
    landing.publish(spark, tables, lake)
    return landing.publication_report(landing.published(spark, lake))
