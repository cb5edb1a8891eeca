"""Approximate reports against exact brute force, and mart keys against their dimensions."""

from __future__ import annotations

import bisect

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskforge.plans import marts, portfolio, profiling
from riskforge.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_quantiles_are_actual_scores_near_their_rank(spark, folder):
    root = f"{data_root()}/{folder}"
    apps = portfolio.unify_applications(spark, root).toPandas()
    apps["year"] = pd.to_datetime(apps["app_date"]).dt.year
    got = portfolio.approx_score_quantiles(spark, root).toPandas()
    for r in got.itertuples():
        group = apps[(apps["approved"] == r.approved) & ((apps["year"] == r.year) if pd.notna(r.year) else apps["year"].isna())]
        scores = sorted(group["score"].dropna())
        assert r.with_score == len(scores)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not scores:
                assert pd.isna(v)
                continue
            assert v in scores
            lo, hi = bisect.bisect_left(scores, v), bisect.bisect_right(scores, v)
            target = q * len(scores)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * len(scores) + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hll_counts_within_bounds(spark, folder):
    root = f"{data_root()}/{folder}"
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"] for r in profiling.approx_distinct_counts(spark, root).collect()}
    for table in ("installments_payments", "rejected"):
        pdf = read_table(spark, root, table).toPandas()
        for c in pdf.columns:
            exact = pdf[c].dropna().nunique()
            assert abs(got.pop((table, c)) - exact) <= 0.15 * exact, (table, c, exact)
    assert not got


def test_fact_keys_resolve_in_dimensions(spark, tmp_dir):
    root = f"{data_root()}/odd"
    marts.build_dimensions(spark, root, out=f"{tmp_dir}/dims")
    marts.build_facts(spark, root, out=f"{tmp_dir}/facts")

    def dim(name):
        return spark.read.parquet(f"{tmp_dir}/dims/{name}")

    def fact(name):
        return spark.read.parquet(f"{tmp_dir}/facts/{name}")

    checks = [
        ("fact_loan_performance", "geography_key", "dim_geography"),
        ("fact_loan_performance", "risk_key", "dim_risk"),
        ("fact_loan_performance", "employment_key", "dim_employment"),
        ("fact_rejection", "geography_key", "dim_geography"),
        ("fact_rejection", "employment_key", "dim_employment"),
        ("fact_bureau_credit", "credit_key", "dim_credit"),
        ("fact_previous_application", "credit_key", "dim_credit"),
    ]
    for f, key, d in checks:
        table = dim(d)
        keys = table.select(F.col(table.columns[0]).alias("k"))
        missing = fact(f).select(F.col(key).alias("k")).join(keys, "k", "left_anti")
        assert missing.count() == 0, (f, key)
    dates = dim("dim_time").select("date_key")
    loans = fact("fact_loan_performance").where("issue_date_key is not null").select(F.col("issue_date_key").alias("date_key"))
    assert loans.join(dates, "date_key", "left_anti").count() == 0
