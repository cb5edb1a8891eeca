"""Marketplace portfolio reports against DuckDB statements of the same result."""

from __future__ import annotations

import pytest

from riskforge.plans import portfolio as J
from tests.compare import assert_matches, assert_same_rows
from tests.conftest import data_root

CASES = [
    (J.default_rate_by_segment, J.DEFAULT_RATE_BY_SEGMENT_SQL, ["level", "grade", "purpose"]),
    (J.funding_gap, J.FUNDING_GAP_SQL, ["level", "grade"]),
    (J.pricing_by_grade, J.PRICING_BY_GRADE_SQL, ["level", "grade", "sub_grade"]),
    (J.history_by_grade, J.HISTORY_BY_GRADE_SQL, ["grade"]),
    (J.affordability, J.AFFORDABILITY_SQL, ["level", "grade"]),
    (J.term_rate_risk, J.TERM_RATE_RISK_SQL, ["level", "term_months", "rate_band"]),
    (J.recovery_effectiveness, J.RECOVERY_EFFECTIVENESS_SQL, ["settlement_status"]),
    (J.portfolio_return, J.PORTFOLIO_RETURN_SQL, ["level", "grade"]),
    (J.vintage_performance, J.VINTAGE_PERFORMANCE_SQL, ["cohort", "mob"]),
    (J.loan_survival, J.LOAN_SURVIVAL_SQL, ["cohort", "mob"]),
    (J.origination_policy, J.ORIGINATION_POLICY_SQL, ["min_score", "max_dti"]),
    (J.loan_status_mix, J.LOAN_STATUS_MIX_SQL, ["issue_year", "loan_status"]),
    (J.rejected_profile, J.REJECTED_PROFILE_SQL, ["section", "band"]),
    (J.rejection_rates, J.REJECTION_RATES_SQL, ["dimension", "band"]),
    (J.score_comparison, J.SCORE_COMPARISON_SQL, ["approved"]),
    (J.application_trend, J.APPLICATION_TREND_SQL, ["month", "approved"]),
    (J.default_drivers, J.DEFAULT_DRIVERS_SQL, ["feature"]),
    (J.collections_fact, J.COLLECTIONS_FACT_SQL, ["id"]),
    (J.geographic_performance, J.GEOGRAPHIC_PERFORMANCE_SQL, ["table_name", "level", "state", "zip3"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, job, sql, keys, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(job(spark, root), sql, root, keys, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unified_applications_match_sql_rows(spark, folder):
    """The unified table has no key: compare it as a multiset of rows."""
    root = f"{data_root()}/{folder}"
    assert_same_rows(J.unify_applications(spark, root), J.UNIFIED_APPLICATIONS_SQL, root)
