"""Credit-history indicators against DuckDB statements of the same result, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from riskforge.plans import features as J
from tests.compare import assert_matches
from tests.conftest import data_root

CASES = [
    (J.bureau_exposure, J.BUREAU_EXPOSURE_SQL, ["sk_id_curr", "credit_currency"]),
    (J.credit_delinquency, J.CREDIT_DELINQUENCY_SQL, ["sk_id_bureau"]),
    (J.customer_delinquency, J.CUSTOMER_DELINQUENCY_SQL, ["sk_id_curr"]),
    (J.status_transitions, J.STATUS_TRANSITIONS_SQL, ["from_status", "to_status"]),
    (J.arrears_trend, J.ARREARS_TREND_SQL, ["months_balance"]),
    (J.application_outcomes, J.APPLICATION_OUTCOMES_SQL, ["sk_id_curr"]),
    (J.application_cadence, J.APPLICATION_CADENCE_SQL, ["sk_id_prev"]),
    (J.product_preference, J.PRODUCT_PREFERENCE_SQL, ["sk_id_curr"]),
    (J.channel_outcomes, J.CHANNEL_OUTCOMES_SQL, ["channel_type", "name_client_type"]),
    (J.settle_installments, J.SETTLE_INSTALLMENTS_SQL, ["sk_id_prev", "num_instalment_version", "num_instalment_number"]),
    (J.payment_behavior, J.PAYMENT_BEHAVIOR_SQL, ["sk_id_curr"]),
    (J.payment_delay_distribution, J.PAYMENT_DELAY_DISTRIBUTION_SQL, ["delay_band", "state"]),
    (J.card_utilization, J.CARD_UTILIZATION_SQL, ["sk_id_curr"]),
    (J.card_drawing_mix, J.CARD_DRAWING_MIX_SQL, ["sk_id_curr"]),
    (J.monthly_trend, J.MONTHLY_TREND_SQL, ["sk_id_prev", "months_balance"]),
    (J.pos_progress, J.POS_PROGRESS_SQL, ["sk_id_curr"]),
    (J.risk_by_contract_status, J.RISK_BY_CONTRACT_STATUS_SQL, ["table_name", "name_contract_status"]),
    (J.exposure_by_product, J.EXPOSURE_BY_PRODUCT_SQL, ["level", "credit_currency", "credit_type", "credit_active"]),
    (J.portfolio_at_risk, J.PORTFOLIO_AT_RISK_SQL, ["table_name", "months_balance"]),
    (J.first_payment_default, J.FIRST_PAYMENT_DEFAULT_SQL, ["channel_type", "name_contract_type"]),
    (J.simultaneous_credits, J.SIMULTANEOUS_CREDITS_SQL, ["sk_id_curr"]),
    (J.history_at_application, J.HISTORY_AT_APPLICATION_SQL, ["sk_id_prev"]),
    (J.customer_feature_frame, J.CUSTOMER_FEATURES_SQL, ["sk_id_curr"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, job, sql, keys, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(job(spark, root), sql, root, keys, rel=1e-9, abs_=1e-9)
