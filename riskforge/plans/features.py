"""Credit-history indicator jobs over the lender's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import features as Fe
from riskforge.operators import history as H
from riskforge.session import run_dir
from riskforge.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def bureau_exposure(spark: SparkSession, root: str) -> DataFrame:
    return Fe.bureau_exposure(_t(spark, root, "bureau"))


def exposure_by_product(spark: SparkSession, root: str) -> DataFrame:
    return Fe.exposure_by_product(_t(spark, root, "bureau"))


def credit_delinquency(spark: SparkSession, root: str) -> DataFrame:
    return Fe.credit_delinquency(_t(spark, root, "bureau_balance"))


def customer_delinquency(spark: SparkSession, root: str) -> DataFrame:
    return Fe.customer_delinquency(_t(spark, root, "bureau"), _t(spark, root, "bureau_balance"))


def arrears_trend(spark: SparkSession, root: str) -> DataFrame:
    return Fe.arrears_trend(_t(spark, root, "bureau_balance"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return Fe.status_transitions(_t(spark, root, "bureau_balance"))


def application_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return Fe.application_outcomes(_t(spark, root, "previous_application"))


def application_cadence(spark: SparkSession, root: str) -> DataFrame:
    return Fe.application_cadence(_t(spark, root, "previous_application"))


def product_preference(spark: SparkSession, root: str) -> DataFrame:
    return Fe.product_preference(_t(spark, root, "previous_application"))


def channel_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return Fe.channel_outcomes(_t(spark, root, "previous_application"))


def settle_installments(spark: SparkSession, root: str) -> DataFrame:
    return Fe.settle_installments(_t(spark, root, "installments_payments"))


def payment_behavior(spark: SparkSession, root: str) -> DataFrame:
    return Fe.payment_behavior(_t(spark, root, "installments_payments"))


def payment_delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    return Fe.payment_delay_distribution(_t(spark, root, "installments_payments"))


def card_utilization(spark: SparkSession, root: str) -> DataFrame:
    return Fe.card_utilization(_t(spark, root, "credit_card_balance"))


def card_drawing_mix(spark: SparkSession, root: str) -> DataFrame:
    return Fe.card_drawing_mix(_t(spark, root, "credit_card_balance"))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Three-month trend of card balances per card."""
    return Fe.monthly_trend(_t(spark, root, "credit_card_balance"), "sk_id_prev", "amt_balance", 3)


def pos_progress(spark: SparkSession, root: str) -> DataFrame:
    return Fe.pos_progress(_t(spark, root, "pos_cash_balance"))


def risk_by_contract_status(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        Fe.risk_by_contract_status(_t(spark, root, t)).select(F.lit(t).alias("table_name"), "*")
        for t in ("pos_cash_balance", "credit_card_balance")
    ]
    return parts[0].unionByName(parts[1])


def customer_feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """The feature rows, not yet written."""
    return Fe.customer_features(
        _t(spark, root, "application_train"),
        _t(spark, root, "bureau"),
        _t(spark, root, "bureau_balance"),
        _t(spark, root, "previous_application"),
        _t(spark, root, "installments_payments"),
        _t(spark, root, "credit_card_balance"),
        _t(spark, root, "pos_cash_balance"),
    )


def customer_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table (one row per application), check its grain, return it."""
    path = out or f"{run_dir(spark, 'customer_features')}/features"
    customer_feature_frame(spark, root).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    check = written.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sk_id_curr").alias("ids")).first()
    applications = _t(spark, root, "application_train").count()
    if check["rows"] != applications or check["ids"] != applications:
        raise RuntimeError(
            f"feature table has {check['rows']} rows and {check['ids']} ids for {applications} applications"
        )
    return written


def portfolio_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Loans past due, newly late and cured per month of the card and the instalment panel."""
    pos, cards = (Fe.portfolio_at_risk(_t(spark, root, t)).select(F.lit(t).alias("table_name"), "*") for t in ("pos_cash_balance", "credit_card_balance"))
    return pos.union(cards)


def first_payment_default(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose very first instalment went badly late, by sales channel and contract type."""
    return Fe.first_payment_default(_t(spark, root, "previous_application"), _t(spark, root, "installments_payments"))


def simultaneous_credits(spark: SparkSession, root: str) -> DataFrame:
    """How many credits at other lenders each customer had open at once at most, and since when."""
    return Fe.simultaneous_credits(_t(spark, root, "bureau"))


def history_at_application(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return each earlier application with what was known about the customer before its decision day."""
    path = out or run_dir(spark, "history_at_application")
    tables = (_t(spark, root, t) for t in ("previous_application", "bureau", "installments_payments"))
    H.history_at_application(*tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Each job's result stated as a DuckDB statement over the raw tables (registered as views
# under their names); the tests compare the job with it.

BUREAU_EXPOSURE_SQL = """
WITH b AS (
  SELECT *, CASE WHEN isnan(amt_credit_sum_debt) THEN NULL ELSE amt_credit_sum_debt END AS debt,
            CASE WHEN isnan(amt_credit_sum) THEN NULL ELSE amt_credit_sum END AS credit
  FROM bureau),
g AS (
  SELECT sk_id_curr, credit_currency, count(*) AS credits,
         count(*) FILTER (WHERE credit_active = 'Active') AS active_credits,
         count(*) FILTER (WHERE credit_active = 'Closed') AS closed_credits,
         CAST(sum(CAST(credit AS DECIMAL(38,6))) AS DOUBLE) AS total_credit, CAST(sum(CAST(debt AS DECIMAL(38,6))) AS DOUBLE) AS total_debt,
         max(credit_day_overdue) AS max_days_overdue,
         count(*) FILTER (WHERE debt IS NULL) AS unreported_debt
  FROM b GROUP BY sk_id_curr, credit_currency)
SELECT sk_id_curr, credit_currency, credits, active_credits, closed_credits, total_credit, total_debt,
       total_debt / nullif(total_credit, 0) AS debt_ratio, max_days_overdue, unreported_debt
FROM g
"""

CREDIT_DELINQUENCY_SQL = """
WITH d AS (SELECT DISTINCT sk_id_bureau, months_balance, status FROM bureau_balance),
g AS (
  SELECT sk_id_bureau, count(DISTINCT months_balance) AS months,
         count(*) FILTER (WHERE trim(status) IN ('0','1','2','3','4','5')) AS known_months,
         count(*) FILTER (WHERE trim(status) IN ('1','2','3','4','5')) AS arrears_months,
         count(*) FILTER (WHERE trim(status) = '0') AS current_months,
         count(*) FILTER (WHERE trim(status) = 'C') AS closed_months,
         count(*) FILTER (WHERE trim(status) = 'X') AS unknown_months,
         max(CASE WHEN trim(status) IN ('0','1','2','3','4','5') THEN CAST(trim(status) AS INTEGER) END) AS worst_level
  FROM d GROUP BY sk_id_bureau)
SELECT *, arrears_months / nullif(known_months, 0) AS arrears_share,
          current_months / nullif(known_months, 0) AS current_share
FROM g
"""

CUSTOMER_DELINQUENCY_SQL = """
WITH c AS (""" + CREDIT_DELINQUENCY_SQL + """),
j AS (SELECT b.sk_id_curr, c.* EXCLUDE (sk_id_bureau) FROM bureau b LEFT JOIN c USING (sk_id_bureau))
SELECT sk_id_curr, count(*) AS credits, count(months) AS credits_with_history,
       CAST(coalesce(sum(known_months), 0) AS BIGINT) AS known_months,
       CAST(coalesce(sum(arrears_months), 0) AS BIGINT) AS arrears_months,
       sum(arrears_months) / nullif(sum(known_months), 0) AS arrears_share,
       max(worst_level) AS worst_level,
       count(*) FILTER (WHERE arrears_months > 0) AS credits_ever_late
FROM j GROUP BY sk_id_curr
"""

ARREARS_TREND_SQL = """
WITH d AS (SELECT DISTINCT sk_id_bureau, months_balance, status FROM bureau_balance)
SELECT months_balance, count(*) AS credits,
       count(*) FILTER (WHERE trim(status) IN ('0','1','2','3','4','5')) AS known,
       count(*) FILTER (WHERE trim(status) IN ('1','2','3','4','5')) AS in_arrears,
       count(*) FILTER (WHERE trim(status) IN ('1','2','3','4','5'))
         / nullif(count(*) FILTER (WHERE trim(status) IN ('0','1','2','3','4','5')), 0) AS arrears_share,
       avg(TRY_CAST(trim(status) AS INTEGER)) FILTER (WHERE trim(status) IN ('1','2','3','4','5')) AS mean_arrears_level
FROM d GROUP BY months_balance
"""

STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT sk_id_bureau, months_balance, status FROM bureau_balance),
p AS (SELECT a.status AS from_status, b.status AS to_status
      FROM d a JOIN d b ON a.sk_id_bureau = b.sk_id_bureau AND b.months_balance = a.months_balance + 1),
g AS (SELECT from_status, to_status, count(*) AS transitions FROM p GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS probability FROM g
"""

APPLICATION_OUTCOMES_SQL = """
WITH p AS (SELECT *, CASE WHEN isnan(amt_application) THEN NULL ELSE amt_application END AS req,
                     CASE WHEN isnan(amt_credit) THEN NULL ELSE amt_credit END AS granted
           FROM previous_application),
g AS (
  SELECT sk_id_curr, count(*) AS applications,
         count(*) FILTER (WHERE name_contract_status = 'Approved') AS approved,
         count(*) FILTER (WHERE name_contract_status = 'Refused') AS refused,
         count(*) FILTER (WHERE name_contract_status = 'Canceled') AS canceled,
         count(*) FILTER (WHERE name_contract_status = 'Unused offer') AS unused,
         (CAST(sum(CAST(req AS DECIMAL(38,6))) AS DOUBLE) / count(req)) AS mean_requested,
         CAST(sum(CAST(granted AS DECIMAL(38,6))) FILTER (WHERE name_contract_status = 'Approved') AS DOUBLE)
           / count(granted) FILTER (WHERE name_contract_status = 'Approved') AS mean_granted,
         CAST(sum(CAST(granted AS DECIMAL(38,6))) FILTER (WHERE name_contract_status = 'Approved' AND req > 0) AS DOUBLE)
           / nullif(CAST(sum(CAST(req AS DECIMAL(38,6))) FILTER (WHERE name_contract_status = 'Approved' AND req > 0) AS DOUBLE), 0) AS granted_ratio
  FROM p GROUP BY sk_id_curr)
SELECT sk_id_curr, applications, approved, refused, canceled, unused,
       approved / applications AS approval_rate, refused / applications AS refusal_rate,
       canceled / applications AS cancel_rate, mean_requested, mean_granted, granted_ratio
FROM g
"""

APPLICATION_CADENCE_SQL = """
WITH p AS (
  SELECT sk_id_prev, sk_id_curr, days_decision,
         CASE WHEN isnan(amt_application) THEN NULL ELSE amt_application END AS amt
  FROM previous_application),
w AS (
  SELECT *, row_number() OVER o AS seq, days_decision - lag(days_decision) OVER o AS gap,
         amt - lag(amt) OVER o AS amount_change
  FROM p WINDOW o AS (PARTITION BY sk_id_curr ORDER BY days_decision, sk_id_prev))
SELECT sk_id_prev, sk_id_curr, CAST(seq AS INTEGER) AS sequence, CAST(gap AS BIGINT) AS days_since_previous,
       amount_change, avg(gap) OVER (PARTITION BY sk_id_curr) AS mean_gap_days
FROM w
"""

PRODUCT_PREFERENCE_SQL = """
WITH c AS (SELECT sk_id_curr, product_combination AS p, count(*) AS n
           FROM previous_application WHERE product_combination IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sk_id_curr ORDER BY n DESC, p) AS rk,
             count(*) OVER (PARTITION BY sk_id_curr) AS products FROM c),
cust AS (SELECT DISTINCT sk_id_curr FROM previous_application)
SELECT cust.sk_id_curr, r.p AS product, coalesce(r.n, 0) AS requests, coalesce(r.products, 0) AS products
FROM cust LEFT JOIN r ON cust.sk_id_curr = r.sk_id_curr AND r.rk = 1
"""

CHANNEL_OUTCOMES_SQL = """
WITH g AS (
  SELECT channel_type, name_client_type, count(*) AS applications,
         count(*) FILTER (WHERE name_contract_status = 'Approved') AS approved,
         count(*) FILTER (WHERE name_contract_status = 'Refused') AS refused
  FROM previous_application GROUP BY ALL),
r AS (
  SELECT channel_type, name_client_type, code_reject_reason AS code, count(*) AS n
  FROM previous_application WHERE name_contract_status = 'Refused' AND code_reject_reason IS NOT NULL GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY channel_type, name_client_type ORDER BY n DESC, code) AS rk FROM r)
SELECT g.channel_type, g.name_client_type, g.applications, g.approved, g.approved / g.applications AS approval_rate,
       g.refused, t.code AS top_refusal_reason, t.n / nullif(g.refused, 0) AS top_reason_share,
       g.applications / sum(g.applications) OVER (PARTITION BY g.channel_type) AS channel_share
FROM g LEFT JOIN t ON g.channel_type IS NOT DISTINCT FROM t.channel_type
  AND g.name_client_type IS NOT DISTINCT FROM t.name_client_type AND t.rk = 1
"""

SETTLE_INSTALLMENTS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(amt_payment) THEN NULL ELSE amt_payment END AS paid FROM installments_payments),
g AS (
  SELECT sk_id_prev, num_instalment_version, num_instalment_number, max(sk_id_curr) AS sk_id_curr,
         max(amt_instalment) AS amount_due, max(days_instalment) AS due_day, count(paid) AS payments,
         coalesce(CAST(sum(CAST(paid AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS total_paid,
         max(CASE WHEN isnan(days_entry_payment) THEN NULL ELSE days_entry_payment END) AS last_payment_day
  FROM p GROUP BY sk_id_prev, num_instalment_version, num_instalment_number)
SELECT *, CASE WHEN payments > 0 THEN last_payment_day - due_day END AS days_late,
       CASE WHEN payments = 0 THEN 'unpaid'
            WHEN round(total_paid, 3) < round(amount_due, 3) THEN 'partial'
            WHEN round(total_paid, 3) = round(amount_due, 3) THEN 'full' ELSE 'over' END AS state
FROM g
"""

PAYMENT_BEHAVIOR_SQL = """
WITH s AS (""" + SETTLE_INSTALLMENTS_SQL + """),
g AS (
  SELECT sk_id_curr, count(*) AS instalments, count(*) FILTER (WHERE state = 'unpaid') AS unpaid,
         CAST(sum(CAST(total_paid AS DECIMAL(38,6))) AS DOUBLE) AS total_paid,
         avg(days_late) FILTER (WHERE state <> 'unpaid') AS mean_days_late,
         max(days_late) FILTER (WHERE state <> 'unpaid') AS worst_days_late,
         count(*) FILTER (WHERE state <> 'unpaid' AND days_late > 0) AS late,
         count(*) FILTER (WHERE state <> 'unpaid' AND days_late <= 0) AS on_time,
         count(*) FILTER (WHERE state = 'partial') AS short
  FROM s GROUP BY sk_id_curr)
SELECT sk_id_curr, instalments, instalments - unpaid AS paid, unpaid, total_paid,
       total_paid / nullif(instalments - unpaid, 0) AS mean_paid,
       mean_days_late, worst_days_late,
       late / nullif(instalments - unpaid, 0) AS late_share,
       on_time / nullif(instalments - unpaid, 0) AS on_time_share,
       short / nullif(instalments - unpaid, 0) AS short_share
FROM g
"""

PAYMENT_DELAY_DISTRIBUTION_SQL = """
WITH s AS (""" + SETTLE_INSTALLMENTS_SQL + """),
b AS (
  SELECT CASE WHEN state = 'unpaid' THEN 'unpaid' WHEN days_late < 0 THEN 'early' WHEN days_late = 0 THEN 'on_time'
              WHEN days_late <= 30 THEN '1-30' WHEN days_late <= 90 THEN '31-90' WHEN days_late > 90 THEN '>90'
              ELSE 'unknown' END AS delay_band, state, amount_due, total_paid
  FROM s)
SELECT delay_band, state, count(*) AS instalments, CAST(sum(CAST(amount_due AS DECIMAL(38,6))) AS DOUBLE) AS amount_due, CAST(sum(CAST(total_paid AS DECIMAL(38,6))) AS DOUBLE) AS total_paid,
       count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY delay_band, state
"""

CARD_UTILIZATION_SQL = """
SELECT sk_id_curr, count(*) AS months,
       avg(amt_balance / amt_credit_limit_actual) FILTER (WHERE amt_credit_limit_actual > 0) AS mean_utilization,
       (CAST(sum(CAST(amt_balance AS DECIMAL(38,6))) AS DOUBLE) / count(amt_balance)) AS mean_balance, max(amt_total_receivable) AS peak_receivable,
       CAST(sum(CAST(amt_payment_total_current AS DECIMAL(38,6))) AS DOUBLE) / nullif(CAST(sum(CAST(amt_inst_min_regularity AS DECIMAL(38,6))) AS DOUBLE), 0) AS payment_ratio,
       count(*) FILTER (WHERE sk_dpd > 0) / count(*) AS past_due_share
FROM credit_card_balance GROUP BY sk_id_curr
"""

CARD_DRAWING_MIX_SQL = """
SELECT sk_id_curr, CAST(sum(CAST(amt_drawings_current AS DECIMAL(38,6))) AS DOUBLE) AS total_drawings,
       CAST(sum(CAST(amt_drawings_atm_current AS DECIMAL(38,6))) AS DOUBLE) / nullif(CAST(sum(CAST(amt_drawings_current AS DECIMAL(38,6))) AS DOUBLE), 0) AS atm_share,
       CAST(sum(CAST(amt_drawings_pos_current AS DECIMAL(38,6))) AS DOUBLE) / nullif(CAST(sum(CAST(amt_drawings_current AS DECIMAL(38,6))) AS DOUBLE), 0) AS pos_share,
       CAST(sum(CAST(amt_drawings_other_current AS DECIMAL(38,6))) AS DOUBLE) / nullif(CAST(sum(CAST(amt_drawings_current AS DECIMAL(38,6))) AS DOUBLE), 0) AS other_share,
       count(*) FILTER (WHERE amt_drawings_atm_current IS NULL AND amt_drawings_pos_current IS NULL
                        AND amt_drawings_other_current IS NULL) AS months_without_split
FROM credit_card_balance GROUP BY sk_id_curr
"""

MONTHLY_TREND_SQL = """
WITH b AS (SELECT sk_id_prev, months_balance, max(amt_balance) AS value FROM credit_card_balance GROUP BY ALL),
s AS (SELECT sk_id_prev, CASE WHEN count(DISTINCT months_balance) >= 2
                              THEN regr_slope(value, months_balance) END AS slope
      FROM b WHERE value IS NOT NULL GROUP BY sk_id_prev)
SELECT b.sk_id_prev, b.months_balance, b.value,
       (SELECT (CAST(sum(CAST(x.value AS DECIMAL(38,6))) AS DOUBLE) / count(x.value)) FROM b x WHERE x.sk_id_prev = b.sk_id_prev
          AND x.months_balance BETWEEN b.months_balance - 2 AND b.months_balance) AS moving_mean,
       b.value - (SELECT x.value FROM b x WHERE x.sk_id_prev = b.sk_id_prev
          AND x.months_balance = b.months_balance - 1) AS change,
       s.slope
FROM b LEFT JOIN s USING (sk_id_prev)
"""

POS_PROGRESS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sk_id_prev ORDER BY months_balance DESC) AS rk FROM pos_cash_balance),
l AS (
  SELECT sk_id_prev, sk_id_curr, cnt_instalment AS term, cnt_instalment_future AS lft,
         name_contract_status AS status, sk_dpd AS dpd
  FROM r WHERE rk = 1)
SELECT sk_id_curr, count(*) AS loans,
       avg(CASE WHEN term <> 0 THEN 1 - lft / term END) AS mean_progress, avg(lft) AS mean_remaining,
       count(*) FILTER (WHERE status = 'Active') AS active_loans,
       count(*) FILTER (WHERE status = 'Completed') AS completed_loans,
       count(*) FILTER (WHERE dpd > 0) / count(*) AS late_share
FROM l GROUP BY sk_id_curr
"""

RISK_BY_CONTRACT_STATUS_SQL = """
SELECT 'pos_cash_balance' AS table_name, name_contract_status, count(*) AS rows, avg(sk_dpd) AS mean_dpd,
       max(sk_dpd) AS max_dpd, avg(sk_dpd_def) AS mean_dpd_def, max(sk_dpd_def) AS max_dpd_def,
       count(*) FILTER (WHERE sk_dpd > 0) / count(*) AS dpd_share,
       count(*) FILTER (WHERE sk_dpd_def > 0) / count(*) AS dpd_def_share
FROM pos_cash_balance GROUP BY name_contract_status
UNION ALL
SELECT 'credit_card_balance', name_contract_status, count(*), avg(sk_dpd), max(sk_dpd), avg(sk_dpd_def),
       max(sk_dpd_def), count(*) FILTER (WHERE sk_dpd > 0) / count(*),
       count(*) FILTER (WHERE sk_dpd_def > 0) / count(*)
FROM credit_card_balance GROUP BY name_contract_status
"""

EXPOSURE_BY_PRODUCT_SQL = """
SELECT CASE GROUPING(credit_type, credit_active) WHEN 0 THEN 'type_state' WHEN 1 THEN 'type'
            WHEN 2 THEN 'state' ELSE 'currency' END AS level,
       credit_currency, credit_type, credit_active, count(*) AS credits,
       CAST(sum(CAST(CASE WHEN isnan(amt_credit_sum) THEN NULL ELSE amt_credit_sum END AS DECIMAL(38,6))) AS DOUBLE) AS total_credit,
       CAST(sum(CAST(CASE WHEN isnan(amt_credit_sum_debt) THEN NULL ELSE amt_credit_sum_debt END AS DECIMAL(38,6))) AS DOUBLE) AS total_debt,
       count(*) FILTER (WHERE credit_active = 'Active') / count(*) AS active_share
FROM bureau
GROUP BY GROUPING SETS ((credit_currency, credit_type, credit_active), (credit_currency, credit_type),
                        (credit_currency, credit_active), (credit_currency))
"""

CUSTOMER_FEATURES_SQL = """
WITH ex AS (SELECT sk_id_curr, sum(credits) AS credits, sum(active_credits) AS active_credits,
                   max(debt_ratio) FILTER (WHERE credit_currency = 'currency 1') AS debt_ratio
            FROM (""" + BUREAU_EXPOSURE_SQL + """) GROUP BY sk_id_curr),
dl AS (""" + CUSTOMER_DELINQUENCY_SQL + """),
ao AS (""" + APPLICATION_OUTCOMES_SQL + """),
pb AS (""" + PAYMENT_BEHAVIOR_SQL + """),
cu AS (""" + CARD_UTILIZATION_SQL + """),
pp AS (""" + POS_PROGRESS_SQL + """)
SELECT a.sk_id_curr, a.target,
       coalesce(ex.credits, 0) AS bureau_credits, coalesce(ex.active_credits, 0) AS bureau_active,
       ex.debt_ratio AS bureau_debt_ratio, dl.arrears_share AS bureau_arrears_share,
       coalesce(ao.applications, 0) AS prev_applications, ao.approval_rate AS prev_approval_rate,
       coalesce(pb.paid, 0) AS instalments_paid, coalesce(pb.unpaid, 0) AS instalments_unpaid, pb.late_share,
       coalesce(cu.months, 0) AS card_months, cu.mean_utilization AS card_utilization,
       coalesce(pp.loans, 0) AS pos_loans, pp.mean_progress AS pos_progress
FROM application_train a
LEFT JOIN ex ON ex.sk_id_curr = a.sk_id_curr
LEFT JOIN dl ON dl.sk_id_curr = a.sk_id_curr
LEFT JOIN ao ON ao.sk_id_curr = a.sk_id_curr
LEFT JOIN pb ON pb.sk_id_curr = a.sk_id_curr
LEFT JOIN cu ON cu.sk_id_curr = a.sk_id_curr
LEFT JOIN pp ON pp.sk_id_curr = a.sk_id_curr
"""

HISTORY_AT_APPLICATION_SQL = """
WITH p AS (
  SELECT a.sk_id_prev, count(*) AS n, count(*) FILTER (WHERE b.name_contract_status = 'Approved') AS approved,
         count(*) FILTER (WHERE b.name_contract_status = 'Refused') AS refused
  FROM previous_application a JOIN previous_application b ON a.sk_id_curr = b.sk_id_curr AND b.days_decision < a.days_decision
  GROUP BY ALL),
c AS (
  SELECT a.sk_id_prev, count(*) AS n
  FROM previous_application a JOIN bureau b ON a.sk_id_curr = b.sk_id_curr AND b.days_credit < a.days_decision GROUP BY ALL),
i AS (
  SELECT a.sk_id_prev, count(*) AS n, CAST(sum(CAST(b.amt_payment AS DECIMAL(28, 6))) AS DOUBLE) AS paid,
         count(*) FILTER (WHERE b.days_entry_payment > b.days_instalment AND NOT isnan(b.days_instalment)) AS late
  FROM previous_application a JOIN installments_payments b
    ON a.sk_id_curr = b.sk_id_curr AND b.days_entry_payment < a.days_decision AND NOT isnan(b.days_entry_payment)
  WHERE b.amt_payment IS NOT NULL AND NOT isnan(b.amt_payment) GROUP BY ALL)
SELECT a.sk_id_prev, a.sk_id_curr, a.days_decision, a.name_contract_status, coalesce(p.n, 0) AS prior_applications,
       coalesce(p.approved, 0) AS prior_approved, coalesce(p.refused, 0) AS prior_refused, coalesce(c.n, 0) AS prior_bureau_credits,
       coalesce(i.n, 0) AS prior_payments, coalesce(i.paid, 0) AS prior_paid, coalesce(i.late, 0) AS prior_late_payments
FROM previous_application a LEFT JOIN p USING (sk_id_prev) LEFT JOIN c USING (sk_id_prev) LEFT JOIN i USING (sk_id_prev)
"""

PORTFOLIO_AT_RISK_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, a.months_balance, count(*) AS loans, count(*) FILTER (WHERE a.sk_dpd > 0) AS late,
       count(*) FILTER (WHERE a.sk_dpd > 30) AS late_30, count(*) FILTER (WHERE a.sk_dpd > 90) AS late_90,
       count(*) FILTER (WHERE a.sk_dpd > 0) / count(*) AS late_share, count(*) FILTER (WHERE a.sk_dpd > 30) / count(*) AS late_30_share,
       count(*) FILTER (WHERE a.sk_dpd > 90) / count(*) AS late_90_share,
       count(*) FILTER (WHERE a.sk_dpd > 0 AND b.dpd = 0) AS newly_late, count(*) FILTER (WHERE a.sk_dpd = 0 AND b.dpd > 0) AS cured
FROM {t} a LEFT JOIN (SELECT sk_id_prev, months_balance, max(sk_dpd) AS dpd FROM {t} GROUP BY ALL) b
  ON a.sk_id_prev = b.sk_id_prev AND b.months_balance = a.months_balance - 1
GROUP BY a.months_balance"""
    for t in ("pos_cash_balance", "credit_card_balance")
)

FIRST_PAYMENT_DEFAULT_SQL = """
WITH i AS (
  SELECT sk_id_prev, num_instalment_version AS v, num_instalment_number AS n, max(days_instalment) AS due,
         max(days_entry_payment) FILTER (WHERE NOT isnan(days_entry_payment) AND amt_payment IS NOT NULL AND NOT isnan(amt_payment)) AS paid
  FROM installments_payments GROUP BY ALL),
f AS (SELECT sk_id_prev, coalesce(paid, 0) - due > 30 AS missed FROM i
      QUALIFY row_number() OVER (PARTITION BY sk_id_prev ORDER BY due, v, n) = 1)
SELECT channel_type, name_contract_type, count(*) AS loans, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share,
       coalesce(sum(amt_credit) FILTER (WHERE missed AND NOT isnan(amt_credit)), 0) AS missed_credit
FROM previous_application JOIN f USING (sk_id_prev) GROUP BY ALL
"""

SIMULTANEOUS_CREDITS_SQL = """
WITH c AS (SELECT sk_id_curr, days_credit AS a, CASE WHEN days_enddate_fact IS NULL OR isnan(days_enddate_fact) THEN 0 ELSE days_enddate_fact END AS b
           FROM bureau),
o AS (SELECT x.sk_id_curr, x.day, count(*) AS n
      FROM (SELECT DISTINCT sk_id_curr, a AS day FROM c WHERE a <= b) x JOIN c ON c.sk_id_curr = x.sk_id_curr AND x.day BETWEEN c.a AND c.b
      GROUP BY ALL),
p AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY n DESC, day) = 1)
SELECT c.sk_id_curr, count(*) AS credits, coalesce(any_value(p.n), 0) AS peak_open, any_value(p.day) AS peak_day
FROM c LEFT JOIN p USING (sk_id_curr) GROUP BY c.sk_id_curr
"""
