"""Portfolio and origination jobs over the marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskforge.operators import portfolio as L
from riskforge.session import run_dir
from riskforge.tables import read_table


def _acc(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accepted")


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return L.unify_applications(_acc(spark, root), read_table(spark, root, "rejected"))


def default_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return L.default_rate_by_segment(_acc(spark, root))


def funding_gap(spark: SparkSession, root: str) -> DataFrame:
    return L.funding_gap(_acc(spark, root))


def pricing_by_grade(spark: SparkSession, root: str) -> DataFrame:
    return L.pricing_by_grade(_acc(spark, root))


def affordability(spark: SparkSession, root: str) -> DataFrame:
    return L.affordability(_acc(spark, root))


def history_by_grade(spark: SparkSession, root: str) -> DataFrame:
    return L.history_by_grade(_acc(spark, root))


def term_rate_risk(spark: SparkSession, root: str) -> DataFrame:
    return L.term_rate_risk(_acc(spark, root))


def recovery_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return L.recovery_effectiveness(_acc(spark, root))


def vintage_performance(spark: SparkSession, root: str) -> DataFrame:
    return L.vintage_performance(_acc(spark, root))


def geographic_performance(spark: SparkSession, root: str) -> DataFrame:
    return L.geographic_performance(_acc(spark, root), read_table(spark, root, "rejected"))


def portfolio_return(spark: SparkSession, root: str) -> DataFrame:
    return L.portfolio_return(_acc(spark, root))


def loan_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return L.loan_status_mix(_acc(spark, root))


def unify_applications(spark: SparkSession, root: str) -> DataFrame:
    return _apps(spark, root)


def rejection_rates(spark: SparkSession, root: str) -> DataFrame:
    return L.rejection_rates(_apps(spark, root))


def score_comparison(spark: SparkSession, root: str) -> DataFrame:
    return L.score_comparison(_apps(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return L.approx_score_quantiles(_apps(spark, root))


def rejected_profile(spark: SparkSession, root: str) -> DataFrame:
    return L.rejected_profile(read_table(spark, root, "rejected"))


def application_trend(spark: SparkSession, root: str) -> DataFrame:
    return L.application_trend(_apps(spark, root))


def default_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which features known at funding tell bad loans from repaid ones, strongest first."""
    return L.default_drivers(_acc(spark, root))


def loan_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each issue month's loans still free of default by months on book."""
    return L.loan_survival(_acc(spark, root))


def origination_policy(spark: SparkSession, root: str) -> DataFrame:
    """Loans kept, their defaults and return, and rejected requests let in under other score and debt limits."""
    return L.origination_policy(_acc(spark, root), read_table(spark, root, "rejected"))


def collections_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the collections fact and return it; fails when a loan is in it twice."""
    path = out or run_dir(spark, "collections_fact")
    L.collections_fact(_acc(spark, root)).write.mode("overwrite").parquet(path)
    fact = spark.read.parquet(path)
    if not fact.groupBy("id").count().where("count > 1").isEmpty():
        raise ValueError(f"{path} has a loan id more than once")
    return fact


# Each job's result stated as a DuckDB statement over the raw tables (registered as views
# under their names); the tests compare the job with it.

_LOANS = "(SELECT * FROM accepted WHERE loan_amnt IS NOT NULL)"
_BAD = "('Charged Off', 'Default', 'Policy exception. Status:Charged Off')"
_FINAL = "('Charged Off', 'Default', 'Policy exception. Status:Charged Off', 'Fully Paid', 'Policy exception. Status:Fully Paid')"

DEFAULT_RATE_BY_SEGMENT_SQL = f"""
WITH g AS (
  SELECT CASE GROUPING(grade, purpose) WHEN 1 THEN 'grade' WHEN 2 THEN 'purpose' ELSE 'all' END AS level,
         grade, purpose, count(*) AS loans, (CAST(sum(CAST(funded_amnt AS DECIMAL(38,6))) AS DOUBLE) / count(funded_amnt)) AS mean_funded,
         count(*) FILTER (WHERE loan_status IN {_FINAL}) AS final_loans,
         count(*) FILTER (WHERE loan_status IN {_BAD}) AS bad_loans
  FROM {_LOANS} GROUP BY GROUPING SETS ((grade), (purpose), ()))
SELECT *, bad_loans / nullif(final_loans, 0) AS default_rate FROM g
"""

FUNDING_GAP_SQL = f"""
WITH g AS (
  SELECT CASE GROUPING(grade) WHEN 0 THEN 'grade' ELSE 'all' END AS level, grade, count(*) AS loans,
         CAST(sum(CAST(loan_amnt AS DECIMAL(38,6))) AS DOUBLE) AS requested, CAST(sum(CAST(funded_amnt AS DECIMAL(38,6))) AS DOUBLE) AS funded, CAST(sum(CAST(funded_amnt_inv AS DECIMAL(38,6))) AS DOUBLE) AS funded_by_investors,
         count(*) FILTER (WHERE funded_amnt < loan_amnt) AS underfunded_loans
  FROM {_LOANS} GROUP BY GROUPING SETS ((grade), ()))
SELECT level, grade, loans, requested, funded, funded_by_investors, funded / nullif(requested, 0) AS funding_ratio,
       funded_by_investors / nullif(funded, 0) AS investor_ratio, underfunded_loans
FROM g
"""

PRICING_BY_GRADE_SQL = f"""
SELECT CASE GROUPING(grade, sub_grade) WHEN 0 THEN 'sub_grade' WHEN 1 THEN 'grade' ELSE 'all' END AS level,
       grade, sub_grade, count(*) AS loans, (CAST(sum(CAST(int_rate AS DECIMAL(38,6))) AS DOUBLE) / count(int_rate)) AS mean_rate,
       CAST(sum(CAST(int_rate * funded_amnt AS DECIMAL(38,6))) AS DOUBLE) / nullif(CAST(sum(CAST(funded_amnt AS DECIMAL(38,6))) AS DOUBLE), 0) AS weighted_rate,
       min(int_rate) AS min_rate, max(int_rate) AS max_rate
FROM {_LOANS} GROUP BY ROLLUP (grade, sub_grade)
"""

AFFORDABILITY_SQL = f"""
WITH l AS (
  SELECT grade, installment, annual_inc AS inc, loan_amnt AS amt, dti,
         CASE WHEN annual_inc IS NOT NULL AND dti IS NOT NULL THEN annual_inc END AS i_d_x,
         CASE WHEN annual_inc IS NOT NULL AND dti IS NOT NULL THEN dti END AS i_d_y,
         CASE WHEN annual_inc IS NOT NULL AND loan_amnt IS NOT NULL THEN annual_inc END AS i_a_x,
         CASE WHEN annual_inc IS NOT NULL AND loan_amnt IS NOT NULL THEN loan_amnt END AS i_a_y,
         CASE WHEN dti IS NOT NULL AND loan_amnt IS NOT NULL THEN dti END AS d_a_x,
         CASE WHEN dti IS NOT NULL AND loan_amnt IS NOT NULL THEN loan_amnt END AS d_a_y
  FROM {_LOANS})
SELECT CASE GROUPING(grade) WHEN 0 THEN 'grade' ELSE 'all' END AS level, grade, count(*) AS loans,
       avg(installment / (inc / 12)) FILTER (WHERE inc > 0) AS payment_to_income,
       count(*) FILTER (WHERE inc IS NULL OR inc = 0) AS zero_income_loans,
       CASE WHEN count(i_d_x) >= 2 THEN covar_samp(i_d_x, i_d_y) / nullif(stddev_samp(i_d_x) * stddev_samp(i_d_y), 0) END AS corr_income_dti,
       CASE WHEN count(i_a_x) >= 2 THEN covar_samp(i_a_x, i_a_y) / nullif(stddev_samp(i_a_x) * stddev_samp(i_a_y), 0) END AS corr_income_amount,
       CASE WHEN count(d_a_x) >= 2 THEN covar_samp(d_a_x, d_a_y) / nullif(stddev_samp(d_a_x) * stddev_samp(d_a_y), 0) END AS corr_dti_amount
FROM l GROUP BY GROUPING SETS ((grade), ())
"""

HISTORY_BY_GRADE_SQL = f"""
SELECT grade, count(*) AS loans, avg((fico_range_low + fico_range_high) / 2) AS mean_fico,
       avg(delinq_2yrs) AS mean_delinq_2yrs, avg(pub_rec) AS mean_pub_rec, avg(inq_last_6mths) AS mean_inq_last_6mths,
       count(*) FILTER (WHERE delinq_2yrs > 0) / nullif(count(delinq_2yrs), 0) AS share_with_delinq
FROM {_LOANS} GROUP BY grade
"""

TERM_RATE_RISK_SQL = f"""
WITH l AS (
  SELECT TRY_CAST(nullif(regexp_extract(trim(term), '^(\\d+)( +months?)?$', 1), '') AS INTEGER) AS term_months,
         CASE WHEN int_rate IS NULL THEN NULL WHEN int_rate < 10 THEN '<10' WHEN int_rate < 15 THEN '10-15'
              WHEN int_rate < 20 THEN '15-20' WHEN int_rate < 25 THEN '20-25' ELSE '>=25' END AS rate_band,
         loan_status
  FROM {_LOANS}),
g AS (
  SELECT CASE GROUPING(term_months, rate_band) WHEN 0 THEN 'term_band' WHEN 1 THEN 'term' WHEN 2 THEN 'band' ELSE 'all' END AS level,
         term_months, rate_band, count(*) AS loans,
         count(*) FILTER (WHERE loan_status IN {_FINAL}) AS final_loans,
         count(*) FILTER (WHERE loan_status IN {_BAD}) AS bad_loans
  FROM l GROUP BY CUBE (term_months, rate_band))
SELECT *, bad_loans / nullif(final_loans, 0) AS default_rate FROM g
"""

RECOVERY_EFFECTIVENESS_SQL = f"""
WITH l AS (SELECT coalesce(settlement_status, 'none') AS s, * FROM {_LOANS}
           WHERE loan_status IN ('Charged Off', 'Policy exception. Status:Charged Off')),
g AS (
  SELECT CASE GROUPING(s) WHEN 1 THEN 'all' ELSE s END AS settlement_status, count(*) AS loans,
         CAST(sum(CAST(funded_amnt - total_rec_prncp AS DECIMAL(38,6))) AS DOUBLE) AS unpaid_principal, CAST(sum(CAST(recoveries AS DECIMAL(38,6))) AS DOUBLE) AS recoveries,
         CAST(sum(CAST(collection_recovery_fee AS DECIMAL(38,6))) AS DOUBLE) AS fees, count(*) FILTER (WHERE recoveries > 0) AS loans_with_recovery
  FROM l GROUP BY GROUPING SETS ((s), ()))
SELECT settlement_status, loans, unpaid_principal, recoveries, fees, recoveries - fees AS net_recoveries,
       (recoveries - fees) / nullif(unpaid_principal, 0) AS recovery_rate, loans_with_recovery
FROM g
"""

PORTFOLIO_RETURN_SQL = f"""
WITH g AS (
  SELECT CASE GROUPING(grade) WHEN 0 THEN 'grade' ELSE 'all' END AS level, grade,
         CAST(sum(CAST(funded_amnt AS DECIMAL(38,6))) AS DOUBLE) AS funded, CAST(sum(CAST(total_pymnt AS DECIMAL(38,6))) AS DOUBLE) AS received, CAST(sum(CAST(total_rec_int AS DECIMAL(38,6))) AS DOUBLE) AS interest,
         CAST(sum(CAST(total_rec_prncp AS DECIMAL(38,6))) AS DOUBLE) AS principal, CAST(sum(CAST(recoveries AS DECIMAL(38,6))) AS DOUBLE) AS recoveries
  FROM {_LOANS} GROUP BY GROUPING SETS ((grade), ()))
SELECT *, received / nullif(funded, 0) AS return_ratio, interest / nullif(funded, 0) AS interest_ratio,
       principal / nullif(funded, 0) AS principal_ratio
FROM g
"""

VINTAGE_PERFORMANCE_SQL = f"""
WITH l AS (
  SELECT CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE) AS cohort,
         CAST(try_strptime(trim(last_pymnt_d), '%b-%Y') AS DATE) AS last, loan_status
  FROM {_LOANS}),
m AS (
  SELECT cohort, CASE WHEN last IS NULL OR datediff('month', cohort, last) < 0 THEN 0
                      ELSE datediff('month', cohort, last) END AS mob, loan_status
  FROM l WHERE cohort IS NOT NULL),
g AS (SELECT cohort, mob, count(*) AS n, count(*) FILTER (WHERE loan_status IN {_BAD}) AS defaults_at_mob
      FROM m GROUP BY ALL)
SELECT cohort, CAST(mob AS INTEGER) AS mob, sum(n) OVER (PARTITION BY cohort) AS cohort_loans, defaults_at_mob,
       sum(defaults_at_mob) OVER (PARTITION BY cohort ORDER BY mob) AS cumulative_defaults,
       sum(defaults_at_mob) OVER (PARTITION BY cohort ORDER BY mob) / sum(n) OVER (PARTITION BY cohort) AS cumulative_default_rate
FROM g
"""

LOAN_SURVIVAL_SQL = f"""
WITH v AS ({VINTAGE_PERFORMANCE_SQL}),
n AS (
  SELECT CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE) AS cohort,
         greatest(0, coalesce(datediff('month', CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE),
                                       CAST(try_strptime(trim(last_pymnt_d), '%b-%Y') AS DATE)), 0)) AS mob, count(*) AS n
  FROM {_LOANS} GROUP BY ALL),
r AS (
  SELECT v.cohort, v.mob, v.defaults_at_mob AS defaults, n.n,
         sum(n.n) OVER (PARTITION BY v.cohort ORDER BY v.mob DESC) AS at_risk
  FROM v JOIN n ON v.cohort = n.cohort AND v.mob = n.mob)
SELECT a.cohort, a.mob, a.at_risk, a.defaults, a.n - a.defaults AS exits,
       (SELECT product(1 - b.defaults / b.at_risk) FROM r b WHERE b.cohort = a.cohort AND b.mob <= a.mob) AS survival
FROM r a
"""

LOAN_STATUS_MIX_SQL = f"""
WITH c AS (SELECT CAST(year(CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE)) AS INTEGER) AS issue_year, loan_status,
                  count(*) AS loans
           FROM {_LOANS} GROUP BY ALL)
SELECT *, loans / sum(loans) OVER (PARTITION BY issue_year) AS share FROM c
"""

UNIFIED_APPLICATIONS_SQL = f"""
SELECT true AS approved, loan_amnt AS amount, CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE) AS app_date,
       (fico_range_low + fico_range_high) / 2 AS score, dti, trim(addr_state) AS state, substr(zip_code, 1, 3) AS zip3,
       CASE WHEN trim(emp_length) = '< 1 year' THEN 0
            ELSE TRY_CAST(nullif(regexp_extract(trim(emp_length), '^(\\d+)\\+? +years?$', 1), '') AS INTEGER) END AS emp_years
FROM {_LOANS}
UNION ALL
SELECT false, amount_requested, TRY_CAST(trim(application_date) AS DATE), risk_score,
       TRY_CAST(nullif(regexp_extract(trim(debt_to_income_ratio), '^([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)\\s*%?$', 1), '') AS DOUBLE),
       trim(state), substr(zip_code, 1, 3),
       CASE WHEN trim(employment_length) = '< 1 year' THEN 0
            ELSE TRY_CAST(nullif(regexp_extract(trim(employment_length), '^(\\d+)\\+? +years?$', 1), '') AS INTEGER) END
FROM rejected
"""

REJECTION_RATES_SQL = f"""
WITH a AS ({UNIFIED_APPLICATIONS_SQL}),
d AS (
  SELECT 'dti_band' AS dimension,
         CASE WHEN dti IS NULL THEN 'unknown' WHEN dti < 10 THEN '<10' WHEN dti < 20 THEN '10-20'
              WHEN dti < 30 THEN '20-30' WHEN dti < 40 THEN '30-40' ELSE '>=40' END AS band, approved FROM a
  UNION ALL SELECT 'emp_years', coalesce(CAST(emp_years AS VARCHAR), 'unknown'), approved FROM a
  UNION ALL SELECT 'state', coalesce(state, 'unknown'), approved FROM a)
SELECT dimension, band, count(*) AS applications, count(*) FILTER (WHERE NOT approved) AS rejected,
       count(*) FILTER (WHERE NOT approved) / count(*) AS rejection_rate
FROM d GROUP BY ALL
"""

SCORE_COMPARISON_SQL = f"""
WITH a AS ({UNIFIED_APPLICATIONS_SQL})
SELECT approved, count(*) AS applications, count(score) AS with_score, count(score) / count(*) AS coverage,
       min(score) AS min_score, quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS median,
       quantile_cont(score, 0.75) AS p75, max(score) AS max_score, avg(score) AS mean_score
FROM a GROUP BY approved
"""

APPLICATION_TREND_SQL = f"""
WITH a AS ({UNIFIED_APPLICATIONS_SQL}),
m AS (SELECT CAST(date_trunc('month', app_date) AS DATE) AS month, approved, count(*) AS applications,
             CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amount, avg(score) AS mean_score
      FROM a WHERE app_date IS NOT NULL GROUP BY ALL)
SELECT m.*, m.applications / p.applications - 1 AS yoy_change
FROM m LEFT JOIN m p ON p.approved = m.approved AND p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
"""

GEOGRAPHIC_PERFORMANCE_SQL = f"""
WITH acc AS (
  SELECT CASE GROUPING(addr_state, z) WHEN 0 THEN 'zip' WHEN 1 THEN 'state' ELSE 'all' END AS level,
         addr_state AS state, z AS zip3, count(*) AS records, CAST(sum(CAST(funded_amnt AS DECIMAL(38,6))) AS DOUBLE) AS total_amount, (CAST(sum(CAST(funded_amnt AS DECIMAL(38,6))) AS DOUBLE) / count(funded_amnt)) AS mean_amount,
         count(*) FILTER (WHERE loan_status IN {_BAD}) / nullif(count(*) FILTER (WHERE loan_status IN {_FINAL}), 0) AS default_rate
  FROM (SELECT *, substr(zip_code, 1, 3) AS z FROM {_LOANS}) GROUP BY ROLLUP (addr_state, z)),
rej AS (
  SELECT CASE GROUPING(state, z) WHEN 0 THEN 'zip' WHEN 1 THEN 'state' ELSE 'all' END AS level,
         state, z AS zip3, count(*) AS records, CAST(sum(CAST(amount_requested AS DECIMAL(38,6))) AS DOUBLE) AS total_amount, (CAST(sum(CAST(amount_requested AS DECIMAL(38,6))) AS DOUBLE) / count(amount_requested)) AS mean_amount,
         CAST(NULL AS DOUBLE) AS default_rate
  FROM (SELECT *, substr(zip_code, 1, 3) AS z FROM rejected) GROUP BY ROLLUP (state, z))
SELECT 'accepted' AS table_name, * FROM acc UNION ALL SELECT 'rejected', * FROM rej
"""

REJECTED_PROFILE_SQL = """
WITH r AS (
  SELECT amount_requested AS amount, risk_score AS score,
         CASE WHEN amount_requested IS NULL THEN 'unknown' WHEN amount_requested < 5000 THEN '<5000'
              WHEN amount_requested < 10000 THEN '5000-10000' WHEN amount_requested < 20000 THEN '10000-20000'
              WHEN amount_requested < 30000 THEN '20000-30000' ELSE '>=30000' END AS amount_band,
         TRY_CAST(nullif(regexp_extract(trim(debt_to_income_ratio), '^([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)\\s*%?$', 1), '') AS DOUBLE) AS dti,
         coalesce(trim(employment_length), 'unknown') AS employment
  FROM rejected),
top AS (
  SELECT amount, count(*) AS requests, avg(score) AS mean_score FROM r GROUP BY amount
  ORDER BY requests DESC, amount LIMIT 10)
SELECT 'top_amount' AS section,
       CASE WHEN amount = floor(amount) THEN CAST(CAST(amount AS BIGINT) AS VARCHAR)
            ELSE rtrim(rtrim(printf('%.6f', amount), '0'), '.') END AS band,
       CAST(row_number() OVER (ORDER BY requests DESC, amount) AS INTEGER) AS rank, requests, mean_score
FROM top
UNION ALL
SELECT 'amount_band', amount_band, NULL, count(*), avg(score) FROM r GROUP BY amount_band
UNION ALL
SELECT 'dti_band', CASE WHEN dti IS NULL THEN 'unknown' WHEN dti < 10 THEN '<10' WHEN dti < 20 THEN '10-20'
                        WHEN dti < 30 THEN '20-30' WHEN dti < 40 THEN '30-40' ELSE '>=40' END, NULL, count(*), avg(score)
FROM r GROUP BY 2
UNION ALL
SELECT 'employment', employment, NULL, count(*), avg(score) FROM r GROUP BY employment
"""

_FEATURE_PAIRS_SQL = """
SELECT '{0}' AS feature, count(*) FILTER (WHERE bad) AS bad_loans, count(*) FILTER (WHERE NOT bad) AS good_loans,
       avg({0}) FILTER (WHERE bad) AS mean_bad, avg({0}) FILTER (WHERE NOT bad) AS mean_good,
       (SELECT avg(CASE WHEN b.{0} > g.{0} THEN 1 WHEN b.{0} = g.{0} THEN 0.5 ELSE 0 END)
        FROM final b JOIN final g ON b.bad AND NOT g.bad
        WHERE b.{0} IS NOT NULL AND NOT isnan(b.{0}) AND g.{0} IS NOT NULL AND NOT isnan(g.{0})) AS auc
FROM final WHERE {0} IS NOT NULL AND NOT isnan({0})"""

DEFAULT_DRIVERS_SQL = """
WITH final AS (
  SELECT *, loan_status IN ('Charged Off', 'Default', 'Policy exception. Status:Charged Off') AS bad FROM accepted
  WHERE loan_amnt IS NOT NULL AND loan_status IN ('Charged Off', 'Default', 'Policy exception. Status:Charged Off',
                                                  'Fully Paid', 'Policy exception. Status:Fully Paid')),
f AS (""" + "\nUNION ALL".join(_FEATURE_PAIRS_SQL.format(f) for f in L.FUNDING_FEATURES) + """)
SELECT *, abs(2 * auc - 1) AS strength,
       CAST(row_number() OVER (ORDER BY round(abs(2 * auc - 1), 9) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM f
"""

COLLECTIONS_FACT_SQL = """
SELECT id, loan_status, CAST(try_strptime(trim(last_pymnt_d), '%b-%Y') AS DATE) AS last_payment_date,
       CASE WHEN isnan(funded_amnt) OR isnan(total_rec_prncp) THEN NULL ELSE funded_amnt - total_rec_prncp END AS unpaid_principal,
       recoveries, collection_recovery_fee,
       CASE WHEN isnan(recoveries) OR isnan(collection_recovery_fee) THEN NULL ELSE recoveries - collection_recovery_fee END AS net_recoveries,
       settlement_status, settlement_amount
FROM accepted
WHERE loan_status IN ('Charged Off', 'Default', 'Policy exception. Status:Charged Off') OR settlement_status IS NOT NULL
   OR (recoveries > 0 AND NOT isnan(recoveries)) OR (collection_recovery_fee > 0 AND NOT isnan(collection_recovery_fee))
"""

ORIGINATION_POLICY_SQL = f"""
WITH p AS (SELECT CAST(s AS INTEGER) AS min_score, CAST(d AS INTEGER) AS max_dti FROM range(600, 801, 20) a(s), range(10, 51, 10) b(d)),
f AS (SELECT (fico_range_low + fico_range_high) / 2 AS score, dti, loan_status, total_pymnt, funded_amnt,
             loan_status IN {_BAD} AS bad, loan_status IN {_BAD} OR loan_status IN ('Fully Paid', 'Policy exception. Status:Fully Paid') AS final
      FROM {_LOANS}),
k AS (SELECT min_score, max_dti, count(f.score) AS funded_loans, count(*) FILTER (WHERE final) AS final_loans, count(*) FILTER (WHERE bad) AS bad_loans,
             sum(total_pymnt) FILTER (WHERE final AND NOT isnan(total_pymnt) AND NOT isnan(funded_amnt))
             / nullif(sum(funded_amnt) FILTER (WHERE final AND NOT isnan(total_pymnt) AND NOT isnan(funded_amnt)), 0) AS return_ratio
      FROM p LEFT JOIN f ON f.score >= min_score AND NOT isnan(f.score) AND f.dti <= max_dti AND NOT isnan(f.dti) GROUP BY ALL),
r AS (SELECT min_score, max_dti, count(u.score) AS rejected_admitted
      FROM p LEFT JOIN (SELECT * FROM ({UNIFIED_APPLICATIONS_SQL}) WHERE NOT approved) u
        ON u.score >= min_score AND NOT isnan(u.score) AND u.dti <= max_dti GROUP BY ALL)
SELECT min_score, max_dti, funded_loans, final_loans, bad_loans, bad_loans / nullif(final_loans, 0) AS default_rate, return_ratio, rejected_admitted
FROM k JOIN r USING (min_score, max_dti)
"""
