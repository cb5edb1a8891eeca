"""Cleaning jobs: typed, deduplicated Silver tables and the single cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from riskforge.functions.codes import arrears_level, status_state
from riskforge.functions.missing import nan_to_null
from riskforge.functions import text as TX
from riskforge.functions.text import emp_years, month_year_date, snake_case, term_months, trim_text, zip3
from riskforge.operators import clean as C
from riskforge.operators.common import parameter_table, qcol
from riskforge.plans.profiling import null_counts_sql
from riskforge.session import run_dir
from riskforge.tables import LENDER_TABLES, read_table

# Declared types of the rejected requests.
REJECTED_SCHEMA = {
    "amount_requested": "double",
    "application_date": "date",
    "loan_title": "string",
    "risk_score": "double",
    "debt_to_income_ratio": "string",
    "zip_code": "string",
    "state": "string",
    "employment_length": "string",
    "policy_code": "bigint",
}

# Placeholder code for "unknown" in the lender's text columns.
PLACEHOLDER_TOKENS = ("XNA",)
PLACEHOLDER_COLUMNS = ("name_contract_type", "name_client_type", "name_portfolio", "name_payment_type", "code_reject_reason")

IMPUTE_STRATEGIES = {
    "ext_source_3": "mean",
    "amt_req_credit_bureau_year": "median",
    "occupation_type": "mode",
    "own_car_age": ("constant", 0.0),
}


def standardize_schema(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests with snake_case names, trimmed text and declared types.

    The per-column count of values that failed to cast is written beside the
    typed table, under ``failed_casts``.
    """
    typed, report = C.standardize_schema(read_table(spark, root, "rejected"), REJECTED_SCHEMA)
    base = run_dir(spark, "standardize_schema")
    report.write.mode("overwrite").parquet(f"{base}/failed_casts")
    return typed


def deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """One bureau month per (credit, month), the first by status."""
    return C.deduplicate(read_table(spark, root, "bureau_balance"), ["sk_id_bureau", "months_balance"], ["status"])


def distinct_requests(spark: SparkSession, root: str) -> DataFrame:
    """The rejected requests without exact repeats."""
    return C.deduplicate(read_table(spark, root, "rejected"))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Payment events with a repeatable row key that is unique across exact copies."""
    return C.surrogate_key(read_table(spark, root, "installments_payments"))


def parse_percent(spark: SparkSession, root: str) -> DataFrame:
    """Distinct debt-to-income texts of rejected requests with their numeric value."""
    counts = read_table(spark, root, "rejected").groupBy(F.col("debt_to_income_ratio").alias("dti_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("dti_text", TX.parse_percent(F.col("dti_text")).alias("dti"), "rows")


def type_loan_fields(spark: SparkSession, root: str) -> DataFrame:
    """Funded loans with term, employment length and month-year dates typed."""
    acc = read_table(spark, root, "accepted")
    return acc.select(
        "id",
        term_months(F.col("term")).alias("term_months"),
        emp_years(F.col("emp_length")).alias("emp_years"),
        month_year_date(F.col("issue_d")).alias("issue_date"),
        month_year_date(F.col("earliest_cr_line")).alias("earliest_cr_line_date"),
        month_year_date(F.col("last_pymnt_d")).alias("last_pymnt_date"),
    )


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """Bureau months with decoded status state and arrears level."""
    return C.normalize_status(read_table(spark, root, "bureau_balance"))


def null_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Earlier applications with the XNA placeholder nulled in the coded columns."""
    prev = read_table(spark, root, "previous_application").select("sk_id_prev", *PLACEHOLDER_COLUMNS)
    return C.null_placeholders(prev, PLACEHOLDER_TOKENS, PLACEHOLDER_COLUMNS)


def classify_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Not-applicable nulls against real gaps for fields that apply only to some rows."""
    rules = [
        ("bureau", "days_enddate_fact", F.col("credit_active") != "Active"),
        ("application_train", "own_car_age", F.col("flag_own_car") == "Y"),
        ("application_train", "days_employed", ~F.col("name_income_type").isin("Pensioner", "Unemployed")),
        ("previous_application", "amt_down_payment", F.col("name_contract_type") == "Consumer loans"),
    ]
    parts = [
        C.classify_nulls(read_table(spark, root, t), c, applies).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*")
        for t, c, applies in rules
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_sparse_columns(spark: SparkSession, root: str, max_pct: float = 90.0) -> DataFrame:
    """Funded loans without their nearly empty columns; the cleaned table is written."""
    cleaned, report = C.drop_sparse_columns(read_table(spark, root, "accepted"), max_pct)
    cleaned.write.mode("overwrite").parquet(f"{run_dir(spark, 'drop_sparse_columns')}/accepted")
    return report


def impute(spark: SparkSession, root: str) -> DataFrame:
    """Current applications with chosen columns filled and was-missing flags."""
    return C.impute(read_table(spark, root, "application_train"), IMPUTE_STRATEGIES, "sk_id_curr")


def group_rare_categories(spark: SparkSession, root: str, min_count: int = 50) -> DataFrame:
    """Normalised job titles of funded loans with rare titles folded into 'other'."""
    return C.group_rare_categories(read_table(spark, root, "accepted"), "emp_title", min_count, "id")


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Code table of every text column of the current applications; writes it and the encoded table."""
    app = read_table(spark, root, "application_train")
    cols = [f.name for f in app.schema.fields if isinstance(f.dataType, StringType)]
    base = run_dir(spark, "encode_categories")
    C.category_codes(app, cols).write.mode("overwrite").parquet(f"{base}/codes")
    codes = spark.read.parquet(f"{base}/codes")
    C.apply_codes(app, codes, cols).write.mode("overwrite").parquet(f"{base}/encoded")
    return codes


# --- Silver layer -------------------------------------------------------------


def _silver_column(name: str, dtype, table: str):
    """Silver expression for one Bronze column: trimmed text with XNA nulled, counts as bigint,
    money as decimal(18,3), NaN as null."""
    c = qcol(name)
    out = snake_case(name)
    if isinstance(dtype, StringType):
        t = trim_text(c)
        return F.when(~t.isin(*PLACEHOLDER_TOKENS) | t.isNull(), t).alias(out)
    if isinstance(dtype, (DoubleType, FloatType)):
        v = nan_to_null(c)
        # Inquiries are counts, whatever their name says.
        if out.startswith(("cnt_", "amt_req_")):
            return F.when(v == F.floor(v), v.cast("bigint")).alias(out)
        if out.startswith("amt_"):
            return v.cast("decimal(18,3)").alias(out)
        return v.alias(out)
    return c.alias(out)


def _silver_table(bronze: DataFrame, deduped: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(Silver frame, one-row counts of placeholders and NaN nulled) for one lender table.

    ``deduped`` is ``bronze`` without exact repeats; repeats are removed from
    the raw rows first, so rows that differ only by a placeholder are never
    merged.
    """
    text = [f.name for f in bronze.schema.fields if isinstance(f.dataType, StringType)]
    floats = [f.name for f in bronze.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    placeholders = sum((F.count_if(F.trim(qcol(c)).isin(*PLACEHOLDER_TOKENS)) for c in text), F.lit(0))
    nans = sum((F.count_if(F.isnan(qcol(c))) for c in floats), F.lit(0))
    counts = deduped.agg(
        F.count(F.lit(1)).alias("rows_out"),
        placeholders.cast("bigint").alias("placeholders_nulled"),
        nans.cast("bigint").alias("nan_nulled"),
    )
    silver = deduped.select(*[_silver_column(f.name, f.dataType, table) for f in bronze.schema.fields])
    if table == "bureau_balance":
        silver = silver.select("*", status_state(F.col("status")).alias("status_state"), arrears_level(F.col("status")).alias("arrears_level"))
    return silver, counts


def silver_lender_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the seven Silver lender tables and report rows in/out, duplicates, placeholders and NaN nulled.

    The deduplicated rows are stored before they are both counted and written,
    so the deduplicating shuffle runs once per table.
    """
    base, staging = out or run_dir(spark, "silver_lender_tables"), run_dir(spark, "distinct_rows")
    rows = []
    for t in LENDER_TABLES:
        bronze = read_table(spark, root, t)
        bronze.distinct().write.parquet(f"{staging}/{t}")
        deduped = spark.read.parquet(f"{staging}/{t}")
        silver, counts = _silver_table(bronze, deduped, t)
        silver.write.mode("overwrite").parquet(f"{base}/{t}")
        c = counts.first()
        rows_in = bronze.count()
        rows.append((t, rows_in, c["rows_out"], rows_in - c["rows_out"], c["placeholders_nulled"], c["nan_nulled"]))
    return parameter_table(
        spark,
        rows,
        "table_name string, rows_in bigint, rows_out bigint, duplicates_removed bigint, placeholders_nulled bigint, nan_nulled bigint",
    )


def silver_accepted_loans(spark: SparkSession, root: str, out: str | None = None, max_pct: float = 90.0) -> DataFrame:
    """Write Silver funded loans partitioned by issue year; non-loan rows go to quarantine."""
    base = out or run_dir(spark, "silver_accepted_loans")
    acc = read_table(spark, root, "accepted")
    is_loan = F.coalesce(F.trim(F.col("id")).rlike(r"^\d+$"), F.lit(False))
    acc.where(~is_loan).write.mode("overwrite").parquet(f"{base}/quarantine")
    loans = acc.where(is_loan)
    report = C.sparse_column_report(loans, max_pct)
    kept = [r["column_name"] for r in report.where("kept").collect()]
    typed = loans.select(
        F.trim(F.col("id")).cast("bigint").alias("loan_id"),
        *[qcol(c).alias(snake_case(c)) for c in loans.columns if c in kept and c != "id"],
        term_months(F.col("term")).alias("term_months"),
        emp_years(F.col("emp_length")).alias("emp_years"),
        month_year_date(F.col("issue_d")).alias("issue_date"),
    ).withColumn("issue_year", F.year("issue_date"))
    typed.write.mode("overwrite").partitionBy("issue_year").parquet(f"{base}/accepted")
    silver = spark.read.parquet(f"{base}/accepted")
    return silver.select(
        "loan_id", "loan_amnt", "funded_amnt", "term_months", "int_rate", "grade", "sub_grade",
        "emp_years", "issue_date", "loan_status", "purpose", "addr_state",
    )


def silver_rejected_loans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write Silver rejected requests (distinct rows, typed, keyed) partitioned by application year."""
    base = out or run_dir(spark, "silver_rejected_loans")
    rej = read_table(spark, root, "rejected")
    distinct = rej.distinct()
    typed = distinct.select(
        C.row_hash(rej.columns).alias("row_key"),
        nan_to_null(F.col("amount_requested")).alias("amount_requested"),
        F.try_to_date(F.trim(F.col("application_date")), "yyyy-MM-dd").alias("application_date"),
        nan_to_null(F.col("risk_score")).alias("risk_score"),
        TX.parse_percent(F.col("debt_to_income_ratio")).alias("dti"),
        F.when(F.col("zip_code").rlike(r"^\d{3}xx$"), zip3(F.col("zip_code"))).alias("zip3"),
        F.upper(trim_text(F.col("state"))).alias("state"),
        emp_years(F.col("employment_length")).alias("emp_years"),
        F.when(nan_to_null(F.col("policy_code")) == F.floor(F.col("policy_code")), F.col("policy_code").cast("bigint")).alias("policy_code"),
    ).withColumn("application_year", F.year("application_date"))
    typed.write.mode("overwrite").partitionBy("application_year").parquet(f"{base}/rejected")
    return spark.read.parquet(f"{base}/rejected").drop("application_year")


# Each job's result stated as a DuckDB statement over the raw tables (registered as views
# under their names); the tests compare the job with it.

PARSE_PERCENT_SQL = """
SELECT debt_to_income_ratio AS dti_text,
       TRY_CAST(nullif(regexp_extract(trim(debt_to_income_ratio), '^([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)\\s*%?$', 1), '') AS DOUBLE) AS dti,
       count(*) AS rows
FROM rejected GROUP BY debt_to_income_ratio
"""

TYPE_LOAN_FIELDS_SQL = """
SELECT id,
       TRY_CAST(nullif(regexp_extract(trim(term), '^(\\d+)( +months?)?$', 1), '') AS INTEGER) AS term_months,
       CASE WHEN trim(emp_length) = '< 1 year' THEN 0
            ELSE TRY_CAST(nullif(regexp_extract(trim(emp_length), '^(\\d+)\\+? +years?$', 1), '') AS INTEGER) END AS emp_years,
       CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE) AS issue_date,
       CAST(try_strptime(trim(earliest_cr_line), '%b-%Y') AS DATE) AS earliest_cr_line_date,
       CAST(try_strptime(trim(last_pymnt_d), '%b-%Y') AS DATE) AS last_pymnt_date
FROM accepted
"""

NULL_PLACEHOLDERS_SQL = """
SELECT sk_id_prev,
       CASE WHEN name_contract_type = 'XNA' THEN NULL ELSE name_contract_type END AS name_contract_type,
       CASE WHEN name_client_type = 'XNA' THEN NULL ELSE name_client_type END AS name_client_type,
       CASE WHEN name_portfolio = 'XNA' THEN NULL ELSE name_portfolio END AS name_portfolio,
       CASE WHEN name_payment_type = 'XNA' THEN NULL ELSE name_payment_type END AS name_payment_type,
       CASE WHEN code_reject_reason = 'XNA' THEN NULL ELSE code_reject_reason END AS code_reject_reason
FROM previous_application
"""

DEDUPLICATE_SQL = """
SELECT sk_id_bureau, months_balance, min(status) AS status FROM bureau_balance GROUP BY sk_id_bureau, months_balance
"""

DISTINCT_REQUESTS_SQL = """
SELECT DISTINCT * FROM rejected
"""

CLASSIFY_NULLS_SQL = """
SELECT 'bureau' AS table_name, 'days_enddate_fact' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE days_enddate_fact IS NULL OR isnan(days_enddate_fact)) AS null_total,
       count(*) FILTER (WHERE (days_enddate_fact IS NULL OR isnan(days_enddate_fact)) AND NOT coalesce(credit_active <> 'Active', false)) AS not_applicable,
       count(*) FILTER (WHERE (days_enddate_fact IS NULL OR isnan(days_enddate_fact)) AND coalesce(credit_active <> 'Active', false)) AS real_gaps,
       count(*) FILTER (WHERE NOT (days_enddate_fact IS NULL OR isnan(days_enddate_fact)) AND NOT coalesce(credit_active <> 'Active', false)) AS filled_not_applicable
FROM bureau
UNION ALL
SELECT 'application_train', 'own_car_age', count(*),
       count(*) FILTER (WHERE own_car_age IS NULL OR isnan(own_car_age)),
       count(*) FILTER (WHERE (own_car_age IS NULL OR isnan(own_car_age)) AND NOT coalesce(flag_own_car = 'Y', false)),
       count(*) FILTER (WHERE (own_car_age IS NULL OR isnan(own_car_age)) AND coalesce(flag_own_car = 'Y', false)),
       count(*) FILTER (WHERE NOT (own_car_age IS NULL OR isnan(own_car_age)) AND NOT coalesce(flag_own_car = 'Y', false))
FROM application_train
UNION ALL
SELECT 'application_train', 'days_employed', count(*),
       count(*) FILTER (WHERE days_employed IS NULL OR isnan(days_employed)),
       count(*) FILTER (WHERE (days_employed IS NULL OR isnan(days_employed)) AND NOT coalesce(name_income_type NOT IN ('Pensioner', 'Unemployed'), false)),
       count(*) FILTER (WHERE (days_employed IS NULL OR isnan(days_employed)) AND coalesce(name_income_type NOT IN ('Pensioner', 'Unemployed'), false)),
       count(*) FILTER (WHERE NOT (days_employed IS NULL OR isnan(days_employed)) AND NOT coalesce(name_income_type NOT IN ('Pensioner', 'Unemployed'), false))
FROM application_train
UNION ALL
SELECT 'previous_application', 'amt_down_payment', count(*),
       count(*) FILTER (WHERE amt_down_payment IS NULL OR isnan(amt_down_payment)),
       count(*) FILTER (WHERE (amt_down_payment IS NULL OR isnan(amt_down_payment)) AND NOT coalesce(name_contract_type = 'Consumer loans', false)),
       count(*) FILTER (WHERE (amt_down_payment IS NULL OR isnan(amt_down_payment)) AND coalesce(name_contract_type = 'Consumer loans', false)),
       count(*) FILTER (WHERE NOT (amt_down_payment IS NULL OR isnan(amt_down_payment)) AND NOT coalesce(name_contract_type = 'Consumer loans', false))
FROM previous_application
"""

NORMALIZE_STATUS_SQL = """
SELECT sk_id_bureau, months_balance, status,
       CASE WHEN status IS NULL THEN NULL WHEN trim(status) = 'C' THEN 'closed' WHEN trim(status) = 'X' THEN 'unknown'
            WHEN trim(status) = '0' THEN 'current' WHEN trim(status) IN ('1','2','3','4','5') THEN 'arrears' ELSE 'invalid' END AS status_state,
       CASE WHEN trim(status) IN ('0','1','2','3','4','5') THEN CAST(trim(status) AS INTEGER) END AS arrears_level
FROM bureau_balance
"""

# The text columns of the current applications, coded by encode_categories.
APPLICATION_TEXT_COLUMNS = (
    "name_contract_type, code_gender, flag_own_car, flag_own_realty, name_income_type, "
    "name_education_type, name_family_status, occupation_type, organization_type"
)

ENCODE_CATEGORIES_SQL = f"""
WITH v AS (UNPIVOT (SELECT {APPLICATION_TEXT_COLUMNS} FROM application_train)
           ON COLUMNS(*) INTO NAME column_name VALUE value),
f AS (SELECT column_name, value, count(*) AS frequency FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) AS INTEGER) AS code,
       frequency, frequency / sum(frequency) OVER (PARTITION BY column_name) AS share
FROM f
"""

IMPUTE_SQL = """
WITH a AS (SELECT *, CASE WHEN isnan(ext_source_3) THEN NULL ELSE ext_source_3 END AS e3,
                     CASE WHEN isnan(amt_req_credit_bureau_year) THEN NULL ELSE amt_req_credit_bureau_year END AS rq,
                     CASE WHEN isnan(own_car_age) THEN NULL ELSE own_car_age END AS car
           FROM application_train),
s AS (SELECT avg(e3) AS mean_e3, quantile_disc(rq, 0.5) AS median_rq FROM a),
m AS (SELECT occupation_type AS mode_occ FROM a WHERE occupation_type IS NOT NULL
      GROUP BY occupation_type ORDER BY count(*) DESC, occupation_type LIMIT 1)
SELECT sk_id_curr,
       coalesce(e3, s.mean_e3) AS ext_source_3, e3 IS NULL AS ext_source_3_was_missing,
       coalesce(rq, s.median_rq) AS amt_req_credit_bureau_year, rq IS NULL AS amt_req_credit_bureau_year_was_missing,
       coalesce(occupation_type, (SELECT mode_occ FROM m)) AS occupation_type, occupation_type IS NULL AS occupation_type_was_missing,
       coalesce(car, 0.0) AS own_car_age, car IS NULL AS own_car_age_was_missing
FROM a, s
"""

DROP_SPARSE_COLUMNS_SQL = f"""
SELECT column_name, 100.0 * null_count / nullif(table_rows, 0) AS null_pct,
       coalesce(100.0 * null_count / nullif(table_rows, 0) <= 90 AND null_count < table_rows, false) AS kept
FROM ({null_counts_sql("accepted")})
"""

SILVER_ACCEPTED_LOANS_SQL = """
SELECT CAST(trim(id) AS BIGINT) AS loan_id, loan_amnt, funded_amnt,
       TRY_CAST(nullif(regexp_extract(trim(term), '^(\\d+)( +months?)?$', 1), '') AS INTEGER) AS term_months,
       int_rate, grade, sub_grade,
       CASE WHEN trim(emp_length) = '< 1 year' THEN 0
            ELSE TRY_CAST(nullif(regexp_extract(trim(emp_length), '^(\\d+)\\+? +years?$', 1), '') AS INTEGER) END AS emp_years,
       CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE) AS issue_date, loan_status, purpose, addr_state
FROM accepted WHERE regexp_matches(trim(id), '^[0-9]+$')
"""


def _silver_report_sql(table: str) -> str:
    def per_column_total(expr: str) -> str:
        return f"""(SELECT CAST(coalesce(sum(v), 0) AS BIGINT) FROM (UNPIVOT (SELECT sum(CASE WHEN {expr} THEN 1 ELSE 0 END)
                   FROM (SELECT DISTINCT * FROM {table})) ON COLUMNS(*) INTO NAME c VALUE v))"""

    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_out,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicates_removed,
       {per_column_total("trim(CAST(COLUMNS(*) AS VARCHAR)) = 'XNA'")} AS placeholders_nulled,
       {per_column_total("coalesce(isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)), false) AND typeof(COLUMNS(*)) = 'DOUBLE'")} AS nan_nulled"""


SILVER_LENDER_TABLES_SQL = "\nUNION ALL".join(_silver_report_sql(t) for t in LENDER_TABLES)


def _trimmed_sql(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', '', 'g'), '')"


STANDARDIZE_SCHEMA_SQL = f"""
SELECT CASE WHEN isnan(amount_requested) THEN NULL ELSE amount_requested END AS amount_requested,
       TRY_CAST({_trimmed_sql("application_date")} AS DATE) AS application_date,
       {_trimmed_sql("loan_title")} AS loan_title,
       CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS risk_score,
       {_trimmed_sql("debt_to_income_ratio")} AS debt_to_income_ratio,
       {_trimmed_sql("zip_code")} AS zip_code,
       {_trimmed_sql("state")} AS state,
       {_trimmed_sql("employment_length")} AS employment_length,
       CASE WHEN policy_code = floor(policy_code) THEN CAST(policy_code AS BIGINT) END AS policy_code
FROM rejected
"""
