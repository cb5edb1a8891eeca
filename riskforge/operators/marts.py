"""Dimensional marts: dimensions and facts at source grain.

Dimension keys are hashes of the dimension's attribute values, so a fact
computes its keys in place with the same expression: no join of the large
fact rows to the dimensions is needed, and a fact keeps exactly its source
rows.  Only the customer dimension uses the natural key ``sk_id_curr``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.codes import arrears_level, status_state
from riskforge.functions.missing import nan_to_null
from riskforge.functions.text import emp_years, month_year_date, zip3


def dim_key(*cols: Column) -> Column:
    """Repeatable bigint key of attribute values (nulls kept in place)."""
    return F.xxhash64(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))


def date_key(d: Column) -> Column:
    """yyyymmdd as an int, null for a null date."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def _geo(state: Column, zip_code: Column) -> tuple[Column, Column]:
    return F.upper(F.trim(state)).alias("state"), zip3(zip_code).alias("zip3")


def _credit_attrs(prefix: str, kind: Column, state: Column, currency: Column) -> list[Column]:
    return [F.lit(prefix).alias("source"), kind.alias("credit_kind"), state.alias("credit_state"), currency.alias("currency")]


def credit_key(prefix: str, kind: Column, state: Column, currency: Column) -> Column:
    return dim_key(*_credit_attrs(prefix, kind, state, currency))


def build_dimensions(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Customer, time, credit, geography, risk and employment dimensions."""
    app, bureau, prev, acc, rej = (t[n] for n in ("application_train", "bureau", "previous_application", "accepted", "rejected"))
    customer = app.select(
        F.col("sk_id_curr").alias("customer_key"),
        "code_gender",
        "name_income_type",
        "name_education_type",
        "name_family_status",
        "occupation_type",
        "organization_type",
        "region_rating_client",
        F.floor(-F.col("days_birth") / 365.25).cast("int").alias("age_years"),
    )
    dates = acc.select(month_year_date(F.col("issue_d")).alias("d")).unionByName(
        rej.select(F.try_to_date(F.trim(F.col("application_date")), "yyyy-MM-dd").alias("d"))
    )
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where("lo is not null")
    day = F.col("date")
    time = span.select(F.explode(F.sequence("lo", "hi")).alias("date")).select(
        date_key(day).alias("date_key"),
        "date",
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.trunc(day, "month").alias("month_start"),
    )
    bureau_credit = bureau.select(*_credit_attrs("bureau", F.col("credit_type"), F.col("credit_active"), F.col("credit_currency"))).distinct()
    prev_credit = prev.select(
        *_credit_attrs("previous_application", F.col("name_contract_type"), F.col("name_contract_status"), F.lit(None).cast("string"))
    ).distinct()
    credit = bureau_credit.unionByName(prev_credit).select(
        dim_key(F.col("source"), F.col("credit_kind"), F.col("credit_state"), F.col("currency")).alias("credit_key"), "*"
    )
    geo = acc.select(*_geo(F.col("addr_state"), F.col("zip_code"))).unionByName(
        rej.select(*_geo(F.col("state"), F.col("zip_code")))
    ).distinct()
    geography = geo.select(dim_key(F.col("state"), F.col("zip3")).alias("geography_key"), "state", "zip3")
    risk = acc.where(F.col("loan_amnt").isNotNull()).select("grade", "sub_grade").distinct().select(
        dim_key(F.col("grade"), F.col("sub_grade")).alias("risk_key"), "grade", "sub_grade"
    )
    emp = acc.select(F.trim(F.col("emp_length")).alias("employment_length")).unionByName(
        rej.select(F.trim(F.col("employment_length")).alias("employment_length"))
    ).distinct()
    employment = emp.select(
        dim_key(F.col("employment_length")).alias("employment_key"),
        "employment_length",
        emp_years(F.col("employment_length")).alias("emp_years"),
    )
    return {
        "dim_customer": customer,
        "dim_time": time,
        "dim_credit": credit,
        "dim_geography": geography,
        "dim_risk": risk,
        "dim_employment": employment,
    }


def money(c: str) -> Column:
    """A money column as decimal(18,3), NaN as null."""
    return nan_to_null(F.col(c)).cast("decimal(18,3)").alias(c)


def build_facts(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Facts at source grain with dimension keys computed in place."""
    app, bureau, bal, prev, pay, cards, pos, acc, rej = (
        t[n]
        for n in (
            "application_train",
            "bureau",
            "bureau_balance",
            "previous_application",
            "installments_payments",
            "credit_card_balance",
            "pos_cash_balance",
            "accepted",
            "rejected",
        )
    )
    facts = {
        "fact_application": app.select(
            F.col("sk_id_curr").alias("customer_key"), "target",
            *[money(c) for c in ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")],
        ),
        "fact_bureau_credit": bureau.select(
            "sk_id_bureau", F.col("sk_id_curr").alias("customer_key"),
            credit_key("bureau", F.col("credit_type"), F.col("credit_active"), F.col("credit_currency")).alias("credit_key"),
            "days_credit", "credit_day_overdue",
            *[money(c) for c in ("amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_limit", "amt_credit_sum_overdue")],
        ),
        "fact_bureau_month": bal.select(
            "sk_id_bureau", "months_balance", "status",
            status_state(F.col("status")).alias("status_state"), arrears_level(F.col("status")).alias("arrears_level"),
        ),
        "fact_previous_application": prev.select(
            "sk_id_prev", F.col("sk_id_curr").alias("customer_key"),
            credit_key("previous_application", F.col("name_contract_type"), F.col("name_contract_status"), F.lit(None).cast("string")).alias("credit_key"),
            "days_decision", *[money(c) for c in ("amt_application", "amt_credit", "amt_annuity", "amt_down_payment")],
        ),
        "fact_instalment": pay.select(
            "sk_id_prev", F.col("sk_id_curr").alias("customer_key"), "num_instalment_version", "num_instalment_number",
            "days_instalment", "days_entry_payment", money("amt_instalment"), money("amt_payment"),
        ),
        "fact_card": cards.select(
            "sk_id_prev", F.col("sk_id_curr").alias("customer_key"), "months_balance", "name_contract_status", "sk_dpd", "sk_dpd_def",
            F.col("amt_credit_limit_actual").cast("decimal(18,3)").alias("amt_credit_limit_actual"),
            *[money(c) for c in ("amt_balance", "amt_drawings_current", "amt_payment_total_current", "amt_total_receivable")],
        ),
        "fact_pos": pos.select(
            "sk_id_prev", F.col("sk_id_curr").alias("customer_key"), "months_balance", "name_contract_status",
            "cnt_instalment", "cnt_instalment_future", "sk_dpd", "sk_dpd_def",
        ),
        "fact_loan_performance": acc.where(F.col("loan_amnt").isNotNull()).select(
            "id",
            date_key(month_year_date(F.col("issue_d"))).alias("issue_date_key"),
            dim_key(*_geo(F.col("addr_state"), F.col("zip_code"))).alias("geography_key"),
            dim_key(F.col("grade"), F.col("sub_grade")).alias("risk_key"),
            dim_key(F.trim(F.col("emp_length")).alias("employment_length")).alias("employment_key"),
            "loan_status", "int_rate",
            *[money(c) for c in ("loan_amnt", "funded_amnt", "total_pymnt", "total_rec_prncp", "total_rec_int", "recoveries", "collection_recovery_fee")],
        ),
        "fact_rejection": rej.select(
            date_key(F.try_to_date(F.trim(F.col("application_date")), "yyyy-MM-dd")).alias("application_date_key"),
            dim_key(*_geo(F.col("state"), F.col("zip_code"))).alias("geography_key"),
            dim_key(F.trim(F.col("employment_length")).alias("employment_length")).alias("employment_key"),
            money("amount_requested"), "risk_score", "debt_to_income_ratio", "policy_code",
        ),
    }
    return facts


# Source table of each fact, for the grain check.
FACT_SOURCES = {
    "fact_application": "application_train",
    "fact_bureau_credit": "bureau",
    "fact_bureau_month": "bureau_balance",
    "fact_previous_application": "previous_application",
    "fact_instalment": "installments_payments",
    "fact_card": "credit_card_balance",
    "fact_pos": "pos_cash_balance",
    "fact_loan_performance": "accepted",
    "fact_rejection": "rejected",
}
