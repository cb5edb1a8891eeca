"""Portfolio and origination analysis of the loan marketplace tables.

Subtotals use grouping sets, rollups and cubes, so each report is one
aggregation over the loans with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.missing import nan_to_null
from riskforge.functions.ratios import MONEY_DECIMAL, band, edge_labels, exact_avg, exact_sum, guarded_corr, safe_ratio
from riskforge.functions.text import emp_years, month_year_date, parse_percent, term_months, zip3
from riskforge.operators.common import parameter_table, unpivot
from riskforge.operators.order_stats import totals_before

# Loan statuses counted as bad, and the statuses that are final outcomes.
BAD_STATUSES = ("Charged Off", "Default", "Policy exception. Status:Charged Off")
FINAL_STATUSES = BAD_STATUSES + ("Fully Paid", "Policy exception. Status:Fully Paid")
# Statuses of charged-off loans, whose recoveries are measured.
CHARGED_OFF_STATUSES = ("Charged Off", "Policy exception. Status:Charged Off")

RATE_EDGES = (10, 15, 20, 25)
DTI_EDGES = (10, 20, 30, 40)
AMOUNT_EDGES = (5000, 10000, 20000, 30000)
UNKNOWN = "unknown"


def funded_loans(accepted: DataFrame) -> DataFrame:
    """Loans proper: rows with a loan amount (the trailing summary lines have none)."""
    return accepted.where(F.col("loan_amnt").isNotNull())


def _outcome_aggs(bad: Sequence[str], final: Sequence[str]) -> list[Column]:
    status = F.col("loan_status")
    return [
        F.count_if(status.isin(*final)).alias("final_loans"),
        F.count_if(status.isin(*bad)).alias("bad_loans"),
    ]


def _default_rate() -> Column:
    return safe_ratio(F.col("bad_loans"), F.col("final_loans")).alias("default_rate")


def _level(gid: Column, names: dict[int, str]) -> Column:
    expr = None
    for g, name in names.items():
        expr = F.when(gid == g, name) if expr is None else expr.when(gid == g, name)
    return expr


def default_rate_by_segment(
    accepted: DataFrame, bad: Sequence[str] = BAD_STATUSES, final: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """Volume, mean funded amount and default rate by grade, by purpose and overall."""
    loans = funded_loans(accepted)
    g, p = F.col("grade"), F.col("purpose")
    agg = loans.groupingSets([[g], [p], []], g, p).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("loans"),
        exact_avg(F.col("funded_amnt")).alias("mean_funded"),
        *_outcome_aggs(bad, final),
    )
    level = _level(F.col("gid"), {1: "grade", 2: "purpose", 3: "all"})
    return agg.select(level.alias("level"), "grade", "purpose", "loans", "mean_funded", "final_loans", "bad_loans", _default_rate())


def funding_gap(accepted: DataFrame) -> DataFrame:
    """Funded against requested amounts, per grade and overall."""
    loans = funded_loans(accepted)
    g = F.col("grade")
    req, fund, inv = (nan_to_null(F.col(c)) for c in ("loan_amnt", "funded_amnt", "funded_amnt_inv"))
    agg = loans.groupingSets([[g], []], g).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("loans"),
        exact_sum(req).alias("requested"),
        exact_sum(fund).alias("funded"),
        exact_sum(inv).alias("funded_by_investors"),
        F.count_if(fund < req).alias("underfunded_loans"),
    )
    return agg.select(
        _level(F.col("gid"), {0: "grade", 1: "all"}).alias("level"),
        "grade",
        "loans",
        "requested",
        "funded",
        "funded_by_investors",
        safe_ratio(F.col("funded"), F.col("requested")).alias("funding_ratio"),
        safe_ratio(F.col("funded_by_investors"), F.col("funded")).alias("investor_ratio"),
        "underfunded_loans",
    )


def pricing_by_grade(accepted: DataFrame) -> DataFrame:
    """Plain and funded-amount-weighted interest rate by grade and sub-grade, with subtotals."""
    loans = funded_loans(accepted)
    rate, fund = nan_to_null(F.col("int_rate")), nan_to_null(F.col("funded_amnt"))
    agg = loans.rollup("grade", "sub_grade").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("loans"),
        exact_avg(rate).alias("mean_rate"),
        exact_sum(rate * fund).alias("_rate_amount"),
        exact_sum(fund).alias("_amount"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    )
    return agg.select(
        _level(F.col("gid"), {0: "sub_grade", 1: "grade", 3: "all"}).alias("level"),
        "grade",
        "sub_grade",
        "loans",
        "mean_rate",
        safe_ratio(F.col("_rate_amount"), F.col("_amount")).alias("weighted_rate"),
        "min_rate",
        "max_rate",
    )


def affordability(accepted: DataFrame) -> DataFrame:
    """Instalment over monthly income and guarded income/DTI/amount correlations, per grade and overall."""
    loans = funded_loans(accepted)
    inc, dti, amt = (nan_to_null(F.col(c)) for c in ("annual_inc", "dti", "loan_amnt"))
    inst = nan_to_null(F.col("installment"))
    g = F.col("grade")
    agg = loans.groupingSets([[g], []], g).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("loans"),
        F.avg(F.when(inc > 0, inst / (inc / 12))).alias("payment_to_income"),
        F.count_if(inc.isNull() | (inc == 0)).alias("zero_income_loans"),
        guarded_corr(inc, dti).alias("corr_income_dti"),
        guarded_corr(inc, amt).alias("corr_income_amount"),
        guarded_corr(dti, amt).alias("corr_dti_amount"),
    )
    return agg.select(
        _level(F.col("gid"), {0: "grade", 1: "all"}).alias("level"),
        "grade",
        "loans",
        "payment_to_income",
        "zero_income_loans",
        "corr_income_dti",
        "corr_income_amount",
        "corr_dti_amount",
    )


def history_by_grade(accepted: DataFrame) -> DataFrame:
    """Borrower credit history per grade: FICO midpoint, delinquencies, records, inquiries."""
    loans = funded_loans(accepted)
    delinq = nan_to_null(F.col("delinq_2yrs"))
    fico = (nan_to_null(F.col("fico_range_low")) + nan_to_null(F.col("fico_range_high"))) / 2
    agg = loans.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(fico).alias("mean_fico"),
        F.avg(delinq).alias("mean_delinq_2yrs"),
        F.avg(nan_to_null(F.col("pub_rec"))).alias("mean_pub_rec"),
        F.avg(nan_to_null(F.col("inq_last_6mths"))).alias("mean_inq_last_6mths"),
        F.count_if(delinq > 0).alias("_with"),
        F.count(delinq).alias("_known"),
    )
    return agg.select(
        "grade",
        "loans",
        "mean_fico",
        "mean_delinq_2yrs",
        "mean_pub_rec",
        "mean_inq_last_6mths",
        safe_ratio(F.col("_with"), F.col("_known")).alias("share_with_delinq"),
    )


def term_rate_risk(
    accepted: DataFrame,
    edges: Sequence[float] = RATE_EDGES,
    bad: Sequence[str] = BAD_STATUSES,
    final: Sequence[str] = FINAL_STATUSES,
) -> DataFrame:
    """Default rate by term and interest-rate band, with every subtotal (a cube)."""
    loans = funded_loans(accepted).select(
        term_months(F.col("term")).alias("term_months"),
        band(nan_to_null(F.col("int_rate")), edges, edge_labels(edges)).alias("rate_band"),
        "loan_status",
    )
    agg = loans.cube("term_months", "rate_band").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("loans"), *_outcome_aggs(bad, final)
    )
    return agg.select(
        _level(F.col("gid"), {0: "term_band", 1: "term", 2: "band", 3: "all"}).alias("level"),
        "term_months",
        "rate_band",
        "loans",
        "final_loans",
        "bad_loans",
        _default_rate(),
    )


def recovery_effectiveness(accepted: DataFrame, charged_off: Sequence[str] = CHARGED_OFF_STATUSES) -> DataFrame:
    """Net recoveries against unpaid principal of charged-off loans, by settlement state and overall."""
    loans = funded_loans(accepted).where(F.col("loan_status").isin(*charged_off))
    settle = F.coalesce(F.col("settlement_status"), F.lit("none")).alias("settlement")
    rec, fee = nan_to_null(F.col("recoveries")), nan_to_null(F.col("collection_recovery_fee"))
    unpaid = nan_to_null(F.col("funded_amnt")) - nan_to_null(F.col("total_rec_prncp"))
    agg = loans.select(settle, rec.alias("rec"), fee.alias("fee"), unpaid.alias("unpaid")).groupingSets(
        [["settlement"], []], "settlement"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("loans"),
        exact_sum(F.col("unpaid")).alias("unpaid_principal"),
        exact_sum(F.col("rec")).alias("recoveries"),
        exact_sum(F.col("fee")).alias("fees"),
        F.count_if(F.col("rec") > 0).alias("loans_with_recovery"),
    )
    net = F.col("recoveries") - F.col("fees")
    return agg.select(
        F.when(F.col("gid") == 1, "all").otherwise(F.col("settlement")).alias("settlement_status"),
        "loans",
        "unpaid_principal",
        "recoveries",
        "fees",
        net.alias("net_recoveries"),
        safe_ratio(net, F.col("unpaid_principal")).alias("recovery_rate"),
        "loans_with_recovery",
    )


def _loans_by_age(accepted: DataFrame, bad: Sequence[str]) -> DataFrame:
    """Loans and defaults per issue month and months from issue to last payment."""
    cohort = month_year_date(F.col("issue_d"))
    last = month_year_date(F.col("last_pymnt_d"))
    loans = funded_loans(accepted).select(cohort.alias("cohort"), last.alias("last"), "loan_status").where("cohort is not null")
    months = F.months_between(F.col("last"), F.col("cohort")).cast("int")
    mob = F.when(F.col("last").isNull() | (months < 0), F.lit(0)).otherwise(months)
    return loans.groupBy("cohort", mob.cast("int").alias("mob")).agg(
        F.count(F.lit(1)).alias("_loans"), F.count_if(F.col("loan_status").isin(*bad)).alias("defaults_at_mob")
    )


def vintage_performance(accepted: DataFrame, bad: Sequence[str] = BAD_STATUSES) -> DataFrame:
    """Per issue-month cohort: cumulative default rate by months from issue to last payment."""
    per_mob = _loans_by_age(accepted, bad)
    # At most one row per month on book of each cohort: a small window.
    by_cohort = Window.partitionBy("cohort")
    running = by_cohort.orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    out = per_mob.select(
        "cohort",
        F.col("mob").cast("int").alias("mob"),
        F.sum("_loans").over(by_cohort).alias("cohort_loans"),
        "defaults_at_mob",
        F.sum("defaults_at_mob").over(running).alias("cumulative_defaults"),
    )
    return out.select(
        "cohort",
        "mob",
        F.col("cohort_loans").cast("bigint"),
        F.col("defaults_at_mob").cast("bigint"),
        F.col("cumulative_defaults").cast("bigint"),
        (F.col("cumulative_defaults") / F.col("cohort_loans")).alias("cumulative_default_rate"),
    )


def loan_survival(accepted: DataFrame, bad: Sequence[str] = BAD_STATUSES) -> DataFrame:
    """Per issue-month cohort and months on book, the share of loans still free of default.

    The product-limit estimate: a loan that was repaid or still runs is at risk as
    long as it was seen and then leaves, so young cohorts don't look safer than
    they are.
    """
    # At most one row per month on book of each cohort: a small window.
    months = Window.partitionBy("cohort").orderBy("mob")
    known = _loans_by_age(accepted, bad).withColumn("at_risk", F.sum("_loans").over(months.rowsBetween(0, Window.unboundedFollowing)))
    kept = 1 - F.col("defaults_at_mob") / F.col("at_risk")
    return known.select(
        "cohort",
        "mob",
        "at_risk",
        F.col("defaults_at_mob").alias("defaults"),
        (F.col("_loans") - F.col("defaults_at_mob")).alias("exits"),
        F.product(kept).over(months.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"),
    )


def _geo_rollup(rows: DataFrame, table: str, with_rate: bool) -> DataFrame:
    agg = rows.rollup("state", "zip3").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("records"),
        exact_sum(F.col("amount")).alias("total_amount"),
        exact_avg(F.col("amount")).alias("mean_amount"),
        *(_outcome_aggs(BAD_STATUSES, FINAL_STATUSES) if with_rate else []),
    )
    rate = _default_rate() if with_rate else F.lit(None).cast("double").alias("default_rate")
    return agg.select(
        F.lit(table).alias("table_name"),
        _level(F.col("gid"), {0: "zip", 1: "state", 3: "all"}).alias("level"),
        "state",
        "zip3",
        "records",
        "total_amount",
        "mean_amount",
        rate,
    )


def geographic_performance(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Volume, amounts and risk by state and ZIP prefix, with state subtotals, for both tables."""
    loans = funded_loans(accepted).select(
        F.col("addr_state").alias("state"),
        zip3(F.col("zip_code")).alias("zip3"),
        nan_to_null(F.col("funded_amnt")).alias("amount"),
        "loan_status",
    )
    requests = rejected.select(
        "state", zip3(F.col("zip_code")).alias("zip3"), nan_to_null(F.col("amount_requested")).alias("amount")
    )
    return _geo_rollup(loans, "accepted", True).unionByName(_geo_rollup(requests, "rejected", False))


def portfolio_return(accepted: DataFrame) -> DataFrame:
    """Interest, principal and total received relative to the amount funded, per grade and overall."""
    loans = funded_loans(accepted)
    g = F.col("grade")
    sums = {
        "funded": "funded_amnt",
        "received": "total_pymnt",
        "interest": "total_rec_int",
        "principal": "total_rec_prncp",
        "recoveries": "recoveries",
    }
    agg = loans.groupingSets([[g], []], g).agg(
        F.grouping_id().alias("gid"), *[exact_sum(F.col(c)).alias(a) for a, c in sums.items()]
    )
    f = F.col("funded")
    return agg.select(
        _level(F.col("gid"), {0: "grade", 1: "all"}).alias("level"),
        "grade",
        *sums.keys(),
        safe_ratio(F.col("received"), f).alias("return_ratio"),
        safe_ratio(F.col("interest"), f).alias("interest_ratio"),
        safe_ratio(F.col("principal"), f).alias("principal_ratio"),
    )


def loan_status_mix(accepted: DataFrame) -> DataFrame:
    """Count and share of every loan status within each issue year (how the book matures).

    Shares are taken over the year's loans; a loan with an unparsable issue
    month falls in year null.
    """
    loans = funded_loans(accepted).select(F.year(month_year_date(F.col("issue_d"))).alias("issue_year"), "loan_status")
    counts = loans.groupBy("issue_year", "loan_status").agg(F.count(F.lit(1)).alias("loans"))
    # One row per (year, status): a small window per year.
    per_year = Window.partitionBy("issue_year")
    return counts.select(
        F.col("issue_year").cast("int"),
        "loan_status",
        "loans",
        (F.col("loans") / F.sum("loans").over(per_year)).alias("share"),
    )


# --- funded and rejected applications together ------------------------------


def fico_midpoint() -> Column:
    return (nan_to_null(F.col("fico_range_low")) + nan_to_null(F.col("fico_range_high"))) / 2


def unify_applications(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Funded loans and rejected requests on their shared columns, with an approved flag.

    The issue month stands in for the application date and the FICO midpoint
    for the risk score; both are approximations.
    """
    acc = funded_loans(accepted).select(
        F.lit(True).alias("approved"),
        nan_to_null(F.col("loan_amnt")).alias("amount"),
        month_year_date(F.col("issue_d")).alias("app_date"),
        fico_midpoint().alias("score"),
        nan_to_null(F.col("dti")).alias("dti"),
        F.trim(F.col("addr_state")).alias("state"),
        zip3(F.col("zip_code")).alias("zip3"),
        emp_years(F.col("emp_length")).alias("emp_years"),
    )
    rej = rejected.select(
        F.lit(False).alias("approved"),
        nan_to_null(F.col("amount_requested")).alias("amount"),
        F.try_to_date(F.trim(F.col("application_date")), "yyyy-MM-dd").alias("app_date"),
        nan_to_null(F.col("risk_score")).alias("score"),
        parse_percent(F.col("debt_to_income_ratio")).alias("dti"),
        F.trim(F.col("state")).alias("state"),
        zip3(F.col("zip_code")).alias("zip3"),
        emp_years(F.col("employment_length")).alias("emp_years"),
    )
    return acc.unionByName(rej)


def rejection_rates(apps: DataFrame, dti_edges: Sequence[float] = DTI_EDGES) -> DataFrame:
    """Rejection rate by DTI band, employment length and state; null is its own band 'unknown'.

    Each application is expanded to one row per dimension and grouped once.
    """
    rows = unpivot(
        apps,
        [
            [F.lit("dti_band"), band(F.col("dti"), dti_edges, edge_labels(dti_edges), UNKNOWN)],
            [F.lit("emp_years"), F.coalesce(F.col("emp_years").cast("string"), F.lit(UNKNOWN))],
            [F.lit("state"), F.coalesce(F.col("state"), F.lit(UNKNOWN))],
        ],
        ["dimension", "band"],
        keep=["approved"],
    )
    agg = rows.groupBy("dimension", "band").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(~F.col("approved")).alias("rejected")
    )
    return agg.select("dimension", "band", "applications", "rejected", safe_ratio(F.col("rejected"), F.col("applications")).alias("rejection_rate"))


def score_comparison(apps: DataFrame) -> DataFrame:
    """Score coverage and exact quantiles, approved against rejected.

    ``percentile`` keeps one count per distinct score value in its buffer and
    merges buffers across partitions, so memory follows the score domain, not
    the number of applications.
    """
    s = F.col("score")
    agg = apps.groupBy("approved").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count(s).alias("with_score"),
        F.min(s).alias("min_score"),
        F.percentile(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max(s).alias("max_score"),
        F.avg(s).alias("mean_score"),
    )
    return agg.select(
        "approved",
        "applications",
        "with_score",
        safe_ratio(F.col("with_score"), F.col("applications")).alias("coverage"),
        "min_score",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"),
        "max_score",
        "mean_score",
    )


def approx_score_quantiles(apps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate score quantiles (10th, 50th, 90th) per approval outcome and year."""
    s = F.col("score")
    agg = apps.groupBy("approved", F.year("app_date").alias("year")).agg(
        F.count(s).alias("with_score"),
        F.percentile_approx(s, [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "approved",
        F.col("year").cast("int"),
        "with_score",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def _amount_text(c: Column) -> Column:
    """A number as text with no trailing zeros ('10000', '1250.5')."""
    t = c.cast("decimal(38,6)").cast("string")
    return F.regexp_replace(F.regexp_replace(t, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def rejected_profile(
    rejected: DataFrame,
    amount_edges: Sequence[float] = AMOUNT_EDGES,
    dti_edges: Sequence[float] = DTI_EDGES,
    top: int = 10,
) -> DataFrame:
    """Most frequent requested amounts, and mean score by amount, DTI and employment band."""
    amount = nan_to_null(F.col("amount_requested"))
    score = nan_to_null(F.col("risk_score"))
    base = rejected.select(
        amount.alias("amount"),
        score.alias("score"),
        band(amount, amount_edges, edge_labels(amount_edges), UNKNOWN).alias("amount_band"),
        band(parse_percent(F.col("debt_to_income_ratio")), dti_edges, edge_labels(dti_edges), UNKNOWN).alias("dti_band"),
        F.coalesce(F.trim(F.col("employment_length")), F.lit(UNKNOWN)).alias("employment"),
    )
    banded = (
        unpivot(base, [[F.lit(s), F.col(s)] for s in ("amount_band", "dti_band", "employment")], ["section", "band"], keep=["score"])
        .groupBy("section", "band")
        .agg(F.count(F.lit(1)).alias("requests"), F.avg("score").alias("mean_score"))
        .select("section", "band", F.lit(None).cast("int").alias("rank"), "requests", "mean_score")
    )
    per_amount = base.groupBy("amount").agg(F.count(F.lit(1)).alias("requests"), F.avg("score").alias("mean_score"))
    top_rows = per_amount.orderBy(F.col("requests").desc(), F.col("amount").asc_nulls_last()).limit(top)
    # ``top`` rows only: a single-partition window is fine here.
    ranked = top_rows.select(
        F.lit("top_amount").alias("section"),
        F.coalesce(_amount_text(F.col("amount")), F.lit(UNKNOWN)).alias("band"),
        F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("amount").asc_nulls_last())).cast("int").alias("rank"),
        "requests",
        "mean_score",
    )
    return ranked.unionByName(banded)


def application_trend(apps: DataFrame) -> DataFrame:
    """Monthly applications, amounts and scores per approval outcome, with year-on-year change."""
    monthly = (
        apps.where(F.col("app_date").isNotNull())
        .groupBy(F.trunc("app_date", "month").alias("month"), "approved")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            exact_sum(F.col("amount")).alias("total_amount"),
            F.avg("score").alias("mean_score"),
        )
    )
    year_before = monthly.select(
        F.add_months("month", 12).alias("month"), "approved", F.col("applications").alias("_before")
    )
    out = monthly.join(year_before, ["month", "approved"], "left")
    return out.select(
        "month",
        "approved",
        "applications",
        "total_amount",
        "mean_score",
        (safe_ratio(F.col("applications"), F.col("_before")) - 1).alias("yoy_change"),
    )


# What is known of a loan when it is funded.
FUNDING_FEATURES = (
    "loan_amnt",
    "int_rate",
    "installment",
    "annual_inc",
    "dti",
    "delinq_2yrs",
    "fico_range_low",
    "fico_range_high",
    "inq_last_6mths",
    "mths_since_last_delinq",
    "open_acc",
    "pub_rec",
    "revol_bal",
    "revol_util",
    "total_acc",
)


def default_drivers(
    accepted: DataFrame,
    features: Sequence[str] = FUNDING_FEATURES,
    bad: Sequence[str] = BAD_STATUSES,
    final: Sequence[str] = FINAL_STATUSES,
) -> DataFrame:
    """How well each feature tells bad loans from repaid ones, strongest first.

    ``auc`` is the share of all (bad, good) pairs in which the bad loan has the
    higher value, ties counting half.  It is exact: loans are counted per value,
    and a running count over the values gives the good loans below each.
    """
    loans = funded_loans(accepted).where(F.col("loan_status").isin(*final))
    is_bad = F.col("loan_status").isin(*bad).cast("long").alias("bad")
    values = unpivot(loans.select(is_bad, *features), [[F.lit(f), F.col(f).cast("double")] for f in features], ["feature", "value"], ["bad"])
    counts = values.where(nan_to_null(F.col("value")).isNotNull()).groupBy("feature", "value").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    ranked = totals_before(counts, ["feature"], [F.col("value")], ["good"])

    # Twice the pairs won, so that halves stay whole numbers.
    won = F.sum(F.col("bad").cast("decimal(19,0)") * (2 * F.col("good_before") + F.col("good")))
    mean = lambda n: F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n))
    found = ranked.groupBy("feature").agg(F.sum("bad").alias("bad_loans"), F.sum("good").alias("good_loans"), mean("bad").alias("mean_bad"), mean("good").alias("mean_good"), won.alias("won"))
    pairs = 2 * F.col("bad_loans").cast("double") * F.col("good_loans")
    found = parameter_table(accepted.sparkSession, [(f,) for f in features], "feature string").join(found, "feature", "left")
    found = found.withColumn("auc", safe_ratio(F.col("won"), pairs)).withColumn("strength", F.abs(2 * F.col("auc") - 1))
    # One row a feature.
    order = Window.orderBy(F.round("strength", 9).desc_nulls_last(), "feature")
    return found.select(
        "feature",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bad_loans", "good_loans")],
        "mean_bad",
        "mean_good",
        "auc",
        "strength",
        F.row_number().over(order).alias("rank"),
    )


def collections_fact(accepted: DataFrame, bad: Sequence[str] = BAD_STATUSES) -> DataFrame:
    """One row per funded loan in default, recovery or settlement, with what is still unpaid."""
    amount = lambda c: nan_to_null(F.col(c))
    collected = F.col("loan_status").isin(*bad) | (amount("recoveries") > 0) | (amount("collection_recovery_fee") > 0) | F.col("settlement_status").isNotNull()
    return accepted.where(collected).select(
        "id",
        "loan_status",
        month_year_date(F.col("last_pymnt_d")).alias("last_payment_date"),
        (amount("funded_amnt") - amount("total_rec_prncp")).alias("unpaid_principal"),
        "recoveries",
        "collection_recovery_fee",
        (amount("recoveries") - amount("collection_recovery_fee")).alias("net_recoveries"),
        "settlement_status",
        "settlement_amount",
    )


def origination_policy(
    accepted: DataFrame,
    rejected: DataFrame,
    min_scores: Sequence[int] = tuple(range(600, 801, 20)),
    max_dtis: Sequence[int] = (10, 20, 30, 40, 50),
    bad: Sequence[str] = BAD_STATUSES,
    final: Sequence[str] = FINAL_STATUSES,
) -> DataFrame:
    """What each pair of a lowest score and a highest debt-to-income ratio would have let in, and how that went.

    Requests are added up once per step of both limits that they pass; policies
    then only add up these few cells.
    """
    amount = lambda c: nan_to_null(F.col(c)).cast(MONEY_DECIMAL)
    funded = funded_loans(accepted).select(fico_midpoint().alias("score"), nan_to_null(F.col("dti")).alias("dti"), F.lit(1).alias("funded"), "loan_status", amount("total_pymnt").alias("paid"), amount("funded_amnt").alias("lent"))
    refused = unify_applications(accepted.limit(0), rejected).select("score", "dti", F.lit(0).alias("funded"))
    requests = funded.unionByName(refused, allowMissingColumns=True)
    # How many score limits a request passes, and how many debt limits.
    passed = lambda limits: sum((limit.cast("int") for limit in limits), F.lit(0))
    steps = [passed(F.coalesce(F.col("score") >= s, F.lit(False)) for s in sorted(min_scores)).alias("scores"), passed(F.coalesce(F.col("dti") <= d, F.lit(False)) for d in max_dtis).alias("dtis")]
    is_final = F.col("loan_status").isin(*final)
    known = is_final & F.col("paid").isNotNull() & F.col("lent").isNotNull()
    totals = {
        "funded_loans": F.sum("funded"),
        "final_loans": F.count_if(is_final),
        "bad_loans": F.count_if(F.col("loan_status").isin(*bad)),
        "rejected_admitted": F.sum(1 - F.col("funded")),
        "paid": F.sum(F.when(known, F.col("paid"))),
        "lent": F.sum(F.when(known, F.col("lent"))),
    }
    cells = requests.groupBy(*steps).agg(*[c.alias(n) for n, c in totals.items()])
    # The i-th lowest score limit is passed by those that pass i or more; debt limits from the highest down.
    policies = [(s, d, i + 1, j + 1) for i, s in enumerate(sorted(min_scores)) for j, d in enumerate(sorted(max_dtis, reverse=True))]
    policies = parameter_table(accepted.sparkSession, policies, "min_score int, max_dti int, least_scores int, least_dtis int")
    admitted = policies.join(cells, F.expr("scores >= least_scores and dtis >= least_dtis"), "left").groupBy("min_score", "max_dti").agg(*[F.sum(n).alias(n) for n in totals])
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return admitted.select(
        "min_score",
        "max_dti",
        *map(count, ("funded_loans", "final_loans", "bad_loans")),
        _default_rate(),
        safe_ratio(F.col("paid"), F.col("lent")).alias("return_ratio"),
        count("rejected_admitted"),
    )
