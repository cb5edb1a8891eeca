"""Customer credit-history indicators built from the lender's child tables.

Every indicator is an aggregation to the customer (or credit, or loan) grain
before any join, so joins are one-to-one on unique keys and never multiply
rows.  Aggregations use Spark's partial (map-side) aggregation, so a customer
who owns a large share of the payments costs no more than any other group.
Sequence-dependent indicators are expressed as equi-joins on (entity, month)
or as windows over bounded groups, never as a window over a whole customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.codes import ARREARS_CODES, CLOSED, CURRENT, UNKNOWN, arrears_level
from riskforge.functions.missing import nan_to_null
from riskforge.functions.ratios import exact_avg, exact_sum, safe_ratio
from riskforge.operators.common import attach_total

ACTIVE, CLOSED_CREDIT = "Active", "Closed"
APPROVED, REFUSED, CANCELED, UNUSED = "Approved", "Refused", "Canceled", "Unused offer"


def _num(name: str) -> Column:
    """A float measure with NaN read as missing."""
    return nan_to_null(F.col(name))


# --- bureau -----------------------------------------------------------------


def bureau_exposure(bureau: DataFrame) -> DataFrame:
    """Per customer and currency: credits by state, total credit and debt, debt ratio, worst overdue."""
    debt = _num("amt_credit_sum_debt")
    agg = bureau.groupBy("sk_id_curr", "credit_currency").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_if(F.col("credit_active") == ACTIVE).alias("active_credits"),
        F.count_if(F.col("credit_active") == CLOSED_CREDIT).alias("closed_credits"),
        exact_sum(F.col("amt_credit_sum")).alias("total_credit"),
        exact_sum(F.col("amt_credit_sum_debt")).alias("total_debt"),
        F.max("credit_day_overdue").cast("bigint").alias("max_days_overdue"),
        F.count_if(debt.isNull()).alias("unreported_debt"),
    )
    return agg.select(
        "sk_id_curr",
        "credit_currency",
        "credits",
        "active_credits",
        "closed_credits",
        "total_credit",
        "total_debt",
        safe_ratio(F.col("total_debt"), F.col("total_credit")).alias("debt_ratio"),
        "max_days_overdue",
        "unreported_debt",
    )


def exposure_by_product(bureau: DataFrame) -> DataFrame:
    """Credits and exposure by type and state within each currency, with subtotals."""
    cur, typ, st = F.col("credit_currency"), F.col("credit_type"), F.col("credit_active")
    agg = bureau.groupingSets([[cur, typ, st], [cur, typ], [cur, st], [cur]], cur, typ, st).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("credits"),
        exact_sum(F.col("amt_credit_sum")).alias("total_credit"),
        exact_sum(F.col("amt_credit_sum_debt")).alias("total_debt"),
        F.count_if(st == ACTIVE).alias("active"),
    )
    # grouping_id bits: type is 2, state is 1 (set when the column is rolled up).
    level = (
        F.when(F.col("gid") == 0, "type_state")
        .when(F.col("gid") == 1, "type")
        .when(F.col("gid") == 2, "state")
        .otherwise("currency")
    )
    return agg.select(
        level.alias("level"),
        "credit_currency",
        "credit_type",
        "credit_active",
        "credits",
        "total_credit",
        "total_debt",
        safe_ratio(F.col("active"), F.col("credits")).alias("active_share"),
    )


def _status_months(balance: DataFrame) -> DataFrame:
    """Bureau months with exact repeats removed."""
    return balance.select("sk_id_bureau", "months_balance", "status").distinct()


def credit_delinquency(balance: DataFrame) -> DataFrame:
    """Per bureau credit: months by status, worst arrears level and arrears/current shares."""
    s = F.trim(F.col("status"))
    level = arrears_level(F.col("status"))
    agg = _status_months(balance).groupBy("sk_id_bureau").agg(
        F.count_distinct("months_balance").alias("months"),
        F.count_if(level.isNotNull()).alias("known_months"),
        F.count_if(s.isin(*ARREARS_CODES)).alias("arrears_months"),
        F.count_if(s == CURRENT).alias("current_months"),
        F.count_if(s == CLOSED).alias("closed_months"),
        F.count_if(s == UNKNOWN).alias("unknown_months"),
        F.max(level).cast("int").alias("worst_level"),
    )
    return agg.select(
        "sk_id_bureau",
        "months",
        "known_months",
        "arrears_months",
        "current_months",
        "closed_months",
        "unknown_months",
        "worst_level",
        safe_ratio(F.col("arrears_months"), F.col("known_months")).alias("arrears_share"),
        safe_ratio(F.col("current_months"), F.col("known_months")).alias("current_share"),
    )


def customer_delinquency(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Credit delinquency rolled up to the customer as ratios of sums."""
    per_credit = credit_delinquency(balance)
    joined = bureau.select("sk_id_curr", "sk_id_bureau").join(per_credit, "sk_id_bureau", "left")
    agg = joined.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count("months").alias("credits_with_history"),
        F.coalesce(F.sum("known_months"), F.lit(0)).cast("bigint").alias("known_months"),
        F.coalesce(F.sum("arrears_months"), F.lit(0)).cast("bigint").alias("arrears_months"),
        F.max("worst_level").cast("int").alias("worst_level"),
        F.count_if(F.col("arrears_months") > 0).alias("credits_ever_late"),
    )
    return agg.select(
        "sk_id_curr",
        "credits",
        "credits_with_history",
        "known_months",
        "arrears_months",
        safe_ratio(F.col("arrears_months"), F.col("known_months")).alias("arrears_share"),
        "worst_level",
        "credits_ever_late",
    )


def arrears_trend(balance: DataFrame) -> DataFrame:
    """Per relative month: credits reporting, credits with a known status, share and mean level of arrears.

    Exact repeated rows count once.  ``arrears_share`` = credits in arrears
    (status 1-5) over credits with a known status (0-5), null when none.
    """
    s = F.trim(F.col("status"))
    level = arrears_level(F.col("status"))
    agg = _status_months(balance).groupBy("months_balance").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_if(level.isNotNull()).alias("known"),
        F.count_if(s.isin(*ARREARS_CODES)).alias("in_arrears"),
        F.avg(F.when(s.isin(*ARREARS_CODES), level)).alias("mean_arrears_level"),
    )
    return agg.select(
        F.col("months_balance").cast("bigint"),
        "credits",
        "known",
        "in_arrears",
        safe_ratio(F.col("in_arrears"), F.col("known")).alias("arrears_share"),
        "mean_arrears_level",
    )


def status_transitions(balance: DataFrame) -> DataFrame:
    """From -> to counts and probabilities over adjacent months of each bureau credit.

    The month-to-next-month pairing is an equi-join on (credit, month), so a
    credit with many months is spread over partitions by month.
    """
    months = _status_months(balance)
    later = months.select(
        "sk_id_bureau",
        (F.col("months_balance") - 1).alias("months_balance"),
        F.col("status").alias("to_status"),
    )
    pairs = months.withColumnRenamed("status", "from_status").join(later, ["sk_id_bureau", "months_balance"])
    counts = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    # Small table: one row per pair of status codes.
    per_from = Window.partitionBy("from_status")
    return counts.select(
        "from_status",
        "to_status",
        "transitions",
        (F.col("transitions") / F.sum("transitions").over(per_from)).alias("probability"),
    )


# --- earlier applications ---------------------------------------------------


def application_outcomes(prev: DataFrame) -> DataFrame:
    """Per customer: approval, refusal and cancellation counts and rates; requested and granted amounts."""
    status = F.col("name_contract_status")
    approved = status == APPROVED
    amt_app, amt_credit = _num("amt_application"), _num("amt_credit")
    ratio_rows = approved & (amt_app > 0)
    agg = prev.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(approved).alias("approved"),
        F.count_if(status == REFUSED).alias("refused"),
        F.count_if(status == CANCELED).alias("canceled"),
        F.count_if(status == UNUSED).alias("unused"),
        exact_avg(amt_app).alias("mean_requested"),
        exact_avg(F.when(approved, amt_credit)).alias("mean_granted"),
        exact_sum(F.when(ratio_rows, amt_credit)).alias("_granted"),
        exact_sum(F.when(ratio_rows, amt_app)).alias("_requested"),
    )
    n = F.col("applications")
    return agg.select(
        "sk_id_curr",
        "applications",
        "approved",
        "refused",
        "canceled",
        "unused",
        safe_ratio(F.col("approved"), n).alias("approval_rate"),
        safe_ratio(F.col("refused"), n).alias("refusal_rate"),
        safe_ratio(F.col("canceled"), n).alias("cancel_rate"),
        "mean_requested",
        "mean_granted",
        safe_ratio(F.col("_granted"), F.col("_requested")).alias("granted_ratio"),
    )


def application_cadence(prev: DataFrame) -> DataFrame:
    """Per earlier application: position, days since the previous one and change in amount.

    Order within a customer is (days_decision, sk_id_prev).  Rather than one
    window over a whole customer (a customer may own a large share of all
    applications), rows are ordered inside (customer, decision day) groups and
    the groups are chained through a per-day summary whose size is bounded by
    the number of distinct decision days.
    """
    cust, day, pid = "sk_id_curr", "days_decision", "sk_id_prev"
    rows = prev.select(pid, cust, day, _num("amt_application").alias("amt"))
    days = rows.groupBy(cust, day).agg(
        F.count(F.lit(1)).alias("n_day"),
        F.max_by("amt", pid).alias("last_amt"),
    )
    by_day = Window.partitionBy(cust).orderBy(day)
    whole = Window.partitionBy(cust)
    days = days.select(
        cust,
        day,
        F.lag(day).over(by_day).alias("prev_day"),
        F.lag("last_amt").over(by_day).alias("prev_day_amt"),
        F.coalesce(
            F.sum("n_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.try_divide(
            (F.max(day).over(whole) - F.min(day).over(whole)).cast("double"),
            F.when(F.sum("n_day").over(whole) > 1, F.sum("n_day").over(whole) - 1),
        ).alias("mean_gap_days"),
    )
    in_day = Window.partitionBy(cust, day).orderBy(pid)
    ranked = rows.select(
        pid,
        cust,
        day,
        "amt",
        F.row_number().over(in_day).alias("rn"),
        F.lag("amt").over(in_day).alias("prev_amt_same_day"),
    )
    out = ranked.join(days, [cust, day])
    first_of_day = F.col("rn") == 1
    prev_day_val = F.when(first_of_day, F.col("prev_day")).otherwise(F.col(day))
    prev_amt = F.when(first_of_day, F.col("prev_day_amt")).otherwise(F.col("prev_amt_same_day"))
    return out.select(
        pid,
        cust,
        (F.col("before") + F.col("rn")).cast("int").alias("sequence"),
        (F.col(day) - prev_day_val).cast("bigint").alias("days_since_previous"),
        (F.col("amt") - prev_amt).alias("amount_change"),
        "mean_gap_days",
    )


def product_preference(prev: DataFrame) -> DataFrame:
    """Each customer's most requested product (ties by name), its count and distinct products."""
    cust, prod = "sk_id_curr", "product_combination"
    counts = prev.where(F.col(prod).isNotNull()).groupBy(cust, prod).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(cust).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col(prod).alias("p"))).alias("best"),
        F.count(F.lit(1)).alias("products"),
    )
    customers = prev.groupBy(cust).agg(F.count(F.lit(1)).alias("_rows"))
    out = customers.join(best, cust, "left")
    return out.select(
        cust,
        F.col("best.p").alias("product"),
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
    )


def channel_outcomes(prev: DataFrame) -> DataFrame:
    """Approval rate by channel and client type, with the leading refusal reason of each."""
    keys = ["channel_type", "name_client_type"]
    status = F.col("name_contract_status")
    agg = prev.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(status == APPROVED).alias("approved"),
        F.count_if(status == REFUSED).alias("refused"),
    )
    reasons = (
        prev.where((status == REFUSED) & F.col("code_reject_reason").isNotNull())
        .groupBy(*keys, "code_reject_reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("code_reject_reason").alias("code"))).alias("top"))
    )
    cond = [agg[k].eqNullSafe(reasons[k]) for k in keys]
    joined = agg.join(reasons, cond, "left").select(agg["*"], reasons["top"])
    # One row per (channel, client type): small enough for a per-channel window.
    per_channel = Window.partitionBy("channel_type")
    return joined.select(
        *keys,
        "applications",
        "approved",
        safe_ratio(F.col("approved"), F.col("applications")).alias("approval_rate"),
        "refused",
        F.col("top.code").alias("top_refusal_reason"),
        safe_ratio(-F.col("top.neg"), F.col("refused")).alias("top_reason_share"),
        (F.col("applications") / F.sum("applications").over(per_channel)).alias("channel_share"),
    )


# --- payments ---------------------------------------------------------------


def settle_installments(payments: DataFrame) -> DataFrame:
    """One row per loan, plan version and instalment: due, paid, last payment day, delay, state."""
    keys = ["sk_id_prev", "num_instalment_version", "num_instalment_number"]
    paid = _num("amt_payment")
    agg = payments.groupBy(*keys).agg(
        F.max("sk_id_curr").alias("sk_id_curr"),
        F.max(_num("amt_instalment")).alias("amount_due"),
        F.max(_num("days_instalment")).alias("due_day"),
        F.count(paid).alias("payments"),
        F.coalesce(exact_sum(paid), F.lit(0.0)).alias("total_paid"),
        F.max(_num("days_entry_payment")).alias("last_payment_day"),
    )
    paid_r, due_r = F.round("total_paid", 3), F.round("amount_due", 3)
    state = (
        F.when(F.col("payments") == 0, "unpaid")
        .when(paid_r < due_r, "partial")
        .when(paid_r == due_r, "full")
        .when(paid_r > due_r, "over")
    )
    return agg.select(
        *keys,
        "sk_id_curr",
        "amount_due",
        "due_day",
        "payments",
        "total_paid",
        "last_payment_day",
        F.when(F.col("payments") > 0, F.col("last_payment_day") - F.col("due_day")).alias("days_late"),
        state.alias("state"),
    )


def payment_behavior(payments: DataFrame) -> DataFrame:
    """Per customer: instalments paid and unpaid, amounts, delays, late, on-time and short shares."""
    settled = settle_installments(payments)
    is_paid = F.col("state") != "unpaid"
    late = F.when(is_paid, F.col("days_late"))
    agg = settled.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_if(~is_paid).alias("unpaid"),
        exact_sum(F.col("total_paid")).alias("total_paid"),
        F.avg(late).alias("mean_days_late"),
        F.max(late).alias("worst_days_late"),
        F.count_if(is_paid & (F.col("days_late") > 0)).alias("_late"),
        F.count_if(is_paid & (F.col("days_late") <= 0)).alias("_on_time"),
        F.count_if(F.col("state") == "partial").alias("_short"),
    )
    paid = F.col("instalments") - F.col("unpaid")
    has_paid = paid > 0
    return agg.select(
        "sk_id_curr",
        "instalments",
        paid.alias("paid"),
        "unpaid",
        "total_paid",
        safe_ratio(F.col("total_paid"), paid).alias("mean_paid"),
        F.when(has_paid, F.col("mean_days_late")).alias("mean_days_late"),
        F.when(has_paid, F.col("worst_days_late")).alias("worst_days_late"),
        safe_ratio(F.col("_late"), paid).alias("late_share"),
        safe_ratio(F.col("_on_time"), paid).alias("on_time_share"),
        safe_ratio(F.col("_short"), paid).alias("short_share"),
    )


# Delay bands of settled instalments, in days after the due day.
DELAY_BANDS = ("early", "on_time", "1-30", "31-90", ">90")


def payment_delay_distribution(payments: DataFrame) -> DataFrame:
    """Settled instalments by delay band (early, on time, 1-30, 31-90, >90 days, unpaid) and settlement state.

    ``share`` is the band's share of all settled instalments; amounts are the
    sums of amount due and total paid in the band.
    """
    settled = settle_installments(payments)
    late = F.col("days_late")
    band = (
        F.when(F.col("state") == "unpaid", "unpaid")
        .when(late < 0, "early")
        .when(late == 0, "on_time")
        .when(late <= 30, "1-30")
        .when(late <= 90, "31-90")
        .when(late > 90, ">90")
        .otherwise("unknown")
    )
    agg = settled.groupBy(band.alias("delay_band"), "state").agg(
        F.count(F.lit(1)).alias("instalments"),
        exact_sum(F.col("amount_due")).alias("amount_due"),
        exact_sum(F.col("total_paid")).alias("total_paid"),
    )
    total = agg.agg(F.sum("instalments").alias("_all"))
    return attach_total(agg, total).select(
        "delay_band", "state", "instalments", "amount_due", "total_paid", (F.col("instalments") / F.col("_all")).alias("share")
    )


# --- cards and point-of-sale loans ------------------------------------------


def card_utilization(cards: DataFrame) -> DataFrame:
    """Per customer: utilisation, balance, peak receivable, payment ratio and past-due share."""
    limit = F.col("amt_credit_limit_actual").cast("double")
    balance = _num("amt_balance")
    agg = cards.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.when(limit > 0, balance / limit)).alias("mean_utilization"),
        exact_avg(balance).alias("mean_balance"),
        F.max(_num("amt_total_receivable")).alias("peak_receivable"),
        exact_sum(F.col("amt_payment_total_current")).alias("_paid"),
        exact_sum(F.col("amt_inst_min_regularity")).alias("_min_due"),
        F.count_if(F.col("sk_dpd") > 0).alias("_past_due"),
    )
    return agg.select(
        "sk_id_curr",
        "months",
        "mean_utilization",
        "mean_balance",
        "peak_receivable",
        safe_ratio(F.col("_paid"), F.col("_min_due")).alias("payment_ratio"),
        safe_ratio(F.col("_past_due"), F.col("months")).alias("past_due_share"),
    )


def card_drawing_mix(cards: DataFrame) -> DataFrame:
    """Per customer: ATM, point-of-sale and other shares of card drawings."""
    atm, pos, other = _num("amt_drawings_atm_current"), _num("amt_drawings_pos_current"), _num("amt_drawings_other_current")
    agg = cards.groupBy("sk_id_curr").agg(
        exact_sum(F.col("amt_drawings_current")).alias("total_drawings"),
        exact_sum(atm).alias("_atm"),
        exact_sum(pos).alias("_pos"),
        exact_sum(other).alias("_other"),
        F.count_if(atm.isNull() & pos.isNull() & other.isNull()).alias("months_without_split"),
    )
    t = F.col("total_drawings")
    return agg.select(
        "sk_id_curr",
        "total_drawings",
        safe_ratio(F.col("_atm"), t).alias("atm_share"),
        safe_ratio(F.col("_pos"), t).alias("pos_share"),
        safe_ratio(F.col("_other"), t).alias("other_share"),
        "months_without_split",
    )


def monthly_trend(panel: DataFrame, entity: str, measure: str, months: int = 3, month: str = "months_balance") -> DataFrame:
    """Moving mean over the last ``months`` calendar months, month-on-month change and slope.

    Each row is copied to the months it contributes to and regrouped on
    (entity, month), so the moving window and the change are one shuffle keyed
    by entity and month; the slope is a per-entity aggregate.
    """
    base = panel.groupBy(entity, month).agg(F.max(_num(measure)).alias("value"))
    shifted = base.select(
        entity,
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("lag"),
        month,
        "value",
    ).select(entity, (F.col(month) + F.col("lag")).alias(month), "lag", "value")
    windowed = shifted.groupBy(entity, month).agg(
        F.max(F.col("lag") == 0).alias("_present"),
        F.max(F.when(F.col("lag") == 0, F.col("value"))).alias("value"),
        F.max(F.when(F.col("lag") == 1, F.col("value"))).alias("_prev"),
        exact_avg(F.col("value")).alias("moving_mean"),
    ).where("_present")
    slopes = base.where(F.col("value").isNotNull()).groupBy(entity).agg(
        F.when(F.count_distinct(month) >= 2, F.regr_slope(F.col("value"), F.col(month).cast("double"))).alias("slope")
    )
    out = windowed.join(slopes, entity, "left")
    return out.select(
        entity,
        F.col(month).cast("bigint").alias(month),
        "value",
        "moving_mean",
        (F.col("value") - F.col("_prev")).alias("change"),
        "slope",
    )


def pos_progress(pos: DataFrame) -> DataFrame:
    """Repayment progress of each loan at its latest month, summarised per customer."""
    latest = pos.groupBy("sk_id_prev").agg(
        F.max_by(
            F.struct(
                "sk_id_curr",
                _num("cnt_instalment").alias("term"),
                _num("cnt_instalment_future").alias("left"),
                "name_contract_status",
                "sk_dpd",
            ),
            "months_balance",
        ).alias("l")
    )
    term, left = F.col("l.term"), F.col("l.left")
    progress = F.when(term != 0, 1 - left / term)
    agg = latest.groupBy(F.col("l.sk_id_curr").alias("sk_id_curr")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(progress).alias("mean_progress"),
        F.avg(left).alias("mean_remaining"),
        F.count_if(F.col("l.name_contract_status") == "Active").alias("active_loans"),
        F.count_if(F.col("l.name_contract_status") == "Completed").alias("completed_loans"),
        F.count_if(F.col("l.sk_dpd") > 0).alias("_late"),
    )
    return agg.select(
        "sk_id_curr",
        "loans",
        "mean_progress",
        "mean_remaining",
        "active_loans",
        "completed_loans",
        safe_ratio(F.col("_late"), F.col("loans")).alias("late_share"),
    )


def risk_by_contract_status(panel: DataFrame) -> DataFrame:
    """Days-past-due measures per contract state of a monthly panel."""
    agg = panel.groupBy("name_contract_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("sk_dpd").alias("mean_dpd"),
        F.max("sk_dpd").cast("bigint").alias("max_dpd"),
        F.avg("sk_dpd_def").alias("mean_dpd_def"),
        F.max("sk_dpd_def").cast("bigint").alias("max_dpd_def"),
        F.count_if(F.col("sk_dpd") > 0).alias("_dpd"),
        F.count_if(F.col("sk_dpd_def") > 0).alias("_dpd_def"),
    )
    return agg.select(
        "name_contract_status",
        "rows",
        "mean_dpd",
        "max_dpd",
        "mean_dpd_def",
        "max_dpd_def",
        safe_ratio(F.col("_dpd"), F.col("rows")).alias("dpd_share"),
        safe_ratio(F.col("_dpd_def"), F.col("rows")).alias("dpd_def_share"),
    )


# --- one row per application ------------------------------------------------

# Currency whose bureau exposure feeds the customer features.
FEATURE_CURRENCY = "currency 1"

FEATURE_COUNTS = (
    "bureau_credits",
    "bureau_active",
    "prev_applications",
    "instalments_paid",
    "instalments_unpaid",
    "card_months",
    "pos_loans",
)


def customer_features(
    application: DataFrame,
    bureau: DataFrame,
    balance: DataFrame,
    prev: DataFrame,
    payments: DataFrame,
    cards: DataFrame,
    pos: DataFrame,
    currency: str = FEATURE_CURRENCY,
) -> DataFrame:
    """One row per application with the customer-level indicators of every child table.

    Each child is aggregated to one row per customer first; the joins are then
    one-to-one left joins, so the row count of ``application`` is kept.
    """
    key = "sk_id_curr"
    # Credits count in every currency; amounts, and so the ratio, belong to one.
    exposure = bureau_exposure(bureau).groupBy(key).agg(
        F.sum("credits").alias("bureau_credits"),
        F.sum("active_credits").alias("bureau_active"),
        F.max(F.when(F.col("credit_currency") == currency, F.col("debt_ratio"))).alias("bureau_debt_ratio"),
    )
    delinquency = customer_delinquency(bureau, balance).select(key, F.col("arrears_share").alias("bureau_arrears_share"))
    outcomes = application_outcomes(prev).select(
        key, F.col("applications").alias("prev_applications"), F.col("approval_rate").alias("prev_approval_rate")
    )
    behavior = payment_behavior(payments).select(
        key, F.col("paid").alias("instalments_paid"), F.col("unpaid").alias("instalments_unpaid"), "late_share"
    )
    utilization = card_utilization(cards).select(
        key, F.col("months").alias("card_months"), F.col("mean_utilization").alias("card_utilization")
    )
    progress = pos_progress(pos).select(key, F.col("loans").alias("pos_loans"), F.col("mean_progress").alias("pos_progress"))
    out = application.select(key, "target")
    for part in (exposure, delinquency, outcomes, behavior, utilization, progress):
        out = out.join(part, key, "left")
    return out.select(
        key,
        "target",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in FEATURE_COUNTS else F.col(c)
            for c in (
                "bureau_credits",
                "bureau_active",
                "bureau_debt_ratio",
                "bureau_arrears_share",
                "prev_applications",
                "prev_approval_rate",
                "instalments_paid",
                "instalments_unpaid",
                "late_share",
                "card_months",
                "card_utilization",
                "pos_loans",
                "pos_progress",
            )
        ],
    )


def portfolio_at_risk(panel: DataFrame) -> DataFrame:
    """Per month of a loan panel: loans past due by how long, newly late ones and cured ones.

    A loan without a row in the month directly before is neither newly late nor
    cured.  The window holds the months of one loan.
    """
    before = Window.partitionBy("sk_id_prev").orderBy("months_balance").rangeBetween(-1, -1)
    rows = panel.select("months_balance", "sk_dpd", F.max("sk_dpd").over(before).alias("before"))
    late = lambda days: F.count_if(F.col("sk_dpd") > days)
    months = rows.groupBy("months_balance").agg(
        F.count(F.lit(1)).alias("loans"),
        late(0).alias("late"),
        late(30).alias("late_30"),
        late(90).alias("late_90"),
        F.count_if((F.col("sk_dpd") > 0) & (F.col("before") <= 0)).alias("newly_late"),
        F.count_if((F.col("sk_dpd") <= 0) & (F.col("before") > 0)).alias("cured"),
    )
    shares = [(F.col(c) / F.col("loans")).alias(f"{c}_share") for c in ("late", "late_30", "late_90")]
    return months.select("months_balance", "loans", "late", "late_30", "late_90", *shares, "newly_late", "cured")


def first_payment_default(prev: DataFrame, payments: DataFrame, allowed_days: int = 30) -> DataFrame:
    """Share of loans whose first instalment was paid over ``allowed_days`` late or not at all, by channel and contract type.

    An unpaid instalment is as late as its due day is before the extract.
    """
    paid = F.when(_num("amt_payment").isNotNull(), _num("days_entry_payment"))
    instalments = payments.groupBy("sk_id_prev", "num_instalment_version", "num_instalment_number").agg(F.max(_num("days_instalment")).alias("due"), F.max(paid).alias("paid"))
    order = F.struct("due", "num_instalment_version", "num_instalment_number", "paid")
    first = instalments.where("due is not null").groupBy("sk_id_prev").agg(F.min(order).alias("first"))
    missed = F.coalesce(F.col("first.paid"), F.lit(0)) - F.col("first.due") > allowed_days
    loans = prev.select("sk_id_prev", "channel_type", "name_contract_type", "amt_credit").join(first.select("sk_id_prev", missed.alias("missed")), "sk_id_prev")
    return loans.groupBy("channel_type", "name_contract_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if("missed").alias("missed"),
        (F.count_if("missed") / F.count(F.lit(1))).alias("missed_share"),
        F.coalesce(exact_sum(F.when(F.col("missed"), _num("amt_credit"))), F.lit(0.0)).alias("missed_credit"),
    )


def simultaneous_credits(bureau: DataFrame) -> DataFrame:
    """The largest number of credits that each customer had open on one day, and the first such day.

    Openings and closings are added up per day before they are ordered, so the
    running count goes over a customer's days and not over single credits.
    """
    start, end = F.col("days_credit").cast("double"), F.coalesce(_num("days_enddate_fact"), F.lit(0.0))
    steps = F.array(F.struct(start.alias("day"), F.lit(1).alias("step")), F.struct((F.floor(end) + 1).cast("double").alias("day"), F.lit(-1).alias("step")))
    days = bureau.where(start <= end).select("sk_id_curr", F.inline(steps)).groupBy("sk_id_curr", "day").agg(F.sum("step").alias("step"))
    running = Window.partitionBy("sk_id_curr").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    open_credits = days.select("sk_id_curr", F.struct(F.sum("step").over(running).alias("open"), (-F.col("day")).alias("earlier")).alias("at"))
    peaks = open_credits.groupBy("sk_id_curr").agg(F.max("at").alias("peak"))
    credits = bureau.groupBy("sk_id_curr").agg(F.count(F.lit(1)).alias("credits"))
    return credits.join(peaks, "sk_id_curr", "left").select(
        "sk_id_curr", "credits", F.coalesce("peak.open", F.lit(0)).cast("bigint").alias("peak_open"), (-F.col("peak.earlier")).cast("bigint").alias("peak_day")
    )
