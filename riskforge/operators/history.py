"""What was known about a customer before each earlier application was decided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.missing import nan_to_null
from riskforge.functions.ratios import MONEY_DECIMAL

COUNTS = ("prior_applications", "prior_approved", "prior_refused", "prior_bureau_credits", "prior_payments", "prior_late_payments")


def history_at_application(prev: DataFrame, bureau: DataFrame, payments: DataFrame) -> DataFrame:
    """Each earlier application with counts and sums of the customer's events on strictly earlier days.

    Applications, bureau credits and payments become one stream of events, added
    up for each customer and day before anything is ordered.  Running totals then
    go over a customer's days, of which there are only as many as the extract
    spans, however many payments the customer has.  Events without a day are
    never counted.  Totals come back to the applications by customer and day, so
    the applications of one very active customer are spread over tasks.
    """

    def events(df: DataFrame, day: str, **counted: Column) -> DataFrame:
        columns = [counted.get(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
        paid = counted.get("prior_paid", F.lit(0)).cast(MONEY_DECIMAL).alias("prior_paid")
        known = df.select("sk_id_curr", nan_to_null(F.col(day).cast("double")).alias("day"), *columns, paid)
        return known.where(F.col("day").isNotNull())

    status = lambda s: F.coalesce(F.col("name_contract_status") == s, F.lit(False)).cast("int")
    paid = payments.where(nan_to_null(F.col("amt_payment")).isNotNull())
    late = F.coalesce(nan_to_null(F.col("days_entry_payment")) > nan_to_null(F.col("days_instalment")), F.lit(False)).cast("int")
    stream = (
        events(prev, "days_decision", prior_applications=F.lit(1), prior_approved=status("Approved"), prior_refused=status("Refused"))
        .union(events(bureau, "days_credit", prior_bureau_credits=F.lit(1)))
        .union(events(paid, "days_entry_payment", prior_payments=F.lit(1), prior_late_payments=late, prior_paid=F.col("amt_payment")))
    )
    totals = [*COUNTS, "prior_paid"]
    days = stream.groupBy("sk_id_curr", "day").agg(*[F.sum(c).cast(MONEY_DECIMAL if c == "prior_paid" else "bigint").alias(c) for c in totals])
    earlier = Window.partitionBy("sk_id_curr").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("sk_id_curr", "day", *[F.sum(c).over(earlier).alias(c) for c in totals])

    # Every application is an event itself, so its day is among the totals.
    decided = prev.select("sk_id_prev", "sk_id_curr", "days_decision", "name_contract_status", F.col("days_decision").cast("double").alias("day"))
    return decided.join(known, ["sk_id_curr", "day"], "left").select(
        "sk_id_prev",
        "sk_id_curr",
        "days_decision",
        "name_contract_status",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[:5]],
        F.coalesce(F.col("prior_paid").cast("double"), F.lit(0.0)).alias("prior_paid"),
        F.coalesce("prior_late_payments", F.lit(0)).alias("prior_late_payments"),
    )
