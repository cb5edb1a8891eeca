"""Totals per loan that are kept up to date as payment events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.missing import nan_to_null
from riskforge.functions.ratios import MONEY_DECIMAL

KEY = "sk_id_prev"


def merge_batch(batch: DataFrame, number: int, store: str) -> None:
    """Add a batch of events to the totals of the batch before, as version ``number`` of the totals.

    Batches are numbered from 0 without gaps.  A batch that is delivered again
    starts from the same earlier version and replaces its own, so it counts once.
    """
    paid = nan_to_null(F.col("amt_payment")).cast(MONEY_DECIMAL)
    totals = batch.groupBy(KEY).agg(
        F.count("*").alias("events"), F.count(paid).alias("payments"), F.sum(paid).cast(MONEY_DECIMAL).alias("paid"), F.max(nan_to_null(F.col("days_entry_payment"))).alias("last_payment_day")
    )
    if number > 0:
        totals = totals.unionByName(batch.sparkSession.read.parquet(f"{store}/version={number - 1}"))
        sums = [F.sum("events").alias("events"), F.sum("payments").alias("payments"), F.sum("paid").cast(MONEY_DECIMAL).alias("paid")]
        totals = totals.groupBy(KEY).agg(*sums, F.max("last_payment_day").alias("last_payment_day"))
    totals.write.mode("overwrite").parquet(f"{store}/version={number}")


def current_totals(spark: SparkSession, store: str) -> DataFrame:
    """sk_id_prev, ``events``, ``payments``, ``total_paid`` and ``last_payment_day`` after the newest batch."""
    stored = spark.read.parquet(store)
    newest = stored.where(F.col("version") == stored.agg(F.max("version")).first()[0])
    return newest.select(KEY, "events", "payments", F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("total_paid"), "last_payment_day")


def payments_to_date(spark: SparkSession, landing: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the payment files that arrived in ``landing`` since the last run into the stored totals, and return these.

    Old events are never read again.  After a stop, the stream goes on at the
    batch that it was at.
    """
    reader = spark.readStream.schema(spark.read.parquet(landing).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.foreachBatch(lambda batch, number: merge_batch(batch, number, store)).start().awaitTermination()
    return current_totals(spark, store)
