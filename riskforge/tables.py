"""Names of the raw tables and a reader for a folder holding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven tables of the consumer lender, keyed by customer, bureau credit and
# earlier application.
LENDER_TABLES = (
    "application_train",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
# The two tables of the loan marketplace; they share no key with the lender's.
MARKETPLACE_TABLES = ("accepted", "rejected")
ALL_TABLES = LENDER_TABLES + MARKETPLACE_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
