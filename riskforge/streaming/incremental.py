"""Load only newly arrived CSV files of a source into its Bronze table.

A file stream with a declared schema appends to a Parquet sink.  The stream's
checkpoint records which files were committed, and the Parquet sink's log
records which output files belong to committed batches, so stopping at any
point and restarting (or rerunning with no new files) never loads a file twice
or loses one.  ``availableNow`` processes everything that has arrived and stops.

A value that doesn't fit its declared type is null in the table.  The text of
such a record, and of one with too many or too few fields, is stored beside it
in the same write, so none is lost without a trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of the rejected loan requests as landed in CSV files.
REJECTED_STREAM_SCHEMA = (
    "amount_requested double, application_date string, loan_title string, risk_score double, "
    "debt_to_income_ratio string, zip_code string, state string, employment_length string, policy_code double"
)

# Column of the stored table with the text of records that did not fit the schema, else null.
MISFIT = "_misfit_record"


def incremental_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: str = REJECTED_STREAM_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the rows of files that arrived in ``landing`` since the last run; return the Bronze table.

    :func:`misfit_records` gives the records that did not fit ``schema``.
    """
    reader = (
        spark.readStream.schema(f"{schema}, {MISFIT} string")
        .option("columnNameOfCorruptRecord", MISFIT)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.csv(landing)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(target).drop(MISFIT)


def misfit_records(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the table at ``target`` whose record did not fit the schema, with the record's text in ``record``."""
    return spark.read.parquet(target).where(F.col(MISFIT).isNotNull()).withColumnRenamed(MISFIT, "record")
