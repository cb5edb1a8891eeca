"""riskforge: credit-data ingestion, profiling, cleaning and risk analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst can push filters and projections into the Parquet
scans and pick join and aggregation strategies.  Jobs in :mod:`riskforge.plans`
read the raw tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
