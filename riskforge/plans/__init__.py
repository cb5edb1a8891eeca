"""Jobs over a folder of raw tables.

Every job takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet``
per raw table, and returns a DataFrame.  Jobs that also write tables put them
under the session's work folder (see :func:`riskforge.session.work_dir`).
"""
