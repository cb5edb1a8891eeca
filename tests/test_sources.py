"""CSV reading rules, archive and gzip ingestion round trips, landing validation and the file stream."""

from __future__ import annotations

import os
import shutil
import threading
import zipfile

import pandas as pd
import pytest
from riskforge.streaming.incremental import incremental_ingest, misfit_records
from riskforge.tables import read_table
from tests.conftest import data_root


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def _table_csv(spark, root: str, table: str, path: str, compression: str | None = None) -> str:
    pdf = read_table(spark, root, table).toPandas()
    pdf.to_csv(path, index=False, compression=compression)
    return path


def test_stream_loads_each_file_once(spark, tmp_dir):
    root = f"{data_root()}/sf0.001"
    rej = read_table(spark, root, "rejected")
    pdf = rej.toPandas()
    landing, target, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/bronze", f"{tmp_dir}/ckpt"
    os.makedirs(landing)
    parts = [pdf.iloc[i::3] for i in range(3)]
    for i, part in enumerate(parts):
        part.to_csv(f"{tmp_dir}/p{i}.csv", index=False)
    shutil.copy(f"{tmp_dir}/p0.csv", f"{landing}/p0.csv")
    assert incremental_ingest(spark, landing, target, ckpt).count() == len(parts[0])
    shutil.copy(f"{tmp_dir}/p1.csv", f"{landing}/p1.csv")
    shutil.copy(f"{tmp_dir}/p2.csv", f"{landing}/p2.csv")
    incremental_ingest(spark, landing, target, ckpt)
    out = incremental_ingest(spark, landing, target, ckpt)
    assert out.count() == rej.count()
    assert out.exceptAll(rej).count() == 0 and rej.exceptAll(out).count() == 0


def test_stream_keeps_the_text_of_records_that_do_not_fit(spark, tmp_dir):
    # Made-up records: the second has no number, the third a field too many.
    os.makedirs(f"{tmp_dir}/landing")
    _write(f"{tmp_dir}/landing/a.csv", "n,t\n1,a\nmany,b\n3,c,d\n")
    out = incremental_ingest(spark, f"{tmp_dir}/landing", f"{tmp_dir}/bronze", f"{tmp_dir}/ckpt", "n double, t string")
    assert out.columns == ["n", "t"] and {tuple(r) for r in out.collect()} == {(1.0, "a"), (None, "b"), (3.0, "c")}
    assert {r["record"].strip() for r in misfit_records(spark, f"{tmp_dir}/bronze").collect()} == {"many,b", "3,c,d"}


def test_select_source_files(spark, tmp_dir):
    from riskforge.sources.archive import select_source_files

    os.makedirs(f"{tmp_dir}/in")
    _write(f"{tmp_dir}/in/bureau.csv", "a\n1\n")
    _write(f"{tmp_dir}/in/extra.csv", "a\n1\n")
    _write(f"{tmp_dir}/in/readme.txt", "not a table")
    status = {r["file_name"]: r["status"] for r in select_source_files(spark, f"{tmp_dir}/in", ["bureau.csv", "bureau_balance.csv"]).collect()}
    assert status == {"bureau.csv": "kept", "extra.csv": "ignored", "bureau_balance.csv": "missing"}
