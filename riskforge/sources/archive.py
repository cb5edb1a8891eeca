"""ZIP archives of CSV tables: listing members, choosing allowed files, unpacking on executors.

Spark's CSV reader cannot read inside a ZIP, so each wanted member is streamed
by one executor task straight from the archive into a staging folder (chunked
copy, never whole in memory), and Spark's reader then parses the staged CSV in
parallel.  Only paths travel through the tasks, never file contents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators.common import attach_total, parameter_table

MEMBER_SCHEMA = "archive string, member string, bytes bigint, error string"
STAGED_SCHEMA = "file_name string, archive string, member string, staged string, bytes bigint, error string"
_CHUNK = 8 << 20


def _fs(path: str):
    """pyarrow file system and path for a local path or a URI (hdfs://, s3://, file://)."""
    from pyarrow import fs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem(), local
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import zipfile

    for batch in batches:
        out = []
        for archive in batch["archive"]:
            try:
                filesystem, p = _fs(archive)
                with filesystem.open_input_file(p) as fh, zipfile.ZipFile(fh) as zf:
                    for info in zf.infolist():
                        if not info.is_dir():
                            out.append((archive, info.filename, info.file_size, None))
            except Exception as exc:  # reported per archive, the job goes on
                out.append((archive, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["archive", "member", "bytes", "error"])


def list_archive_members(spark: SparkSession, archives: Sequence[str]) -> DataFrame:
    """(archive, member, bytes, error): one row per file inside each archive.

    An archive that cannot be opened gives one row with a null member and the
    error text.  Reading the central directory happens on executors.
    """
    paths = parameter_table(spark, [(a,) for a in archives], "archive string")
    return paths.repartition(max(1, len(archives))).mapInPandas(_list_members, MEMBER_SCHEMA)


def select_members(spark: SparkSession, members: DataFrame, allow: Sequence[str]) -> DataFrame:
    """Match members (by base name) to the allow-list: loaded / ignored / missing / failed.

    Columns: file_name, status, archive, member.  A zero-byte member counts as
    missing; an allowed file found in no readable archive is missing, or
    failed when some archive could not be opened.  A file found in several
    archives or folders gives a selected row for each copy that has content.
    """
    base = F.regexp_extract(F.col("member"), r"([^/]+)$", 1)
    present = (
        members.where(F.col("member").isNotNull() & base.endswith(".csv"))
        .groupBy(base.alias("file_name"))
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("bytes") > 0, F.struct("archive", "member")))).alias("copies"),
        )
    )
    broken = members.agg(F.count_if(F.col("error").isNotNull()).alias("broken"))
    allowed = parameter_table(spark, [(a,) for a in allow], "file_name string").withColumn("allowed", F.lit(True))
    j = attach_total(allowed.join(present, "file_name", "full"), broken)
    status = (
        F.when(F.col("allowed").isNull(), "ignored")
        .when(F.size("copies") > 0, "selected")
        .when(F.col("broken") > 0, "failed")
        .otherwise("missing")
    )
    copies = F.when(F.col("allowed").isNull(), F.slice("copies", 1, 1)).otherwise(F.col("copies"))
    return j.select("file_name", status.alias("status"), F.explode_outer(copies).alias("copy")).select("file_name", "status", "copy.archive", "copy.member")


def _extract(target: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zipfile

        for batch in batches:
            out = []
            for archive, member, file_name in zip(batch["archive"], batch["member"], batch["file_name"]):
                copy = hashlib.sha256(f"{archive}\n{member}".encode()).hexdigest()[:16]
                dest = f"{target}/{file_name.rsplit('.', 1)[0]}/{copy}/{file_name}"
                try:
                    src_fs, src = _fs(archive)
                    dst_fs, dst = _fs(dest)
                    dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                    written = 0
                    with src_fs.open_input_file(src) as fh, zipfile.ZipFile(fh) as zf, zf.open(member) as m, dst_fs.open_output_stream(dst) as o:
                        while chunk := m.read(_CHUNK):
                            o.write(chunk)
                            written += len(chunk)
                    out.append((file_name, archive, member, dest, written, None))
                except Exception as exc:  # reported per member
                    out.append((file_name, archive, member, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["file_name", "archive", "member", "staged", "bytes", "error"])

    return run


def extract_members(selected: DataFrame, target: str) -> DataFrame:
    """Stream each selected member into ``<target>/<table>/<copy>/<file>``; one task per member."""
    chosen = selected.where("status = 'selected'").select("archive", "member", "file_name")
    n = max(1, chosen.count())
    return chosen.repartition(n, "archive", "member").mapInPandas(_extract(target), STAGED_SCHEMA)


def list_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """(path, length) of the files under ``folder`` matching ``glob``, listed by Spark.

    File contents are not read: only the path and length columns are selected.
    Zero-byte files are left out by this listing.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length")
    )


def select_source_files(spark: SparkSession, folder: str, allow: Sequence[str]) -> DataFrame:
    """Allowed ``*.csv`` files of a folder: kept / ignored / missing, with path and bytes."""
    files = list_files(spark, folder).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "path", F.col("length").alias("bytes")
    )
    allowed = parameter_table(spark, [(a,) for a in allow], "file_name string").withColumn("allowed", F.lit(True))
    j = allowed.join(files, "file_name", "full")
    status = F.when(F.col("allowed").isNull(), "ignored").when(F.col("path").isNull(), "missing").otherwise("kept")
    return j.select("file_name", status.alias("status"), "path", "bytes")
