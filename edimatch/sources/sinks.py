"""Stored results: tables kept as complete versions, in a lasting folder per job.

A stored table is a folder of numbered versions. A new result is written beside the
earlier ones, and the newest version that is marked as complete is the current one.
A write that fails halfway therefore loses nothing, and readers of an earlier version
are not disturbed. A version can also be written without the mark, to be released once
it has been tested. Old versions are left for the owner's retention rules;
:func:`superseded_versions` lists them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edimatch.session import checkpoint_root


_MARK = "_SUCCESS"


def _listing(spark: SparkSession, path: str) -> list:
    """(name, modification time, is folder) of the entries of a folder; empty where there is none."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [(s.getPath().getName(), s.getModificationTime(), s.isDirectory()) for s in fs.listStatus(hadoop_path)]


def _versions(spark: SparkSession, folder: str) -> list[str]:
    return sorted(name for name, _, is_folder in _listing(spark, folder) if is_folder and name.startswith("v0"))


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version of a stored table, or None."""
    for version in reversed(_versions(spark, folder)):
        if any(name == _MARK for name, _, _ in _listing(spark, f"{folder}/{version}")):
            return f"{folder}/{version}"
    return None


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of a stored table."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no stored table in {folder}")
    return spark.read.parquet(version)


def next_version(spark: SparkSession, folder: str) -> str:
    """Path for a new version of the table in ``folder``."""
    earlier = _versions(spark, folder)
    return f"{folder}/v{int(earlier[-1][1:]) + 1 if earlier else 1:09d}"


def superseded_versions(spark: SparkSession, folder: str, keep: int = 1) -> list[str]:
    """Paths of all versions older than the ``keep`` newest released ones, for the owner's clean-up."""
    versions = _versions(spark, folder)
    released = [v for v in versions if any(name == _MARK for name, _, _ in _listing(spark, f"{folder}/{v}"))]
    return [f"{folder}/{v}" for v in versions if len(released) >= keep and v < released[-keep]]


def write_unreleased(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` in a new version that readers don't see before :func:`release`; returns it as stored."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession, path: str) -> None:
    """Make a version the one that readers see, in one step."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{_MARK}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the new current version of the table in ``folder`` and return it as stored."""
    spark = df.sparkSession
    path = next_version(spark, folder)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def result_folder(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None = None) -> str:
    """``out_dir`` when given, else the job's lasting folder for these tables, the same in every run."""
    return out_dir.rstrip("/") if out_dir else _lasting(spark, job, tables_dir.rstrip("/"))


def progress_folder(spark: SparkSession, job: str, tables_dir: str, tables: Sequence[str],
                    out_dir: str | None = None) -> str:
    """Like :func:`result_folder`, for jobs that go on from what earlier runs took in.

    Going on is right only while files are added to the tables. A table whose first file
    was replaced is another table, so the folder also depends on when that file was written.
    """
    if out_dir:
        return out_dir.rstrip("/")
    root = tables_dir.rstrip("/")
    single = {name: written for name, written, is_folder in _listing(spark, root) if not is_folder}
    first = []
    for table in tables:
        name = f"{table}.parquet"
        parts = [written for part, written, _ in _listing(spark, f"{root}/{name}") if part[0] not in "_."]
        first.append(single.get(name) or min(parts, default=0))
    return _lasting(spark, job, f"{root}:{first}")


def _lasting(spark: SparkSession, job: str, source: str) -> str:
    return f"{checkpoint_root(spark)}/results/{job}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
