"""Streaming readers for the landing feeds and a small idempotent batch log.

A feed is a folder that partners' files land in, read with Spark's file source:
progress (which files were taken in which micro-batch) lives in the query's
checkpoint, so a restarted query resumes where it stopped and takes every file
exactly once. ``trigger(availableNow=True)`` processes whatever has landed and
then stops, which suits scheduled runs.

:func:`write_batch` stores a micro-batch under ``batch=<id>``, replacing that
folder: Spark may replay the last batch after a failure, and the replay then
overwrites identical output instead of appending it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch import schemas


def read_feed(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
              fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the raw rows of one document feed.

    Without ``file_glob``, ``source_dir`` holds the table as ``<table>.parquet``,
    one file or a folder of part files; new part files are taken as they land.
    Parquet feeds carry the raw table layout (all text plus ``_file_id`` and
    ``_loaded_at``); CSV feeds are read as text bound by header name.
    """
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return (reader.option("header", True).option("enforceSchema", False)
                .schema(schemas.landed_text_schema(table)).csv(source_dir))
    # A pattern, because the file source takes a plain path for a folder.
    path = source_dir if file_glob else f"{source_dir.rstrip('/')}/{table}[.]parquet"
    return reader.schema(schemas.raw_schema(table)).parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch={batch_id}")


def read_log(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All batches of a log folder, with the ``batch`` column they were written under."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", folder).parquet(f"{folder}/batch=*")


def has_batches(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and any(s.getPath().getName().startswith("batch=") for s in fs.listStatus(path))


def latest_by_batch(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key (NULL keys included) across a batch log."""
    rest = [c for c in log.columns if c not in keys and c != "batch"]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("batch"))
    return log.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest])
