"""Loading landed partner files into the raw document tables.

Landed files are CSV with a header. Every column is read as text and bound by the name
in that file's own header, so files with other column orders land correctly, and leading
zeros, spaces, case and line breaks inside quotes stay exactly as sent. Each row is
stamped with the file it came from and the load time. Loading is idempotent: a file
whose id is already in the raw table adds no rows when loaded again.
"""

from __future__ import annotations

import csv
import datetime as _dt
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch import schemas


def landed_headers(spark: SparkSession, path: str | list[str]) -> dict[str, tuple[str, ...]]:
    """The column names of each landed file, by file; files without any text are left out."""
    lines = spark.read.text(path).filter(F.length(F.trim("value")) > 0).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("position"))
    first = lines.groupBy("file").agg(F.min_by("value", "position").alias("header"))
    return {r.file: tuple(n.strip().lower() for n in next(csv.reader([r.header.lstrip("\ufeff")])))
            for r in first.collect()}


def header_differences(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Landed files whose header differs from the table's columns: which are missing, which are extra."""
    declared = schemas.DOCUMENT_COLUMNS[table]
    rows = [(file, [c for c in declared if c not in names], [n for n in names if n not in declared])
            for file, names in landed_headers(spark, path).items() if set(names) != set(declared)]
    return spark.createDataFrame(rows, "file string, missing_columns array<string>, extra_columns array<string>")


def file_pattern(uri: str) -> str:
    """A path for Spark's readers that stands for exactly the file with this URI."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))


def read_landed_csv(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Rows of landed CSV file(s) for one document table, all text, plus ``_source_file``.

    Files with the same header are read together. A column that a file lacks is NULL, and
    columns that the table doesn't have are left out (see :func:`header_differences`).
    """
    declared = schemas.DOCUMENT_COLUMNS[table]
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, names in landed_headers(spark, path).items():
        layouts.setdefault(names, []).append(file_pattern(file))
    parts = [spark.createDataFrame([], ", ".join(f"{c} string" for c in (*declared, "_source_file")))]
    for names, files in layouts.items():
        rows = spark.read.csv(files, schema=", ".join(f"c{i} string" for i in range(len(names))),
                              header=True, multiLine=True, escape='"')
        bound = [F.col(f"c{names.index(c)}") if c in names else F.lit(None).cast("string") for c in declared]
        parts.append(rows.select(*[b.alias(c) for b, c in zip(bound, declared)],
                                 F.col("_metadata.file_path").alias("_source_file")))
    return reduce(DataFrame.unionByName, parts)


def stamp(rows: DataFrame, manifest: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Attach ``_file_id`` from the manifest and ``_loaded_at``.

    ``manifest`` has ``file_id`` and ``file_name``, the path under which a file landed. A
    file has the id of the longest such path that its own path ends with, and the smallest
    id if that path is listed twice. Files missing from the manifest are loaded too: they
    get a negative id made from their path, the same in every load.
    """
    files = rows.select("_source_file").distinct().withColumn(
        "_path", F.url_decode(F.replace("_source_file", F.lit("+"), F.lit("%2B"))))
    listed = manifest.select("file_id", F.ltrim("file_name", F.lit("/")).alias("_name")).dropna()
    base = F.substring_index("_path", "/", -1) == F.substring_index("_name", "/", -1)
    found = files.join(listed, base & F.endswith("_path", F.concat(F.lit("/"), "_name")), "left")
    unlisted = -F.pmod(F.xxhash64("_source_file"), F.lit(2**62)) - 1
    ids = found.groupBy("_source_file").agg(F.coalesce(
        F.max_by("file_id", F.struct(F.length("_name"), -F.col("file_id"))), unlisted).alias("_file_id"))
    when = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    return rows.join(ids, "_source_file").withColumn("_loaded_at", when)


def append_new_files(rows: DataFrame, table: str, raw_table_path: str) -> DataFrame:
    """Append rows of files that the raw table doesn't hold yet, and return the whole raw table."""
    spark, schema = rows.sparkSession, schemas.raw_schema(table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(raw_table_path)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        loaded = spark.read.schema(schema).parquet(raw_table_path).select(F.col("_file_id").alias("_loaded_file")).distinct()
        rows = rows.join(loaded, F.col("_file_id").eqNullSafe(F.col("_loaded_file")), "left_anti")
    rows.select(*schema.fieldNames()).write.mode("append").parquet(raw_table_path)
    return spark.read.schema(schema).parquet(raw_table_path)


def load_files(spark: SparkSession, path: str, table: str, manifest: DataFrame, raw_table_path: str,
               loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Append the landed files under ``path`` to the raw table at ``raw_table_path`` and return that table."""
    return append_new_files(stamp(read_landed_csv(spark, path, table), manifest, loaded_at), table, raw_table_path)


def load_csv(spark: SparkSession, path: str, doc_type: str) -> DataFrame:
    """Landed CSV rows for document type '850', '856' or '810', all text, bound by header name."""
    return read_landed_csv(spark, path, schemas.TABLE_OF_DOC_TYPE[doc_type]).drop("_source_file")
