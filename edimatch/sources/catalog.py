"""Catalog lookups: register a folder of tables and find tables by name pattern."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from edimatch.operators.transforms import union_relations


def list_table_folder(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the ``<name>.parquet`` entries directly under ``tables_dir``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            names.append(name[: -len(".parquet")])
    return sorted(names)


def register_table_folder(spark: SparkSession, tables_dir: str) -> list[str]:
    """Expose every Parquet table of a folder as a session view named after it."""
    names = list_table_folder(spark, tables_dir)
    for name in names:
        spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").createOrReplaceTempView(name)
    return names


def like_to_regex(pattern: str) -> re.Pattern:
    """A case-insensitive regex for a LIKE pattern where '%' is any run and '_' is literal."""
    return re.compile("^" + ".*".join(re.escape(p) for p in pattern.split("%")) + "$", re.IGNORECASE)


def tables_like(spark: SparkSession, pattern: str, exclude: str | None = None,
                database: str | None = None) -> list[str]:
    """Catalog tables and views whose name matches ``pattern``, in ascending name order."""
    rx = like_to_regex(pattern)
    ex = like_to_regex(exclude) if exclude else None
    found = {t.name for t in spark.catalog.listTables(database) if rx.match(t.name)}
    if ex:
        found = {n for n in found if not ex.match(n)}
    return sorted(found)


def stored_tables_like(spark: SparkSession, database_pattern: str, pattern: str, exclude: str | None = None) -> list[str]:
    """Stored tables as `database.table`, in ascending order, whose database and name match; session views don't count."""
    databases = sorted(d.name for d in spark.catalog.listDatabases() if like_to_regex(database_pattern).match(d.name))
    wanted, unwanted = like_to_regex(pattern), like_to_regex(exclude) if exclude else None
    return [f"{database}.{name}" for database in databases
            for name in sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
            if wanted.match(name) and not (unwanted and unwanted.match(name))]


def union_across_databases(spark: SparkSession, database_pattern: str, pattern: str, exclude: str | None = None,
                           source_column: str = "_source_relation") -> DataFrame:
    """Union every stored table whose database and name match, over the superset of their columns.

    ``source_column`` names the table each row is from as `database.table`, in lower case.
    """
    names = stored_tables_like(spark, database_pattern, pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {pattern!r} in a database like {database_pattern!r}")
    return union_relations([(name.lower(), spark.table(".".join(f"`{part}`" for part in name.split(".", 1)))) for name in names],
                           source_column=source_column)


def union_by_pattern(spark: SparkSession, pattern: str, exclude: str | None = None,
                     database: str | None = None,
                     source_column: str = "_source_relation") -> DataFrame:
    """Union every table matching ``pattern`` over the superset of their columns."""
    names = tables_like(spark, pattern, exclude, database)
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    qualified = [(n if database is None else f"{database}.{n}") for n in names]
    return union_relations([(n, spark.table(q)) for n, q in zip(names, qualified)],
                           source_column=source_column)
