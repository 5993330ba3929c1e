"""Reading text tables and storing what a job reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edimatch.session import fresh_dir

DOCUMENTS = "documents"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later stages then neither repeat the work nor depend on one executor's disk.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
