"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is
stored before the next stage reads it, so a lost executor never costs more than one
stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edimatch.llm.decontamination import drop_contaminated
from edimatch.llm.language import keep_known_languages
from edimatch.llm.packing import packed_texts
from edimatch.llm.personal_data import mask_personal_data
from edimatch.llm.simhash import drop_near_duplicates
from edimatch.llm.tables import DOCUMENT_COLUMNS, DOCUMENTS, read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_known_languages(docs).select(DOCUMENT_COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark")).select(DOCUMENT_COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data masked."""
    return mask_personal_data(docs).select(DOCUMENT_COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document goes in the training sequences."""
    return packed_texts(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
