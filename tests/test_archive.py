"""The text archive gives back exactly what was written, and notices what is missing."""

from __future__ import annotations

import datetime as dt

from compare import normalized
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.jobs import scorecards
from edimatch.sources import archive

# Made-up texts that delimited files often get wrong.
AWKWARD = [None, "", " ", "\\N", "\\n", "\\x5C", "a\\", '"', '""', 'say "hi", twice', "line\nbreak", "\r\n", "\ttab ", "½ é ", ",", "#", "NULL"]


def test_text_survives_the_archive(spark, tmp_path):
    day, loaded = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 3, 4, 5, 678901)
    rows = [(a, b, i, loaded, None if i == 3 else day) for i, a in enumerate(AWKWARD) for b in (AWKWARD[-i], a)]
    df = spark.createDataFrame(rows + rows[:2], "a string, b string, n long, at timestamp, day date")
    for _ in range(2):  # a second run writes a new version and mixes nothing
        copy = archive.archive(df, str(tmp_path), "day", ["n"])
        assert copy.dtypes == df.dtypes
        assert normalized(copy.collect()) == normalized(df.collect())


def test_archive_is_packed_in_files_of_limited_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "ROWS_PER_FILE", 1000)
    df = spark.range(5000).selectExpr("concat('Made-up product ', id) AS a", "id AS n", "DATE'2024-05-01' AS day").coalesce(1)
    copy = archive.archive(df, str(tmp_path), "day", ["n"])
    assert copy.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 1000
    assert copy.count() == 5000
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < 5000 * len("Made-up product 1234,1234") / 2


def test_empty_table_gives_an_empty_archive(spark, tmp_path):
    df = spark.createDataFrame([], "a string, day date")
    assert archive.archive(df, str(tmp_path), "day").collect() == []


def test_class_limits_are_exact(spark, tmp_path):
    """Shares of exactly 80% and 95% belong to the next class; equal values rank by GTIN."""
    columns = ["po_number", "line_number", "upc_gtin", "item_qty", "unit_price", "_file_id", "_loaded_at"]
    layout = schemas.raw_schema(schemas.ORDERS)
    lines = [("A", "1", "g1", "80", "1.0"), ("A", "2", "g3", "75", "0.1"), ("A", "3", "g2", "75", "0.1"), ("B", "1", "g4", "5", "1")]
    rows = [dict(zip(columns, (*line, 1, dt.datetime(2024, 1, 1)))) for line in lines]
    spark.createDataFrame([tuple(r.get(f) for f in layout.fieldNames()) for r in rows], layout) \
        .write.parquet(f"{tmp_path}/{schemas.ORDERS}.parquet")
    got = scorecards.product_abc_classes(spark, str(tmp_path)).orderBy("value_rank").collect()
    assert [(r.upc_gtin, r.value_rank, r.abc_class) for r in got] == [("g1", 1, "A"), ("g2", 2, "B"), ("g3", 3, "B"), ("g4", 4, "C")]
