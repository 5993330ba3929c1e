"""Physical-plan properties that matter at scale.

No query may run Python per row, build a cartesian product or nested-loop
join, or run a window without a partition key over fact rows (which would move
a whole table into one task). Filters on raw columns must reach the Parquet scan.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.jobs import documents, quality
from edimatch.operators.joins import any_crowded
from edimatch.plans import kpis, staging
from edimatch.plans.model import Reconciliation
from edimatch.sources import tables
from edimatch.streaming import jobs as streams

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning_and_filter_pushdown_reach_the_scan(spark, sf001):
    df = quality.check_orphan_ship_notices(spark, sf001)
    plan = physical_plan(df)
    assert "PushedFilters: [IsNotNull(po_number)]" in plan
    assert "ReadSchema: struct<bol_shipment_number:string,po_number:string,line_number:string>" in plan


def test_invoice_lines_are_shuffled_once_for_orders_and_notices(spark, sf001):
    plan = physical_plan(Reconciliation.from_tables(spark, sf001).three_way)
    assert plan.count("Exchange hashpartitioning") == 3, plan


def test_a_crowded_key_is_found_in_any_table(spark):
    even, crowded = spark.range(6).selectExpr("id AS k"), spark.range(6).selectExpr("id DIV 5 AS k")
    found = lambda *sides: any_crowded(sides, ["k"], rows_per_share=4, measured_from_bytes=0)
    assert found(even, crowded) and not found(even, even)
    assert not any_crowded([crowded], ["k"], rows_per_share=4)  # small tables aren't measured


def test_redelivered_lines_are_shuffled_as_digests(spark, sf001):
    plan = documents.redelivered_documents(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    compared = [plan[i + 1] for i, line in enumerate(plan) if "Join LeftSemi" in line]
    assert len(compared) == 3 and all("sha2(" in line for line in compared), compared


def test_the_ledger_shuffles_each_line_twice_at_most(spark, sf001):
    """Once for the latest version of each line and once for its sums and the joins."""
    lines = {t: documents.latest_lines(tables.read_table(spark, sf001, t), t, keys) for t, keys in documents.VERSION_KEYS.items()}
    plan = physical_plan(kpis.order_line_ledger(*[staging.STAGERS[t](lines[t]) for t in schemas.DOCUMENT_COLUMNS]))
    assert plan.count("Exchange hashpartitioning") == 6, plan
    assert "max_by(" not in plan  # it would carry every column of a line twice


def test_distinct_notices_are_stored_in_one_file_a_day(spark, tmp_path):
    layout = schemas.raw_schema(schemas.SHIP_NOTICES)
    lines = spark.range(600).selectExpr("id AS _file_id", "timestamp_seconds(1700000000 + id % 5 * 86400) AS _loaded_at")
    lines.select(*[F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c) for c in layout.fieldNames()]) \
        .write.parquet(f"{tmp_path}/{schemas.SHIP_NOTICES}.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with tables too large for it
    try:
        stored = streams.stream_dedup_ship_notices(spark, str(tmp_path), f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert stored.count() == 600
    assert len(stored.inputFiles()) == 5
