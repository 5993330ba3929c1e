"""The 28 data tests over staged, matched and mart results.

Tests that judge a row by itself are predicates, true on a failing row. They are counted
while the rows are written, so they cost no scan of their own, and their failing rows are
collected in a single scan. Uniqueness tests count the keys that occur more than once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.plans import kpis
from edimatch.plans.model import Reconciliation


def _not_null(relation: str, *columns: str) -> dict[str, tuple[str, str]]:
    return {f"{relation}.not_null_{c}": (relation, f"{c} IS NULL") for c in columns}


# Test name: (relation, predicate of a failing row).
ROW_TESTS = {
    **_not_null("stg_850", "po_number", "line_number", "upc_gtin", "ordered_qty", "unit_price", "po_date"),
    **_not_null("stg_856", "bol_shipment_number", "shipped_qty", "actual_ship_date"),
    **_not_null("stg_810", "invoice_number", "invoiced_qty", "invoiced_unit_price"),
    **_not_null("int_shipment", "is_otif", "fill_rate_pct"),
    "int_shipment.range_fill_rate_pct": ("int_shipment", "fill_rate_pct < 0 OR fill_rate_pct > 1"),
    **_not_null("int_invoice", "has_price_discrepancy", "is_invoice_matched"),
    **_not_null("mart_otif", "po_number", "is_otif"),
    **_not_null("mart_invoice", "invoice_number", "is_invoice_matched"),
    **_not_null("mart_perfect", "po_number", "is_perfect_order"),
    "audit.overshipments": ("int_shipment", kpis.OVERSHIPPED),
    "audit.negative_amounts": ("stg_810", kpis.NEGATIVE_AMOUNT),
    "audit.underbilling": ("mart_invoice", kpis.UNDERBILLED),
}
# Test name: (relation, key columns, rows that take part).
UNIQUE_TESTS = {
    "stg_850.unique_po_number_line_number": ("stg_850", ("po_number", "line_number"), "true"),
    "mart_perfect.unique_po_number": ("mart_perfect", ("po_number",), "po_number IS NOT NULL"),
}


def relations(model: Reconciliation) -> dict[str, DataFrame]:
    return {"stg_850": model.orders, "stg_856": model.ship_notices, "stg_810": model.invoices,
            "int_shipment": model.shipment_match, "int_invoice": model.invoice_match,
            "mart_otif": model.otif_lines, "mart_invoice": model.three_way, "mart_perfect": model.perfect_orders}


def _repeated_keys(rows: DataFrame, key: tuple[str, ...], where: str) -> DataFrame:
    return rows.filter(where).groupBy(*key).count().filter("count > 1").drop("count")


def measures(*tested: str, where: str = "true") -> dict[str, Column]:
    """Aggregates over the rows of one table for all row tests of the relations it holds.

    A relation's own name counts its rows. ``where`` picks them if the table has others too.
    """
    counts = {relation: F.count_if(F.expr(where)) for relation in tested}
    return counts | {name: F.count_if(F.expr(f"({where}) AND ({predicate})"))
                     for name, (relation, predicate) in ROW_TESTS.items() if relation in tested}


def repeated_keys(model: Reconciliation) -> dict[str, int]:
    """Failures of the uniqueness tests."""
    tables = relations(model)
    return {name: _repeated_keys(tables[relation], key, where).count() for name, (relation, key, where) in UNIQUE_TESTS.items()}


def test_results(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """(test_name, failures, status) of all tests."""
    rows = [(name, counts[name], "fail" if counts[name] else "pass") for name in [*ROW_TESTS, *UNIQUE_TESTS]]
    return spark.createDataFrame(rows, "test_name string, failures long, status string")


# The marts readers see: the relations that each is built from, itself included.
MART_RELATIONS = {
    "mart_otif": ("stg_850", "stg_856", "int_shipment", "mart_otif"),
    "mart_invoice": ("stg_810", "stg_850", "stg_856", "int_invoice", "mart_invoice"),
    "mart_perfect": ("stg_850", "stg_856", "stg_810", "int_shipment", "int_invoice", "mart_otif", "mart_invoice", "mart_perfect"),
}
#: A test with more failures than this share of the tested rows, in per cent, is an error and holds a mart back.
ERROR_PERCENT = 5


def judged_marts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """(mart, test_name, tested_rows, failures, status, released): every test of every mart.

    Some failures are a warning, many an error; a mart is released if none of its tests is an error.
    """
    tests = {name: relation for name, (relation, *_) in (ROW_TESTS | UNIQUE_TESTS).items()}
    rows = []
    for mart, built_from in MART_RELATIONS.items():
        own = [(name, counts[relation], counts[name]) for name, relation in tests.items() if relation in built_from]
        judged = [(mart, name, tested, failures,
                   "pass" if failures == 0 else "error" if 100 * failures > ERROR_PERCENT * tested else "warn") for name, tested, failures in own]
        rows += [(*row, all(r[-1] != "error" for r in judged)) for row in judged]
    return spark.createDataFrame(rows, "mart string, test_name string, tested_rows long, failures long, status string, released boolean")


def failing_rows(model: Reconciliation) -> dict[str, DataFrame]:
    """By relation, its failing rows with the ``test_name`` they fail, once per failed test.

    A uniqueness test fails on all rows that share a repeated key.
    """
    found = {}
    for relation, rows in relations(model).items():
        failed = [F.when(F.expr(predicate), F.lit(name)) for name, (of, predicate) in ROW_TESTS.items() if of == relation]
        found[relation] = rows.withColumn("test_name", F.explode(F.array_compact(F.array(*failed))))
        for name, (of, key, where) in UNIQUE_TESTS.items():
            if of == relation:
                keys = _repeated_keys(rows, key, where).toDF(*[f"_{c}" for c in key])
                same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
                repeats = rows.join(keys, same, "left_semi").withColumn("test_name", F.lit(name))
                found[relation] = found[relation].unionByName(repeats)
    return found


def traced(failing: DataFrame) -> DataFrame:
    """Failing rows of one relation, counted per test and per document line they belong to."""
    def own(name: str, *columns: str, as_type: str = "string"):
        present = [F.col(c) for c in columns if c in failing.columns]
        return (present[0] if present else F.lit(None)).cast(as_type).alias(name)

    line = [own("document_number", "bol_shipment_number", "invoice_number"), own("po_number", "po_number"),
            own("line_number", "line_number", as_type="long"), own("upc_gtin", "upc_gtin")]
    return failing.select("test_name", *line).groupBy(
        "test_name", "document_number", "po_number", "line_number", "upc_gtin").agg(F.count(F.lit(1)).alias("failing_rows"))
