"""The reconciliation model as one set of lazy DataFrames.

::

    orders   LEFT JOIN ship notices -> shipment_match -> otif_lines  -> fulfilment
    invoices LEFT JOIN orders       -> invoice_match
    invoice_match LEFT JOIN notices -> three_way      -> billing
    fulfilment LEFT JOIN billing    -> perfect_orders

Nothing runs until an action; Catalyst prunes every layer to the columns a
result needs and reuses shared exchanges within one plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from edimatch import schemas
from edimatch.operators.joins import any_crowded
from edimatch.plans import kpis, matching, staging
from edimatch.sources import tables


@dataclass
class Reconciliation:
    raw_orders: DataFrame
    raw_ship_notices: DataFrame
    raw_invoices: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Reconciliation":
        return cls(tables.read_orders(spark, tables_dir),
                   tables.read_ship_notices(spark, tables_dir),
                   tables.read_invoices(spark, tables_dir))

    @classmethod
    def from_staged(cls, raw: dict[str, DataFrame], staged: dict[str, DataFrame]) -> "Reconciliation":
        """A model whose staged layer is given (e.g. read back from storage)."""
        model = cls(raw[schemas.ORDERS], raw[schemas.SHIP_NOTICES], raw[schemas.INVOICES])
        model.__dict__["orders"] = staged[schemas.ORDERS]
        model.__dict__["ship_notices"] = staged[schemas.SHIP_NOTICES]
        model.__dict__["invoices"] = staged[schemas.INVOICES]
        return model

    def raw(self, table: str) -> DataFrame:
        return {schemas.ORDERS: self.raw_orders, schemas.SHIP_NOTICES: self.raw_ship_notices,
                schemas.INVOICES: self.raw_invoices}[table]

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders)

    @cached_property
    def ship_notices(self) -> DataFrame:
        return staging.stage_ship_notices(self.raw_ship_notices)

    @cached_property
    def invoices(self) -> DataFrame:
        return staging.stage_invoices(self.raw_invoices)

    def staged(self, table: str) -> DataFrame:
        return {schemas.ORDERS: self.orders, schemas.SHIP_NOTICES: self.ship_notices,
                schemas.INVOICES: self.invoices}[table]

    def quarantine(self, table: str) -> DataFrame:
        return staging.quarantine(self.raw(table), table)

    @cached_property
    def shipment_match(self) -> DataFrame:
        return matching.match_shipments(self.orders, self.ship_notices)

    @cached_property
    def invoice_match(self) -> DataFrame:
        return matching.match_invoices(self.invoices, self.orders)

    @cached_property
    def invoice_pairs(self) -> DataFrame:
        """The rows of ``invoice_match`` on their way to ``three_way``: they keep their shuffle keys unless a line is too crowded."""
        lines = (self.invoices, self.orders, self.ship_notices)
        if any_crowded(lines, matching.LINE_KEY):
            return self.invoice_match
        return matching.match_invoices(self.invoices, self.orders, keep_keys=True)

    @cached_property
    def otif_lines(self) -> DataFrame:
        return matching.otif_lines(self.shipment_match)

    @cached_property
    def three_way(self) -> DataFrame:
        return matching.three_way_match(self.invoice_pairs, self.ship_notices)

    @cached_property
    def fulfilment(self) -> DataFrame:
        return kpis.order_fulfilment(self.otif_lines)

    @cached_property
    def billing(self) -> DataFrame:
        return kpis.order_billing(self.three_way)

    @cached_property
    def perfect_orders(self) -> DataFrame:
        return kpis.perfect_orders(self.fulfilment, self.billing)

    def register_views(self) -> None:
        """Expose the staged and matched layers to SQL as session views."""
        for table, view in staging.STAGED_VIEWS.items():
            self.staged(table).createOrReplaceTempView(view)
        self.shipment_match.createOrReplaceTempView("int_po_shipment_matched")
        self.invoice_match.createOrReplaceTempView("int_invoice_po_matched")
