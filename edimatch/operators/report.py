"""A data-quality report over any set of tables and rules.

A rule names a table and a check that returns violation rows (any function in
:mod:`edimatch.operators.checks`, or your own). The report has one row per rule:
its failure count and a status judged by ``warn_if`` / ``error_if`` thresholds.
By default a rule fails by its number of violation rows; a rule may instead sum
a column of its result (the row-count checks report a per-group difference).

Row-level rules given as a predicate are fused: all predicate rules on one
table are counted in a single aggregation, so the table is scanned once for
them however many there are. Rows that are written anyway need no scan at all:
:func:`measured` counts them on their way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Written = TypeVar("Written")


def measured(df: DataFrame, measures: dict[str, Column], write: Callable[[DataFrame], Written]) -> tuple[Written, dict[str, int]]:
    """The result of ``write``, and aggregates over the rows of ``df`` taken while it writes them.

    ``write`` must run ``df`` once, to the end, and put no shuffle between it and the sink: the
    last stage counts each of its tasks once, also when a task is repeated.
    """
    seen = Observation()
    result = write(df.observe(seen, *[measure.alias(name) for name, measure in measures.items()]))
    found = seen.get
    return result, {name: found[name] for name in measures}


@dataclass(frozen=True)
class Rule:
    """One check on one table.

    Either ``violations`` (a function of the table returning violation rows) or
    ``predicate`` (a Column that is TRUE on a failing row; NULL passes) must be
    given. ``failures_column`` sums that column of the violations instead of
    counting rows. ``warn_if`` / ``error_if`` are thresholds on the failure count
    (''> 0'' by default for errors).
    """

    table: str
    name: str
    violations: Callable[[DataFrame], DataFrame] | None = None
    predicate: Column | None = None
    failures_column: str | None = None
    warn_if: Callable[[int], bool] | None = None
    error_if: Callable[[int], bool] = field(default=lambda n: n > 0)
    store_failures: bool = False


def _counts_for(table: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    fused = [r for r in rules if r.predicate is not None]
    parts = []
    if fused:
        wide = df.agg(*[F.count_if(r.predicate).alias(f"_r{i}") for i, r in enumerate(fused)])
        pairs = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(r.name).alias("rule"),
                                   F.col(f"_r{i}").cast("long").alias("failures"))
                          for i, r in enumerate(fused)])
        parts.append(wide.select(F.inline(pairs)))
    for r in rules:
        if r.predicate is not None:
            continue
        rows = r.violations(df)
        measure = F.coalesce(F.sum(r.failures_column), F.lit(0)) if r.failures_column else F.count(F.lit(1))
        parts.append(rows.agg(measure.cast("long").alias("failures"))
                     .select(F.lit(table).alias("table_name"), F.lit(r.name).alias("rule"), "failures"))
    return reduce(DataFrame.unionByName, parts)


def failure_counts(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """(table_name, rule, failures) for every rule, lazily."""
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    return reduce(DataFrame.unionByName, [_counts_for(t, tables[t], rs) for t, rs in by_table.items()])


def quality_report(tables: dict[str, DataFrame], rules: Sequence[Rule],
                   failures_dir: str | None = None) -> DataFrame:
    """Run the rules and return (table_name, rule, failures, status).

    The failure counts are small (one row per rule), so statuses are judged on
    the driver with the rules' threshold functions. With ``failures_dir``, the
    violation rows of rules marked ``store_failures`` that failed are written
    there, one folder per rule.
    """
    counts = failure_counts(tables, rules).collect()
    spark = next(iter(tables.values())).sparkSession
    index = {(r.table, r.name): r for r in rules}
    out = []
    for row in counts:
        rule = index[(row.table_name, row.rule)]
        n = row.failures
        status = "error" if rule.error_if(n) else ("warn" if rule.warn_if and rule.warn_if(n) else "pass")
        out.append((row.table_name, row.rule, n, status))
        if failures_dir and rule.store_failures and n:
            rows = rule.violations(tables[rule.table]) if rule.violations else \
                tables[rule.table].filter(rule.predicate)
            rows.write.mode("overwrite").parquet(f"{failures_dir}/{rule.table}/{rule.name}")
    return spark.createDataFrame(out, "table_name string, rule string, failures long, status string")
