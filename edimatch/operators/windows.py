"""Previous and next rows within groups, without sorting a hot group in one task.

A window partitioned by a group key sends each group to a single task; if one
group holds a large share of a table, that task sorts it alone. Here each group
whose row count exceeds a threshold is split into value ranges of its first
ordering column (cut at its own approximate quantiles); the window runs per
(group, range), and the first and last row of a range take their outside
neighbour from a small per-range summary. Ties in the first ordering column
always fall into one range, so the result is exactly that of the plain window.

The threshold is at least ``hot_rows`` and at least total rows / ``max_hot_groups``,
so at most ``max_hot_groups`` groups are split and their cut table (one short
array per hot group) has a proven size bound before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edimatch.session import checkpoint_root

HOT_ROWS = 1_000_000
MAX_HOT_GROUPS = 10_000
RANGES_PER_HOT_GROUP = 64


def _sort_key(df: DataFrame, col: str) -> Column:
    """A double that orders like ``col`` (numbers, dates and timestamps)."""
    dtype = df.schema[col].dataType.typeName()
    c = F.col(col)
    if dtype == "date":
        return F.unix_date(c).cast("double")
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], rename: dict[str, str]) -> Column:
    return reduce(and_, [left[k].eqNullSafe(right[rename[k]]) for k in keys])


def neighbours(df: DataFrame, by: Sequence[str], order_cols: Sequence[str | Column],
               hot_rows: int = HOT_ROWS, max_hot_groups: int = MAX_HOT_GROUPS,
               ranges: int = RANGES_PER_HOT_GROUP) -> DataFrame:
    """Add ``_prev``/``_next`` (the first ordering column of the previous / next row
    in the group) and ``_has_prev``/``_has_next``.

    ``order_cols`` sort rows within a group (ascending, NULLs first); the first
    must be a column name of a numeric, date or timestamp column.
    """
    first = order_cols[0]
    if not isinstance(first, str):
        raise ValueError("the first ordering column must be a column name")
    by = list(by)
    key = _sort_key(df, first)
    # The operator reads its input several times (group sizes, cut points, the
    # windows); a reliable checkpoint computes it once and cuts the lineage.
    checkpoint_root(df.sparkSession)
    work = df.withColumn("_key", key).checkpoint()

    counts = work.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = max(hot_rows, -(-total // max_hot_groups))
    hot = counts.filter(F.col("_n") > threshold).drop("_n")
    renamed = {k: f"_h_{k}" for k in by}
    probs = [i / ranges for i in range(1, ranges)]
    if by:
        hot_keys = hot.select(*[F.col(k).alias(renamed[k]) for k in by])
        hot_rows_df = work.join(F.broadcast(hot_keys), _null_safe_on(work, hot_keys, by, renamed), "left_semi")
        cuts = hot_rows_df.groupBy(*by).agg(F.percentile_approx("_key", probs, 10_000).alias("_cuts")) \
            .select(*[F.col(k).alias(renamed[k]) for k in by], "_cuts")
        with_cuts = work.join(F.broadcast(cuts), _null_safe_on(work, cuts, by, renamed), "left") \
            .drop(*renamed.values())
    else:
        is_hot = total > threshold
        cut_values = work.approxQuantile("_key", probs, 1e-4) if is_hot else []
        with_cuts = work.withColumn("_cuts", F.array(*[F.lit(float(v)) for v in cut_values])
                                    if cut_values else F.lit(None).cast("array<double>"))
    bucket = F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c <= F.col("_key"))), F.lit(0))
    bucketed = with_cuts.withColumn("_range", F.when(F.col("_key").isNull(), F.lit(-1)).otherwise(bucket)) \
        .drop("_cuts")

    ordering = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]
    w = Window.partitionBy(*by, "_range").orderBy(*ordering)
    local = bucketed.select(
        "*",
        F.lag(F.col(first)).over(w).alias("_prev"),
        F.lead(F.col(first)).over(w).alias("_next"),
        F.lag(F.lit(1)).over(w).isNull().alias("_is_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
    )
    summary = bucketed.groupBy(*by, "_range").agg(
        F.max(F.col(first)).alias("_rmax"), F.min(F.col(first)).alias("_rmin"))
    sw = Window.partitionBy(*by).orderBy("_range")  # a group has at most `ranges` + 1 rows here
    chain = summary.select(
        *[F.col(k).alias(renamed[k]) for k in by], F.col("_range").alias("_r"),
        F.lag("_rmax").over(sw).alias("_carry_prev"), F.lead("_rmin").over(sw).alias("_carry_next"),
        F.lag(F.lit(1)).over(sw).isNotNull().alias("_range_before"),
        F.lead(F.lit(1)).over(sw).isNotNull().alias("_range_after"))
    on = _null_safe_on(local, chain, by, renamed) & (local["_range"] == chain["_r"]) if by \
        else local["_range"] == chain["_r"]
    joined = local.join(chain, on, "left")
    return joined.select(
        *[c for c in df.columns],
        F.when(F.col("_is_first"), F.col("_carry_prev")).otherwise(F.col("_prev")).alias("_prev"),
        F.when(F.col("_is_last"), F.col("_carry_next")).otherwise(F.col("_next")).alias("_next"),
        (~F.col("_is_first") | F.col("_range_before")).alias("_has_prev"),
        (~F.col("_is_last") | F.col("_range_after")).alias("_has_next"),
    )
