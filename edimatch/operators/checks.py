"""Data-quality checks that work on any DataFrame.

Each check returns a lazy DataFrame of violations; an empty result means the
check passes. ``by`` groups a check, with NULL forming its own group; ``where``
limits the rows checked first. Checks are built from filters, partial
aggregations, anti joins and set operations, so none of them moves a whole
table or group through one task or the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edimatch.functions.text import trim_unicode
from edimatch.operators.windows import neighbours

# Repeats of one value are written out in runs of at most this many rows, spread over all tasks.
REPEAT_CHUNK = 10_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _where(df: DataFrame, where: str | Column | None) -> DataFrame:
    if where is None:
        return df
    return df.filter(F.expr(where) if isinstance(where, str) else where)


def check_not_null(df: DataFrame, col: str, where: str | Column | None = None) -> DataFrame:
    """Rows whose ``col`` is NULL (an empty string is not NULL)."""
    return _where(df, where).filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, where: str | Column | None = None) -> DataFrame:
    """Non-NULL values of ``col`` seen more than once, with ``n_records``."""
    return (_where(df, where).filter(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_unique_combination(df: DataFrame, cols: Sequence[str],
                             where: str | Column | None = None) -> DataFrame:
    """Key tuples seen more than once, NULLs grouping together, with ``n_records``."""
    return (_where(df, where).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence,
                          where: str | Column | None = None) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with ``n_records``."""
    return (_where(df, where).filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))


def _bound(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.expr(value)
    return F.lit(value)


def accepted_range_violation(col: Column | str, min_value=None, max_value=None,
                             inclusive: bool = True) -> Column:
    """True where ``col`` lies outside the bounds; NULL values pass (give NULL/False)."""
    c = _c(col)
    tests = []
    if min_value is not None:
        tests.append(c < _bound(min_value) if inclusive else c <= _bound(min_value))
    if max_value is not None:
        tests.append(c > _bound(max_value) if inclusive else c >= _bound(max_value))
    if not tests:
        raise ValueError("accepted range needs min_value or max_value")
    return reduce(or_, tests)


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True, where: str | Column | None = None) -> DataFrame:
    """Rows whose ``col`` is out of bounds. A bound may be a literal or a column expression."""
    return _where(df, where).filter(accepted_range_violation(col, min_value, max_value, inclusive))


def check_not_accepted_values(df: DataFrame, col: str, values: Sequence,
                              where: str | Column | None = None) -> DataFrame:
    """Each forbidden value present in ``col``, once, as ``value_field``."""
    return (_where(df, where).filter(F.col(col).isin(list(values)))
            .select(F.col(col).alias("value_field")).distinct())


def check_expression_is_true(df: DataFrame, expression: str | Column, col: str | None = None,
                             where: str | Column | None = None) -> DataFrame:
    """Rows where the predicate is FALSE; NULL passes.

    With ``col``, ``expression`` is a suffix such as ``'>= 0'`` applied to it.
    """
    if col is not None:
        predicate = F.expr(f"`{col}` {expression}")
    else:
        predicate = F.expr(expression) if isinstance(expression, str) else expression
    return _where(df, where).filter(~predicate)


def check_not_empty_string(df: DataFrame, col: str, trim_whitespace: bool = True,
                           where: str | Column | None = None) -> DataFrame:
    """Rows whose value is '' (after trimming Unicode white space, by default); NULL passes."""
    value = trim_unicode(col) if trim_whitespace else F.col(col)
    return _where(df, where).filter(value == F.lit(""))


def check_at_least_one(df: DataFrame, col: str, by: Sequence[str] = (),
                       where: str | Column | None = None) -> DataFrame:
    """Groups in which ``col`` is never non-NULL, with their row count ``n_rows``.

    Ungrouped, an empty table fails too (it has no value at all). A first value found
    then ends the search, so a filled table is hardly read.
    """
    if not by:
        rows = _where(df, where)
        found = rows.filter(F.col(col).isNotNull()).limit(1).select(F.lit(True).alias("_found"))
        if not found.isEmpty():
            return df.sparkSession.createDataFrame([], "n_rows long")
        return rows.agg(F.count(F.lit(1)).alias("n_rows"))
    agg = _where(df, where).groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.count(col).alias("_values"))
    return agg.filter(F.col("_values") == 0).drop("_values")


def check_not_constant(df: DataFrame, col: str, by: Sequence[str] = (),
                       where: str | Column | None = None) -> DataFrame:
    """Groups whose non-NULL values of ``col`` take exactly one distinct value.

    Uses ``min == max`` rather than a distinct count, so it needs only a
    partial aggregation. Groups with only NULLs pass.
    """
    agg = _where(df, where).groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return agg.filter(F.col("_lo") == F.col("_hi")).select(*by, F.col("_lo").alias(col))


def check_not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                              by: Sequence[str] = (), where: str | Column | None = None) -> DataFrame:
    """Groups whose non-NULL share of ``col`` is outside ``[at_least, at_most]``."""
    agg = _where(df, where).groupBy(*by).agg(
        (F.count(col).cast("double") / F.count(F.lit(1)).cast("double")).alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return agg.filter((p < F.lit(at_least)) | (p > F.lit(at_most)))


def check_recency(df: DataFrame, field: str, datepart: str, interval: int,
                  as_of: _dt.datetime | Column | None = None, by: Sequence[str] = (),
                  ignore_time_component: bool = False,
                  where: str | Column | None = None) -> DataFrame:
    """Groups whose latest ``field`` is before ``as_of`` minus ``interval`` units, or NULL.

    Returns ``most_recent`` and ``threshold``. ``as_of`` defaults to the current
    timestamp; pass a fixed time for a repeatable check. An empty table passes.
    """
    if as_of is None:
        now = F.current_timestamp()
    elif isinstance(as_of, Column):
        now = as_of
    else:
        now = _utc_timestamp(as_of)
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), now)
    most_recent = F.max(field)
    if ignore_time_component:
        threshold = F.to_date(threshold)
        most_recent = F.to_date(most_recent)
    agg = _where(df, where).groupBy(*by).agg(most_recent.alias("most_recent"),
                                             F.count(F.lit(1)).alias("_rows"))
    agg = agg.withColumn("threshold", threshold)
    late = (F.col("most_recent") < F.col("threshold")) | F.col("most_recent").isNull()
    return agg.filter((F.col("_rows") > 0) & late).select(*by, "most_recent", "threshold")


def _utc_timestamp(moment: _dt.datetime) -> Column:
    """A timestamp literal for a wall-clock time in UTC, whatever the session time zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def check_relationships(df: DataFrame, col: str, to: DataFrame, field: str,
                        from_condition: str | Column | None = None,
                        to_condition: str | Column | None = None) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent ``field`` (after both filters)."""
    children = _where(df, from_condition).filter(F.col(col).isNotNull())
    parents = _where(to, to_condition).select(F.col(field).alias("_parent_key")) \
        .filter(F.col("_parent_key").isNotNull()).distinct()
    return children.join(parents, children[col] == parents["_parent_key"], "left_anti")


def _group_counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def _full_counts(a: DataFrame, b: DataFrame, by: Sequence[str], strict: bool = False) -> DataFrame:
    if not by:
        tagged = a.select(F.lit(1).alias("_a"), F.lit(None).cast("int").alias("_b")).unionByName(
            b.select(F.lit(None).cast("int").alias("_a"), F.lit(1).alias("_b")))
        return tagged.agg(F.count("_a").alias("count_a"), F.count("_b").alias("count_b"))
    ca = _group_counts(a, by, "count_a")
    cb = _group_counts(b, by, "count_b")
    ca = ca.select(*[F.col(k).alias(f"_a_{k}") for k in by], "count_a")
    cb = cb.select(*[F.col(k).alias(f"_b_{k}") for k in by], "count_b")
    if strict:
        cond = reduce(and_, [F.col(f"_a_{k}").eqNullSafe(F.col(f"_b_{k}")) for k in by])
    else:
        cond = reduce(and_, [F.col(f"_a_{k}") == F.col(f"_b_{k}") for k in by])
    joined = ca.join(cb, cond, "full")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if strict else F.col(c)
              for c in ("count_a", "count_b")]
    return joined.select(*[F.coalesce(F.col(f"_a_{k}"), F.col(f"_b_{k}")).alias(k) for k in by], *counts)


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = (),
                         strict: bool = False) -> DataFrame:
    """Row counts of ``a`` and ``b`` per group (plain-equality full join) and ``diff_count``.

    The check fails by the sum of ``diff_count``; a group missing on one side has a
    NULL count and scores 0. With ``strict``, groups join null-safely and a
    missing side counts 0 rows, so every difference scores.
    """
    counts = _full_counts(a, b, by, strict)
    return counts.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, by: Sequence[str] = (),
                          strict: bool = False) -> DataFrame:
    """Counts per group and ``row_count_delta``: a - b if a > b, 1 if equal, else 0.

    ``strict`` as in :func:`check_equal_rowcount`.
    """
    counts = _full_counts(a, b, by, strict)
    ca, cb = F.col("count_a"), F.col("count_b")
    delta = F.when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).when(ca < cb, F.lit(0))
    return counts.withColumn("row_count_delta", delta.cast("long"))


def check_cardinality_equality(a: DataFrame, col: str, b: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found in only one of the two frequency tables.

    Both tables are counted in one aggregation, so each is read and shuffled once.
    """
    both = a.select(F.col(col).alias("value"), F.lit(True).alias("_of_a")).union(b.select(field, F.lit(False)))
    counts = both.groupBy("value").agg(F.count_if("_of_a").alias("_a"), F.count_if(~F.col("_of_a")).alias("_b"))
    return counts.filter("_a <> _b").select("value", F.explode(F.array("_a", "_b")).alias("num_rows")).filter("num_rows > 0")


def check_equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None,
                   exclude_columns: Sequence[str] | None = None,
                   precision: int | None = None) -> DataFrame:
    """Symmetric set difference of two tables, tagged ``which_diff``.

    Rows of ``a`` not in ``b`` are tagged ``a_minus_b``, the reverse ``b_minus_a``.
    NULL equals NULL and repeats do not matter. ``precision`` rounds floating and
    decimal columns before comparing. Each table is read and shuffled once.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        excluded = {c.lower() for c in (exclude_columns or ())}
        cols = [c for c in a.columns if c.lower() not in excluded]
        b_cols = [c for c in b.columns if c.lower() not in excluded]
        if {c.lower() for c in cols} != {c.lower() for c in b_cols}:
            raise ValueError("tables have different columns; pass compare_columns")

    def prepared(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            dtype = df.schema[c].dataType.typeName()
            if precision is not None and dtype in ("double", "float", "decimal"):
                out.append(F.round(F.col(c), precision).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    side = "which_diff"
    while side in cols:  # a compared column may have this name too
        side = "_" + side
    both = prepared(a).withColumn(side, F.lit("a_minus_b")).unionByName(prepared(b).withColumn(side, F.lit("b_minus_a")))
    sides = both.groupBy(*cols).agg(F.min(side).alias(side), F.max(side).alias("_other" + side))
    return sides.filter(F.col(side) == F.col("_other" + side)).select(F.col(side).alias("which_diff"), *cols)


def check_sequential_values(df: DataFrame, col: str, interval: int = 1,
                            datepart: str | None = None, by: Sequence[str] = (),
                            where: str | Column | None = None) -> DataFrame:
    """Rows whose ``col`` is not the previous value (in ``col`` order) plus ``interval``.

    Temporal columns step by ``interval`` ``datepart`` units. The first row of a
    group passes; repeated values fail. Returns ``by``, ``col`` and
    ``previous_<col>``.

    Rows are first counted per value, so the ordered window holds each value of a
    group once however often it occurs; the repeats are then written out from the
    counts, spread over all tasks.
    """
    prev_name = f"previous_{col}"
    values = _where(df, where).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    if by:
        values = values.withColumn("_prev", F.lag(col).over(Window.partitionBy(*by).orderBy(F.col(col).asc_nulls_first())))
    else:
        values = neighbours(values, [], [col])
    first_copy = F.struct(F.col("_prev").alias(prev_name), F.lit(1).cast("long").alias("_copies"))
    repeats = F.struct(F.col(col).alias(prev_name), (F.col("_n") - 1).alias("_copies"))
    steps = values.select(*by, col, F.inline(F.array(first_copy, repeats)))
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col(prev_name))
    else:
        expected = F.col(prev_name) + F.lit(interval)
    step_ok = F.coalesce(F.col(col) == expected, F.lit(False))
    failing = steps.filter(F.col(prev_name).isNotNull() & ~step_ok & (F.col("_copies") > 0))
    zero = F.lit(0).cast("long")
    chunks = failing.withColumn("_chunk", F.explode(F.sequence(zero, F.floor((F.col("_copies") - 1) / REPEAT_CHUNK))))
    size = F.least(F.lit(REPEAT_CHUNK).cast("long"), F.col("_copies") - F.col("_chunk") * REPEAT_CHUNK)
    return (chunks.withColumn("_size", size).repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
            .select(*by, col, prev_name, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))).alias("_copy"))
            .drop("_copy"))


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str | Column,
                           partition_by: Sequence[str] = (), gaps: str = "allowed",
                           zero_length_range_allowed: bool = False,
                           tie_breaker: Sequence[str] = ()) -> DataFrame:
    """Ranges that are empty or invalid, or that run into the next range of their partition.

    Ranges are ordered by (lower, upper, *tie_breaker). ``gaps``: 'allowed'
    (upper <= next lower), 'not_allowed' (upper == next lower) or 'required'
    (upper < next lower). NULL bounds fail; the last range needs no successor.
    Returns the failing rows plus ``next_<lower>``.
    """
    up = _c(upper)
    with_upper = df.withColumn("_upper", up)
    if partition_by:
        in_order = Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc_nulls_first() for c in (lower, "_upper", *tie_breaker)])
        staged = with_upper.select("*", F.lead(lower).over(in_order).alias("_next"),
                                   F.lead(F.lit(True), 1, False).over(in_order).alias("_has_next"))
    else:
        staged = neighbours(with_upper, [], [lower, "_upper", *tie_breaker]).drop("_prev", "_has_prev")
    staged = staged.withColumnRenamed("_next", f"next_{lower}")
    lo, hi, nx = F.col(lower), F.col("_upper"), F.col(f"next_{lower}")
    valid_range = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    joins = {"allowed": hi <= nx, "not_allowed": hi == nx, "required": hi < nx}[gaps]
    ok = F.coalesce(valid_range, F.lit(False)) & (~F.col("_has_next") | F.coalesce(joins, F.lit(False)))
    return staged.filter(~ok).drop("_upper", "_has_next")
