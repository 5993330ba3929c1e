"""Table transforms that work on any DataFrame.

Deduplication, pivot and unpivot, schema-aligning unions, projection by
exclusion, blank-to-NULL, value frequencies, number series and calendars. All
are native DataFrame operations; the only driver-side work is reading schemas
and, for a pivot without explicit values, discovering the distinct values.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def deduplicate(df: DataFrame, partition_by: Sequence[Column | str],
                order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``; rows with NULLs are kept.

    Spark plans the ``row_number() == 1`` filter as a group limit before and
    after the shuffle, so each key ships at most one row per map task.
    """
    w = Window.partitionBy(*[_c(p) for p in partition_by]).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_cols`` (compared in order, NULL lowest).

    Implemented as an aggregation of structs, which combines partially on the map
    side: a hot key is reduced inside each task before the shuffle, unlike a window
    that sorts all of its rows in one. Where ``order_cols`` cover the whole row, the
    greatest of them is the result, and no column is shuffled a second time.
    """
    rest = [c for c in df.columns if c not in keys]
    if rest and set(rest) <= set(order_cols):
        best = F.max(F.struct(*[F.col(c) for c in dict.fromkeys(order_cols) if c in rest]))
    else:
        best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_cols]))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
            .select(*df.columns))


_SLUG_SPACES = re.compile(r"[ \-]+")
_SLUG_DROP = re.compile(r"[^a-zA-Z0-9_]")


def slugify(text: str) -> str:
    """Column-name slug: lower-case, runs of spaces or dashes to '_', other symbols dropped,
    and '_' before a leading digit."""
    s = _SLUG_DROP.sub("", _SLUG_SPACES.sub("_", str(text).lower()))
    return "_" + s if s[:1].isdigit() else s


def pivot(df: DataFrame, by: Sequence[str], col: str, values: Sequence | None = None,
          agg: str = "sum", cmp: str = "=", then_value=1, else_value=0, prefix: str = "",
          suffix: str = "", distinct: bool = False, slug_names: bool = False,
          names: Sequence[str] | None = None) -> DataFrame:
    """One column per value: ``agg(CASE WHEN col <cmp> value THEN then ELSE else END)``.

    Unlike ``groupBy().pivot()``, an empty cell is ``else_value`` rather than
    NULL, and any comparison works. Without ``values``, the distinct values are
    discovered first; each becomes a column.
    """
    if values is None:
        values = [r[0] for r in df.select(col).distinct().orderBy(col).collect()]
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
    aggs = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg}
    outs = []
    for i, v in enumerate(values):
        cell = F.when(ops[cmp](F.col(col), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        base = names[i] if names else (slugify(v) if slug_names else str(v))
        fn = aggs[agg]
        outs.append((F.count_distinct(cell) if distinct and agg == "count" else fn(cell))
                    .alias(f"{prefix}{base}{suffix}"))
    return df.groupBy(*by).agg(*outs)


def unpivot(df: DataFrame, exclude: Sequence[str] = (), remove: Sequence[str] = (),
            cast_to: str = "string", field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Wide to long: ``exclude`` columns stay as identifiers, ``remove`` columns are dropped.

    Every other column becomes a (field_name, value) row, values cast to
    ``cast_to``; NULL values are kept. Uses Spark's native ``unpivot`` (one scan).
    """
    keep = {c.lower() for c in exclude}
    drop = {c.lower() for c in remove}
    fields = [f for f in df.schema.fields if f.name.lower() not in keep | drop]
    ids = [c for c in df.columns if c.lower() in keep]
    casted = df.select(*ids, *[_as_text(F.col(f.name), f.dataType, cast_to).alias(f.name)
                               for f in fields])
    return casted.unpivot(ids, [f.name for f in fields], field_name, value_name)


def _as_text(c: Column, dtype, cast_to: str) -> Column:
    if isinstance(dtype, BooleanType) and cast_to == "string":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast(cast_to)


def union_relations(named: Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]],
                    column_override: Mapping[str, str] | None = None,
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    source_column: str | None = "_source_relation",
                    where: str | Column | None = None) -> DataFrame:
    """UNION ALL over the superset of columns, in first-seen order, NULL-filled.

    Column names match case-insensitively; a column takes the type it had where
    first seen unless ``column_override`` says otherwise, and every input is cast
    to it. ``source_column`` (first) names each row's input. This is a single
    ``Union`` plan: no shuffle.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    items = list(named.items()) if isinstance(named, Mapping) else list(named)
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, object] = {}
    for _, df in items:
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(f.name)
                types[key] = f.dataType
    if not order:
        raise ValueError("no columns left to union")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    parts = []
    for name, df in items:
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols = []
        if source_column:
            cols.append(F.lit(name).cast(StringType()).alias(source_column))
        for c in order:
            target = override.get(c.lower(), types[c.lower()])
            src = present.get(c.lower())
            value = F.col(src) if src is not None else F.lit(None)
            cols.append(value.cast(target).alias(c))
        part = df.select(*cols) if where is None else \
            df.filter(F.expr(where) if isinstance(where, str) else where).select(*cols)
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def select_except(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "",
                  suffix: str = "") -> DataFrame:
    """All columns except ``exclude`` (case-insensitive), in order, optionally renamed."""
    drop = {c.lower() for c in exclude}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns
                       if c.lower() not in drop])


def blank_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn '' into NULL in the given (default: all) text columns; nothing is trimmed."""
    targets = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    if cols is not None:
        targets &= set(cols)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def column_values(df: DataFrame, col: str, rank_by: Column | None = None,
                  max_records: int | None = None, where: str | Column | None = None,
                  count_name: str = "n_rows") -> DataFrame:
    """Distinct values of ``col`` with their row count, most frequent first, ties by value.

    ``rank_by`` ranks by another aggregate instead, such as ``F.max("_loaded_at")``, greatest first.
    ``max_records`` keeps the top k, planned as a per-task top-k merged once.
    """
    rows = df if where is None else df.filter(F.expr(where) if isinstance(where, str) else where)
    n = F.count(F.lit(1))
    counts = rows.groupBy(col).agg(n.alias(count_name), (n if rank_by is None else rank_by).alias("_rank"))
    ranked = counts.orderBy(F.col("_rank").desc(), F.col(col).asc())
    return (ranked.limit(max_records) if max_records else ranked).drop("_rank")


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive, generated in parallel."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


# Calendar units as a number of months or of seconds.
_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400, "week": 604_800}


def _unit_number(moment: _dt.datetime, unit: str) -> int:
    """Number of the calendar unit that a moment falls into; weeks start on Monday."""
    if unit in _MONTHS:
        return (moment.year * 12 + moment.month - 1) // _MONTHS[unit]
    monday = _dt.datetime(1, 1, 1)
    return (moment - monday) // _dt.timedelta(seconds=_SECONDS[unit])


def date_spine(spark: SparkSession, datepart: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Calendar ``date_<datepart>`` = start + i units, from ``start`` up to ``end`` excluded.

    Units are second, minute, hour (timestamps) and day, week, month, quarter, year (dates).
    The number of steps is the number of ``datepart`` boundaries between the two ends, so
    Jan 15 to Mar 20 by month gives Jan 15 and Feb 15. Rows are generated in parallel.
    """
    unit = datepart.lower()
    if unit not in _MONTHS and unit not in _SECONDS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    first, last = (d if isinstance(d, _dt.datetime) else _dt.datetime(d.year, d.month, d.day) for d in (start, end))
    n = _unit_number(last, unit) - _unit_number(first, unit)
    if n <= 0:
        raise ValueError("end must be at least one unit after start")
    as_type = "timestamp" if unit in ("second", "minute", "hour") else "date"
    value = F.timestamp_add(unit.upper(), F.col("id"), F.to_timestamp(F.lit(first.isoformat(" ")))).cast(as_type)
    return spark.range(0, n).select(value.alias(f"date_{unit}")).filter(
        F.col(f"date_{unit}") < F.lit(last.isoformat(" ")).cast(as_type))
