"""Generic data-quality checks: each gets a passing and a failing case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edimatch.operators import checks


def df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_unique_combination(spark):
    d = df(spark, [("PO-1", 1, 60), ("PO-1", 2, 60), ("PO-2", 1, 15), ("PO-2", 1, 18)], "po string, line long, qty long")
    assert [tuple(r) for r in checks.check_unique_combination(d, ["po", "line"]).collect()] == [("PO-2", 1, 2)]
    assert checks.check_unique_combination(d, ["po", "line", "qty"]).count() == 0
    keyless = df(spark, [(None, 4)] * 3, "po string, line long")
    assert checks.check_unique_combination(keyless, ["po", "line"]).first().n_records == 3
    assert checks.check_unique(keyless, "po").count() == 0


def test_accepted_range_inclusive_bounds_and_null(spark):
    d = df(spark, [(0.0,), (0.4,), (1.0,), (1.02,), (None,)], "fill double")
    assert [r.fill for r in checks.check_accepted_range(d, "fill", 0, 1).collect()] == [1.02]
    assert checks.check_accepted_range(d, "fill", 0, 1, inclusive=False).count() == 3
    assert checks.check_accepted_range(d, "fill", min_value=0.5).count() == 2


def test_not_accepted_values_and_accepted_values(spark):
    d = df(spark, [("EA",), ("PK",), (None,), ("PK",), ("CS",)], "uom string")
    assert checks.check_not_accepted_values(d, "uom", ["BX"]).count() == 0
    assert {r.value_field for r in checks.check_not_accepted_values(d, "uom", ["PK", "BX"]).collect()} == {"PK"}
    assert [(r.uom, r.n_records) for r in checks.check_accepted_values(d, "uom", ["EA", "CS"]).collect()] == [("PK", 2)]


def test_expression_is_true_null_passes(spark):
    d = df(spark, [(90, 30), (20, 25), (None, 5)], "ordered long, shipped long")
    assert [r.ordered for r in checks.check_expression_is_true(d, "shipped <= ordered").collect()] == [20]
    assert checks.check_expression_is_true(d, "> 50", col="ordered").count() == 1


def test_not_empty_string(spark):
    # Values made up for the test: an empty string, blanks, a no-break space and NULL.
    d = df(spark, [(1, ""), (2, "  "), (3, " \t"), (4, None), (5, "x")], "id long, s string")
    assert sorted(r.id for r in checks.check_not_empty_string(d, "s").collect()) == [1, 2, 3]
    assert [r.id for r in checks.check_not_empty_string(d, "s", trim_whitespace=False).collect()] == [1]


def test_at_least_one_grouped_and_empty(spark):
    d = df(spark, [("B-1", None), ("B-1", 3), ("B-2", None), ("B-2", None), ("B-2", None)], "bol string, pallets long")
    out = checks.check_at_least_one(d, "pallets", by=["bol"]).collect()
    assert [(r.bol, r.n_rows) for r in out] == [("B-2", 3)]
    assert checks.check_at_least_one(d, "pallets").count() == 0
    assert checks.check_at_least_one(d.limit(0), "pallets").count() == 1


def test_not_constant(spark):
    prices = [("S-1", 250), ("S-1", 275), ("S-2", 990), ("S-2", 990), ("S-2", None), ("S-3", None)]
    out = checks.check_not_constant(df(spark, prices, "supplier string, cents long"), "cents", by=["supplier"]).collect()
    assert [(r.supplier, r.cents) for r in out] == [("S-2", 990)]


def test_not_null_proportion_exact_shares(spark):
    # Three of eight lines are still on their way.
    d = df(spark, [("2024-06-03" if i % 8 not in (1, 4, 6) else None,) for i in range(8)], "delivered string")
    assert checks.check_not_null_proportion(d, "delivered", 0.625).count() == 0
    assert checks.check_not_null_proportion(d, "delivered", 0.63).count() == 1
    assert checks.check_not_null_proportion(d, "delivered", 0.1, 0.6).count() == 1


def test_recency_fixed_check_time(spark):
    now = dt.datetime(2024, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
    fresh = df(spark, [(1, dt.datetime(2024, 1, 1, 1, 0))], "id long, created_at timestamp")
    assert checks.check_recency(fresh, "created_at", "day", 1, as_of=now).count() == 0
    stale = df(spark, [(1, dt.datetime(2023, 12, 30, 0, 0))], "id long, created_at timestamp")
    assert checks.check_recency(stale, "created_at", "day", 1, as_of=now).count() == 1
    assert checks.check_recency(stale.limit(0), "created_at", "day", 1, as_of=now).count() == 0


def test_relationships_with_filters(spark):
    orders = df(spark, [("PO-1",), ("PO-2",)], "po string")
    notices = df(spark, [("PO-2",), ("PO-2",), ("po-1",), (None,)], "po string")
    assert [r.po for r in checks.check_relationships(notices, "po", orders, "po").collect()] == ["po-1"]
    assert checks.check_relationships(notices, "po", orders, "po", from_condition="po like 'PO-%'").count() == 0


def test_equal_rowcount_and_fewer_rows(spark):
    ordered = df(spark, [("PO-1",)] * 3 + [("PO-2",)], "po string")
    assert checks.check_equal_rowcount(ordered, ordered).first().diff_count == 0
    shipped = df(spark, [("PO-1",)] + [("PO-2",)] * 4 + [("PO-9",)], "po string")
    out = {r.po: (r.count_a, r.count_b, r.diff_count) for r in checks.check_equal_rowcount(ordered, shipped, ["po"]).collect()}
    assert out == {"PO-1": (3, 1, 2), "PO-2": (1, 4, 3), "PO-9": (None, 1, None)}
    fewer = {r.po: r.row_count_delta for r in checks.check_fewer_rows_than(ordered, shipped, ["po"]).collect()}
    assert fewer == {"PO-1": 2, "PO-2": 0, "PO-9": None}
    strict = {r.po: r.diff_count for r in checks.check_equal_rowcount(ordered, shipped, ["po"], strict=True).collect()}
    assert strict == {"PO-1": 2, "PO-2": 3, "PO-9": 1}


def test_cardinality_equality_same_frequencies_in_other_order(spark):
    ordered = df(spark, [("PO-5",), ("PO-6",), ("PO-5",), ("PO-5",)], "po string")
    billed = df(spark, [("PO-5",), ("PO-5",), ("PO-6",), ("PO-5",)], "order_ref string")
    assert checks.check_cardinality_equality(ordered, "po", billed, "order_ref").count() == 0
    fewer = df(spark, [("PO-5",), ("PO-5",), ("PO-6",)], "order_ref string")
    assert checks.check_cardinality_equality(ordered, "po", fewer, "order_ref").count() == 2


def test_equality_with_exclusion_and_precision(spark):
    columns = "po string, qty long, file_id long"
    sent = df(spark, [("PO-1", 24, 1), ("PO-2", 6, 1), ("PO-3", 40, 1)], columns)
    resent = df(spark, [("PO-3", 40, 2), ("PO-1", 24, 2), ("PO-2", 6, 2)], columns)
    assert checks.check_equality(sent, resent, exclude_columns=["file_id"]).count() == 0
    assert checks.check_equality(sent, resent).count() == 6
    a, b = df(spark, [("PO-1", 3.14159)], "po string, price double"), df(spark, [("PO-1", 3.14161)], "po string, price double")
    assert checks.check_equality(a, b, precision=3).count() == 0
    assert checks.check_equality(a, b, precision=5).count() == 2
    with pytest.raises(ValueError):
        checks.check_equality(sent, resent, compare_columns=["po"], exclude_columns=["qty"])


def test_sequential_values_numeric_and_temporal(spark):
    lines = [("PO-1", 10), ("PO-1", 20), ("PO-1", 30), ("PO-2", 10), ("PO-2", 30), ("PO-2", 50), ("PO-3", 70)]
    d = df(spark, lines, "po string, line long")
    assert sorted(r.line for r in checks.check_sequential_values(d, "line", 10, by=["po"]).collect()) == [30, 50]
    days = df(spark, [(dt.datetime(2024, 7, day),) for day in (1, 2, 3, 6, 7)], "landed timestamp")
    assert checks.check_sequential_values(days, "landed", 1, datepart="day").count() == 1


def test_sequence_returns_every_repeat_of_a_hot_keyless_group(spark):
    rows = [(None, 1)] * 25_000 + [(None, 2), (None, None), ("PO-9", 1), ("PO-9", 3), ("PO-9", 3)]
    out = checks.check_sequential_values(df(spark, rows, "po string, line long"), "line", by=["po"])
    found = {(r.po, r.line, r.previous_line): r["count"] for r in out.groupBy("po", "line", "previous_line").count().collect()}
    assert found == {(None, 1, 1): 24_999, ("PO-9", 3, 1): 1, ("PO-9", 3, 3): 1}


def test_ungrouped_sequence_matches_a_single_window(spark):
    values = [(v,) for v in list(range(0, 3000, 3)) + [7, 7, 1500, None]]
    d = df(spark, values, "v long")
    got = sorted((r.v, r.previous_v) for r in checks.check_sequential_values(d, "v", 3).collect())
    ordered = sorted(x for (x,) in values if x is not None)
    expected = sorted((cur, prev) for prev, cur in zip(ordered, ordered[1:]) if cur != prev + 3)
    assert got == expected


def test_exclusive_ranges_zero_length_and_ties(spark):
    rows = [(1, dt.date(2024, 1, 1), dt.date(2024, 2, 1)), (1, dt.date(2024, 2, 1), dt.date(2024, 2, 1)),
            (1, dt.date(2024, 2, 1), dt.date(2024, 3, 1)), (2, dt.date(2024, 1, 1), None)]
    d = df(spark, rows, "sid long, lo date, hi date")
    up = F.coalesce(F.col("hi"), F.lit(dt.date(9999, 12, 31)))
    strict = checks.check_exclusive_ranges(d, "lo", up, ["sid"], zero_length_range_allowed=False)
    assert strict.count() == 1
    loose = checks.check_exclusive_ranges(d, "lo", up, ["sid"], zero_length_range_allowed=True)
    assert loose.count() == 0
    assert checks.check_exclusive_ranges(d, "lo", up, ["sid"], gaps="required",
                                         zero_length_range_allowed=True).count() == 2


def test_neighbours_split_hot_groups_exactly(spark):
    import random

    from pyspark.sql import Window

    from edimatch.operators.windows import neighbours

    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 500)) for _ in range(3000)]
    rows += [(f"g{i % 40}", rnd.randint(0, 50)) for i in range(400)] + [(None, 3), (None, None), ("hot", None)]
    d = spark.createDataFrame(rows, "g string, v long")
    got = neighbours(d, ["g"], ["v"], hot_rows=100, max_hot_groups=4, ranges=16)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    want = d.select("g", "v", F.lag("v").over(w).alias("_prev"), F.lead("v").over(w).alias("_next"),
                    F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
                    F.lead(F.lit(1)).over(w).isNotNull().alias("_has_next"))
    cols = ["g", "v", "_prev", "_next", "_has_prev", "_has_next"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    ungrouped = neighbours(d, [], ["v"], hot_rows=100, ranges=8)
    w0 = Window.orderBy(F.col("v").asc_nulls_first())
    key = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0)
    got0 = sorted(((r.v, r._prev) for r in ungrouped.collect()), key=key)
    want0 = sorted(((r.v, r.p) for r in d.select("v", F.lag("v").over(w0).alias("p")).collect()), key=key)
    assert got0 == want0
