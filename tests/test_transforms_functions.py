"""Table transforms and column functions on small built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edimatch.functions import arithmetic, geo, gtin, keys, parsing, text, web
from edimatch.operators import joins, transforms


def test_strict_parsing(spark):
    rows = [("2024-02-29", "12", "1.5"), ("2024-02-30", "12 ", "1.1234567891"), ("20240101", "1.0", "N/A"),
            ("01/02/2024", "-7", "-0.01"), (None, None, None), ("2024-1-01", "99999999999999999999", "1e3")]
    d = spark.createDataFrame(rows, "d string, n string, m string")
    out = d.select(parsing.parse_date("d").alias("d"), parsing.parse_long("n").alias("n"),
                   parsing.parse_money("m").cast("string").alias("m"),
                   parsing.fails("d", "date").alias("fd")).collect()
    assert out[0].d == dt.date(2024, 2, 29) and out[0].n == 12 and out[0].m == "1.500000000"
    assert out[1].d is None and out[1].n is None and out[1].m is None and out[1].fd is True
    assert out[2].d is None and out[2].n is None and out[2].m is None
    assert out[3].n == -7 and out[3].m == "-0.010000000"
    assert out[4].fd is False
    assert out[5].d is None and out[5].n is None and out[5].m is None


def test_unicode_trim_and_name_normalization(spark):
    # Names made up for the test, padded with tabs and no-break spaces.
    d = spark.createDataFrame([("\u00a0 Acme\tFoods \u2003",), ("\t",), (None,)], "s string")
    out = d.select(text.trim_unicode("s").alias("t"), text.normalize_name("s").alias("n")).collect()
    assert out[0].t == "Acme\tFoods" and out[0].n == "acme foods"
    assert out[1].t == "" and out[2].t is None


def test_surrogate_key(spark):
    import hashlib

    d = spark.createDataFrame([("PO-3", "2", "00012345600012"), ("PO-3", None, None)], "po string, line string, gtin string")
    out = d.select(keys.surrogate_key(["po", "line", "gtin"]).alias("k")).collect()
    missing = keys.NULL_SENTINEL
    assert out[0].k == hashlib.md5(b"PO-3-2-00012345600012").hexdigest()
    assert out[1].k == hashlib.md5(f"PO-3-{missing}-{missing}".encode()).hexdigest()


def test_safe_arithmetic_and_width_bucket(spark):
    # Ordered, shipped and returned units of a line.
    d = spark.createDataFrame([(None, 48, 6), (30, 0, None), (0, 12, 3)], "ordered long, shipped long, returned long")
    out = d.select(arithmetic.safe_add(["ordered", "shipped", "returned"]).alias("s"),
                   arithmetic.safe_subtract(["ordered", "shipped", "returned"]).alias("d"),
                   arithmetic.safe_divide("ordered", "shipped").alias("r")).collect()
    assert [(r.s, r.d, r.r) for r in out] == [(54, -54, None), (30, 30, None), (15, -15, 0.0)]
    # Five bands of 30 between 0 and 150; below and from the upper end on lie outside.
    w = spark.createDataFrame([(v,) for v in (-0.5, 0.0, 29.9, 30.0, 149.0, 150.0)], "v double")
    assert [r[0] for r in w.select(arithmetic.width_bucket("v", 0, 150, 5)).collect()] == [0, 1, 1, 2, 5, 6]


def test_haversine_along_great_circles(spark):
    # A quarter of the equator, from a pole to the equator, and half way round the globe.
    points = [(0.0, 0.0, 0.0, 90.0), (90.0, 0.0, 0.0, 15.0), (0.0, -90.0, 0.0, 90.0), (37.0, 5.0, 37.0, 5.0)]
    d = spark.createDataFrame(points, "a double, b double, c double, e double")
    place = [F.col(c) for c in "abce"]
    km = [r[0] for r in d.select(geo.haversine_distance(*place, "km")).collect()]
    assert km[0] == pytest.approx(km[1]) and km[2] == pytest.approx(2 * km[0]) and km[3] == 0
    assert km[0] == pytest.approx(10_007, rel=0.002)  # a metre was meant as this quarter's ten-millionth part
    miles = d.select(geo.haversine_distance(*place)).first()[0]
    assert km[0] / miles == pytest.approx(1.609, rel=0.001)
    with pytest.raises(ValueError):
        geo.haversine_distance(*place, "nm")


def test_url_splitting(spark):
    # Addresses made up for the test.
    urls = [("https://gw.example:8443/in/850/f.csv?sender=123&doc=850#top",),
            ("android-app://com.example.app/path",), ("sftp://h.example/p/q",), ("example.com",),
            ("example.com?x=1",), ("http://h.example/?xsender=9",), (None,)]
    d = spark.createDataFrame(urls, "u string")
    out = d.select(web.url_host(F.col("u")).alias("h"), web.url_path(F.col("u")).alias("p"),
                   web.url_parameter(F.col("u"), "sender").alias("s")).collect()
    assert (out[0].h, out[0].p, out[0].s) == ("gw.example:8443", "in/850/f.csv", "123")
    assert out[1].h == "com.example.app"
    assert (out[2].h, out[2].p) == ("sftp:", "/h.example/p/q")
    assert (out[3].h, out[3].p) == ("example.com", "example.com")
    assert (out[4].h, out[4].p, out[4].s) == ("example.com", "", None)
    assert out[5].s == "9"
    assert (out[6].h, out[6].p, out[6].s) == (None, None, None)


def test_gtin_validation(spark):
    d = spark.createDataFrame([("00012345600012",), ("00012345600013",), ("12345",), ("0001234560001A",),
                               ("00012345600012\n",)], "g string")
    out = [r[0] for r in d.select(gtin.gtin_problem(F.col("g"))).collect()]
    assert out == [None, "check_digit", "format", "format", "format"]


def test_deduplicate_keeps_the_latest_load_and_null_keys(spark):
    rows = [("PO-7", 40, 11), ("PO-7", 55, 19), ("PO-7", 48, 14), ("PO-8", 9, 3), (None, 6, 2), (None, 5, 1)]
    d = spark.createDataFrame(rows, "po_number string, item_qty long, file_id long")
    out = transforms.deduplicate(d, ["po_number"], [F.col("file_id").desc()]).collect()
    assert {r.po_number: r.item_qty for r in out} == {"PO-7": 55, "PO-8": 9, None: 6}


def test_latest_per_key_is_order_independent(spark):
    rows = [("k", 2, "x"), ("k", 2, "y"), ("k", 1, "z"), (None, 1, "n")]
    d = spark.createDataFrame(rows, "key string, ts long, v string")
    a = transforms.latest_per_key(d, ["key"], ["ts", "v"]).collect()
    b = transforms.latest_per_key(d.orderBy(F.desc("v")).repartition(3), ["key"], ["ts", "v"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert {r.key: r.v for r in a}["k"] == "y"


def test_pivot_fills_empty_cells_with_else_value(spark):
    rows = [("DC north", "850"), ("DC north", "856"), ("DC north", "856"), ("DC south", "810 (credit)")]
    d = spark.createDataFrame(rows, "location string, doc_type string")
    out = {r["location"]: r.asDict() for r in transforms.pivot(d, ["location"], "doc_type", slug_names=True).collect()}
    name = transforms.slugify("810 (credit)")
    assert name.isidentifier()
    assert [out["DC north"][c] for c in (transforms.slugify("850"), transforms.slugify("856"), name)] == [1, 2, 0]
    assert [out["DC south"][c] for c in (transforms.slugify("850"), transforms.slugify("856"), name)] == [0, 0, 1]


def test_unpivot_keeps_nulls_and_spells_booleans(spark):
    d = spark.createDataFrame([("B-5", "2024-05-02", None, True), ("B-6", None, "2024-05-09", False)],
                              "bol string, ship_date string, delivery_date string, is_split boolean")
    out = transforms.unpivot(d, exclude=["bol"], remove=["ship_date"]).collect()
    assert sorted((r.bol, r.field_name, r.value) for r in out if r.value) == [
        ("B-5", "is_split", "true"), ("B-6", "delivery_date", "2024-05-09"), ("B-6", "is_split", "false")]
    assert [(r.bol, r.field_name) for r in out if r.value is None] == [("B-5", "delivery_date")]


def test_union_relations_superset_and_first_seen_type(spark):
    notices = spark.createDataFrame([("PO-1", "12 cs", 4)], "po_number string, item_qty string, pallets long")
    invoices = spark.createDataFrame([("PO-2", 30, "Vendor A")], "po_number string, ITEM_QTY long, vendor string")
    out = transforms.union_relations({"notices": notices, "invoices": invoices})
    assert out.columns == ["_source_relation", "po_number", "item_qty", "pallets", "vendor"]
    assert dict(out.dtypes)["item_qty"] == "string"
    assert {tuple(r) for r in out.collect()} == {
        ("notices", "PO-1", "12 cs", 4, None), ("invoices", "PO-2", "30", None, "Vendor A")}
    with pytest.raises(ValueError):
        transforms.union_relations({"notices": notices}, include=["po_number"], exclude=["pallets"])


def test_select_except_blank_to_null_and_column_values(spark):
    d = spark.createDataFrame([("V-1", "", 7), ("V-2", "\t", 8)], "Vendor string, allowance string, lines long")
    assert transforms.select_except(d, ["VENDOR"]).columns == ["allowance", "lines"]
    assert [r.allowance for r in transforms.blank_to_null(d).collect()] == [None, "\t"]
    v = spark.createDataFrame([(c,) for c in ["EA"] * 2 + ["CS"] * 5 + ["PK"]], "uom string")
    assert [(r.uom, r.n_rows) for r in transforms.column_values(v, "uom", max_records=2).collect()] == [("CS", 5), ("EA", 2)]


def test_column_values_rank_by_any_aggregate(spark):
    v = spark.createDataFrame([("CS", 3), ("CS", 4), ("EA", 90), ("PL", None)], "uom string, qty long")
    ranked = transforms.column_values(v, "uom", rank_by=F.max("qty")).collect()
    assert [(r.uom, r.n_rows) for r in ranked] == [("EA", 1), ("CS", 2), ("PL", 1)]


def test_series_and_date_spine(spark):
    assert [r[0] for r in transforms.generate_series(spark, 37).collect()] == list(range(1, 38))
    with pytest.raises(ValueError):
        transforms.generate_series(spark, 0)
    days = transforms.date_spine(spark, "day", dt.date(2024, 2, 26), dt.date(2024, 3, 3)).collect()
    assert len(days) == 6 and days[-1][0] == dt.date(2024, 3, 2)
    months = transforms.date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 4, 1)).collect()
    assert [r[0] for r in months] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    quarters = transforms.date_spine(spark, "quarter", dt.date(2024, 2, 10), dt.date(2024, 12, 1)).collect()
    assert [r.date_quarter for r in quarters] == [dt.date(2024, 2, 10), dt.date(2024, 5, 10), dt.date(2024, 8, 10)]
    hours = transforms.date_spine(spark, "hour", dt.date(2024, 2, 28), dt.date(2024, 3, 1))
    assert hours.distinct().count() == 48
    crossed = transforms.date_spine(spark, "month", dt.date(2024, 1, 15), dt.date(2024, 3, 20)).collect()
    assert [r[0] for r in crossed] == [dt.date(2024, 1, 15), dt.date(2024, 2, 15)]


def test_quality_report_statuses_fused_rules_and_stored_failures(spark, tmp_path):
    from edimatch.operators import checks
    from edimatch.operators.report import Rule, quality_report

    t = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c")], "id long, name string")
    other = spark.createDataFrame([(1,), (2,)], "id long")
    rules = [
        Rule("t", "not_null_id", predicate=F.col("id").isNull()),
        Rule("t", "not_null_name", predicate=F.col("name").isNull(), warn_if=lambda n: n > 0,
             error_if=lambda n: n > 5),
        Rule("t", "unique_id", violations=lambda df: checks.check_unique(df, "id"), store_failures=True),
        Rule("t", "rows_vs_other", violations=lambda df: checks.check_equal_rowcount(df, other),
             failures_column="diff_count"),
        Rule("other", "positive", predicate=F.col("id") <= 0),
    ]
    out = {(r.table_name, r.rule): (r.failures, r.status)
           for r in quality_report({"t": t, "other": other}, rules, str(tmp_path)).collect()}
    assert out == {("t", "not_null_id"): (1, "error"), ("t", "not_null_name"): (1, "warn"),
                   ("t", "unique_id"): (1, "error"), ("t", "rows_vs_other"): (2, "error"),
                   ("other", "positive"): (0, "pass")}
    assert spark.read.parquet(str(tmp_path / "t" / "unique_id")).count() == 1


def test_otif_and_discrepancy_rates_by_slice(spark):
    from edimatch.plans import kpis

    otif = spark.createDataFrame(
        [("P1", "D1", True), ("P1", "D1", None), ("P2", "D1", False), ("P3", "D2", True)],
        "po_number string, ship_to_duns string, is_otif boolean")
    by_order = {r.ship_to_duns: (r.total, r.otif) for r in kpis.otif_rate(otif, "order", ["ship_to_duns"]).collect()}
    assert by_order == {"D1": (2, 1), "D2": (1, 1)}
    by_line = kpis.otif_rate(otif, "line").first()
    assert (by_line.total, by_line.otif) == (4, 2)
    tw = spark.createDataFrame([("V", True, False), ("V", None, True), ("W", False, False)],
                               "vendor_name string, has_price_discrepancy boolean, has_qty_discrepancy boolean")
    rates = {r.vendor_name: r.any_discrepancy_lines for r in kpis.invoice_discrepancy_rate(tw, ["vendor_name"]).collect()}
    assert rates == {"V": 2, "W": 0}


def test_enrichment_helpers_add_one_column(spark):
    from edimatch.operators import enrich

    d = spark.createDataFrame([(1, None, 0.0, 0.0, 0.0, 90.0, "https://h.example/p?id=7")],
                              "a long, b long, la double, lo double, lb double, lob double, u string")
    out = enrich.add_url_parameter(enrich.add_url_path(enrich.add_url_host(
        enrich.add_distance(enrich.add_width_bucket(enrich.add_safe_ratio(enrich.add_safe_difference(
            enrich.add_safe_sum(enrich.add_surrogate_key(d, ["a", "b"], "k"), ["a", "b"], "s"),
            ["a", "b"], "d"), "a", "b", "r"), "a", 0, 10, 5, "w"), "la", "lo", "lb", "lob", "km", "km"),
        "u", "host"), "u", "path"), "u", "id", "param").first()
    assert (out.s, out.d, out.r, out.w, round(out.km, -2), out.host, out.path, out.param) == (
        1, 1, None, 1, 10000, "h.example", "p", "7")
    assert len(out.k) == 32


def test_left_join_shares_a_crowded_right_key_among_tasks(spark):
    left = spark.createDataFrame([("hot", 1), ("hot", 2), ("warm", 3), ("none", 4), (None, 5)], "k string, l int")
    right = spark.range(4000).select(F.when(F.col("id") < 3900, "hot").when(F.col("id") < 3902, "warm")
                                     .when(F.col("id") < 3950, "unasked").alias("k"), (F.col("id") % 1300).alias("r"))
    spread = joins.spread_left_join(left, right, ["k"], rows_per_share=500, measured_from_bytes=0)
    usual = left.join(right, "k", "left")
    assert spread.columns == usual.columns
    assert spread.exceptAll(usual).isEmpty() and usual.exceptAll(spread).isEmpty()
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        tasks = spread.filter("l = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(merging)
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 3900 / 2


@pytest.mark.parametrize("groups", [1, 1 << 14])
def test_crowded_keys_are_found_among_groups_of_keys(spark, monkeypatch, groups):
    monkeypatch.setattr(joins, "KEY_GROUPS", groups)
    d = spark.range(3000).selectExpr("CASE WHEN id < 1200 THEN 'hot' WHEN id < 1900 THEN 'warm' WHEN id > 2500 THEN CAST(id AS string) END AS k")
    assert [(r.k, r._shares) for r in joins._crowded_keys(d, ["k"], 1000).collect()] == [("hot", 2)]
    assert joins._crowded_keys(d, ["k"], 1200) is None
