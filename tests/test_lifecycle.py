"""Landing, merging, streaming restarts, clustering and approximate statistics."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from builders import raw_rows, write_tables
from conftest import tables_dir
from edimatch import schemas
from edimatch.jobs import documents, scorecards
from edimatch.sources import landing
from edimatch.streaming import jobs as streams


def test_csv_landing_binds_by_header_keeps_text_and_is_idempotent(spark, tmp_path):
    # A landed file made up for the test, with its columns in a different order.
    landed = tmp_path / "landing"
    landed.mkdir()
    header = list(reversed(schemas.ORDER_COLUMNS))
    values = {"po_number": "PO-007", "line_number": "1", "upc_gtin": "00012345600012", "ship_to_duns": "007654321",
              "item_qty": "010", "ship_to_name": "  Dock 7 "}
    (landed / "f1.CSV").write_text(",".join(header) + "\n" + ",".join(values.get(c, "") for c in header) + "\n")
    manifest = spark.createDataFrame([(11, "inbound/850/f1.CSV")], "file_id long, file_name string")
    raw_path = str(tmp_path / "raw")
    loaded_at = dt.datetime(2024, 5, 1, 12, 0)
    for _ in range(2):
        landing.load_files(spark, str(landed), schemas.ORDERS, manifest.withColumn(
            "file_name", F.lit("f1.CSV")), raw_path, loaded_at)
    rows = spark.read.parquet(raw_path).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.po_number, r.ship_to_duns, r.item_qty, r.ship_to_name, r._file_id) == (
        "PO-007", "007654321", "010", "  Dock 7 ", 11)


def test_landed_files_keep_every_row_whatever_their_header_and_folder(spark, tmp_path):
    # Landed files made up for the test: an extra column, a line break and quotes inside a value, equal file names.
    cols = list(schemas.ORDER_COLUMNS)
    for folder, po, extra in (("north", "PO-N", []), ("south", "PO-S", ["colour code"]), ("spare [1]", "PO-X", [])):
        (tmp_path / folder).mkdir()
        values = {"po_number": po, "line_number": "1", "product_desc": '"Pallet ""A""\nwrapped"', "colour code": "red"}
        (tmp_path / folder / "day 1.csv").write_text(
            ",".join(extra + cols) + "\n" + ",".join(values.get(c, "") for c in extra + cols) + "\n")
    manifest = spark.createDataFrame([(1, "north/day 1.csv"), (2, "/south/day 1.csv"), (9, "south/day 1.csv")],
                                     "file_id long, file_name string")
    path = str(tmp_path / "*" / "*.csv")
    for _ in range(2):
        raw = landing.load_files(spark, path, schemas.ORDERS, manifest, str(tmp_path / "raw"))
        rows = {r.po_number: r for r in raw.collect()}
        assert raw.count() == 3 and {r.product_desc for r in rows.values()} == {'Pallet "A"\nwrapped'}
        assert (rows["PO-N"]._file_id, rows["PO-S"]._file_id) == (1, 2) and rows["PO-X"]._file_id < 0
    differing = landing.header_differences(spark, path, schemas.ORDERS).collect()
    assert [(r.missing_columns, r.extra_columns) for r in differing] == [([], ["colour code"])]


def test_latest_lines_laws(spark, tmp_path):
    older = dict(po_number="P", line_number="1", item_qty="5")
    newer = dict(po_number="P", line_number="1", item_qty="7")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = raw_rows(schemas.ORDERS, [older], 1, t1) + raw_rows(schemas.ORDERS, [newer], 2, t2)
    folder = write_tables(spark, {schemas.ORDERS: rows})
    first = documents.latest_po_lines(spark, folder, out_dir=str(tmp_path / "v1"))
    assert [r.item_qty for r in first.collect()] == ["7"]
    again = documents.latest_po_lines(spark, folder, current_path=str(tmp_path / "v1"), out_dir=str(tmp_path / "v2"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    stale = write_tables(spark, {schemas.ORDERS: raw_rows(schemas.ORDERS, [older], 1, t1)})
    kept = documents.latest_po_lines(spark, stale, current_path=str(tmp_path / "v2"), out_dir=str(tmp_path / "v3"))
    assert [r.item_qty for r in kept.collect()] == ["7"]


def test_history_takes_in_versions_that_arrive_late(spark, tmp_path):
    out, day = str(tmp_path / "history"), lambda n: dt.datetime(2024, 1, n)
    line = lambda qty: dict(po_number="P", line_number="1", item_qty=qty)
    first = write_tables(spark, {schemas.ORDERS: raw_rows(schemas.ORDERS, [line("5")], 1, day(1)) + raw_rows(schemas.ORDERS, [line("5")], 3, day(3))})
    found = lambda folder: [(r.version, r.item_qty, r.valid_from, r.valid_to, r.changed_columns) for r in
                            documents.order_line_history(spark, folder, out_dir=out).orderBy("version").collect()]
    assert found(first) == [(1, "5", day(1), None, [])]
    late = write_tables(spark, {schemas.ORDERS: raw_rows(schemas.ORDERS, [line("7")], 2, day(2))})
    versions = [(1, "5", day(1), day(2), []), (2, "7", day(2), day(3), ["item_qty"]), (3, "5", day(3), None, ["item_qty"])]
    assert found(late) == versions
    assert found(late) == versions


def _land_in_parts(spark, src: str, dst, parts: int) -> dict[str, str]:
    """Write each raw table as several files cut by load time, as if landed one after another."""
    for table in streams.TABLES:
        df = spark.read.parquet(f"{src}/{table}.parquet")
        cuts = df.select(F.unix_micros("_loaded_at").alias("t")).approxQuantile(
            "t", [i / parts for i in range(1, parts)], 0.0)
        edges = [float("-inf"), *cuts, float("inf")]
        for i in range(parts):
            t = F.unix_micros("_loaded_at")
            piece_dir = f"{dst}/_pieces/{table}.{i}"
            df.filter((t > edges[i]) & (t <= edges[i + 1])).coalesce(1).write.parquet(piece_dir)
            for name in os.listdir(piece_dir):
                if name.endswith(".parquet"):
                    os.link(os.path.join(piece_dir, name), os.path.join(dst, f"{table}.{i}.parquet"))
    return {t: f"{t}.*.parquet" for t in streams.TABLES}


def test_partner_clusters_match_union_find(spark, sf001):
    got = {r.duns: (r.cluster_id, r.names) for r in documents.partner_name_clusters(spark, sf001).collect()}
    con = duckdb.connect()
    edges = con.execute(f"""
        SELECT DISTINCT duns, name FROM (
          SELECT ship_to_duns AS duns, lower(regexp_replace(regexp_replace(ship_to_name,
            '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '[\\s\\p{{Z}}]+', ' ', 'g')) AS name
          FROM '{sf001}/raw_850_purchase_orders.parquet'
          UNION ALL
          SELECT duns, lower(regexp_replace(regexp_replace(partner_name,
            '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '[\\s\\p{{Z}}]+', ' ', 'g'))
          FROM '{sf001}/trading_partners.parquet')
        WHERE duns IS NOT NULL AND name IS NOT NULL AND name <> ''""").fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, n in edges:
        a, b = find("d:" + d), find("n:" + n)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for d, _ in edges:
        members.setdefault(find("d:" + d), []).append(d)
    expected = {}
    for ds in members.values():
        for d in ds:
            expected[d] = min(ds)
    names = {}
    for d, _ in edges:
        names[d] = names.get(d, 0) + 1
    assert {d: c for d, (c, _) in got.items()} == expected
    assert {d: n for d, (_, n) in got.items()} == names


def test_approx_distinct_gtins_within_bounds(spark, sf01):
    got = {r.ship_to_duns: r.approx_distinct_gtins
           for r in scorecards.approx_distinct_gtins_by_ship_to(spark, sf01).collect()}
    exact = {r[0]: r[1] for r in duckdb.connect().execute(
        f"SELECT ship_to_duns, count(DISTINCT upc_gtin) FROM '{sf01}/raw_850_purchase_orders.parquet' "
        "GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_column_profile_exact_fields(spark, sf01):
    got = {r.column_name: r for r in documents.column_profile(spark, sf01).collect()}
    con = duckdb.connect()
    for c in schemas.ORDER_COLUMNS:
        n, nulls, lo, hi, minv, maxv, distinct = con.execute(
            f"SELECT count(*), count(*) - count({c}), min(length({c})), max(length({c})), min({c}), max({c}), "
            f"count(DISTINCT {c}) FROM '{sf01}/raw_850_purchase_orders.parquet'").fetchone()
        r = got[c]
        assert (r.rows, r.nulls, r.min_length, r.max_length, r.min_value, r.max_value) == (n, nulls, lo, hi, minv, maxv)
        assert abs(r.approx_distinct - distinct) <= 0.05 * distinct + 1


def test_missing_order_lines_long_gap_is_chunked(spark):
    rows = raw_rows(schemas.ORDERS, [dict(po_number="G", line_number="1"), dict(po_number="G", line_number="25003")])
    folder = write_tables(spark, {schemas.ORDERS: rows})
    out = documents.missing_order_lines(spark, folder)
    assert out.count() == 25001
    assert out.agg(F.min("missing_line_number"), F.max("missing_line_number")).first() == (2, 25002)


def test_late_delivery_model_learns_planted_signal_on_held_out_lines(spark):
    from edimatch.plans import risk

    # Lines made up for the test: one supplier's deliveries are always late.
    rows = []
    for i in range(600):
        slow = i % 3 == 0
        po = dt.date(2024, 1, 1) + dt.timedelta(days=i % 300)
        rows.append(("SLOW" if slow else f"S{i % 5}", f"DC{i % 4}", f"G{i % 7}", 10 + i % 50, po,
                     po + dt.timedelta(days=5), po + dt.timedelta(days=9), po + dt.timedelta(days=5),
                     1.0 if slow else float(i % 11 == 0)))
    schema = ("supplier_duns string, ship_to_duns string, upc_gtin string, ordered_qty long, po_date date, "
              "ship_date_requested date, delivery_date_requested date, actual_ship_date date, late double")
    lines = risk.features(spark.createDataFrame(rows, schema).withColumn("seen_on", F.col("actual_ship_date")))
    auc, n_train, n_test = risk.holdout_auc(lines, "2024-09-01")
    assert n_train > 0 and n_test > 0 and auc > 0.8
    scored = risk.score(risk.fit(lines), lines).select("supplier_duns", "late_risk", "risk_band").collect()
    slow = [r.late_risk for r in scored if r.supplier_duns == "SLOW"]
    fast = [r.late_risk for r in scored if r.supplier_duns != "SLOW"]
    assert min(slow) > max(fast) and all(0.0 <= r.late_risk <= 1.0 for r in scored)


def test_late_delivery_risk_scores_lines_in_a_session_that_made_an_observation(spark, sf001):
    seen = Observation()
    assert spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count() == seen.get["n"]
    rows = scorecards.late_delivery_risk(spark, sf001).collect()
    assert rows and all(0.0 <= r.late_risk <= 1.0 for r in rows)


def test_late_delivery_risk_scores_every_open_line(spark, sf001):
    out = scorecards.late_delivery_risk(spark, sf001)
    opened = duckdb.connect().execute(f"""
        SELECT count(*) FROM (SELECT DISTINCT po_number, line_number, upc_gtin FROM
          '{sf001}/raw_850_purchase_orders.parquet')""").fetchone()[0]
    rows = out.collect()
    assert 0 < len(rows) < opened
    assert all(r.late_risk is not None and 0.0 <= r.late_risk <= 1.0 for r in rows)


def test_csv_files_with_different_column_orders_land_in_one_read(spark, tmp_path):
    # Two landed files made up for the test, same columns in different orders.
    landed = tmp_path / "mixed"
    landed.mkdir()
    cols = list(schemas.SHIP_NOTICE_COLUMNS)
    rows = [{"bol_shipment_number": "B-1", "po_number": "P-1", "line_number": "1", "item_qty": "007"},
            {"bol_shipment_number": "B-2", "po_number": "P-2", "line_number": "2", "item_qty": "5",
             "pallet_case_qty": "3"}]
    for name, order, row in (("a.csv", cols, rows[0]), ("b.csv", list(reversed(cols)), rows[1])):
        (landed / name).write_text(",".join(order) + "\n" + ",".join(row.get(c, "") for c in order) + "\n")
    got = {r.bol_shipment_number: r for r in landing.read_landed_csv(spark, str(landed), schemas.SHIP_NOTICES).collect()}
    assert got["B-1"].item_qty == "007" and got["B-1"].pallet_case_qty is None
    assert (got["B-2"].po_number, got["B-2"].line_number, got["B-2"].pallet_case_qty) == ("P-2", "2", "3")


def test_tables_are_united_across_databases(spark, tmp_path):
    from edimatch.sources import catalog

    for i, table in enumerate(["arch_2023.orders", "arch_2024.orders", "arch_2024.orders_tmp", "archived.orders"]):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
        spark.range(i, i + 1).write.parquet(f"{tmp_path}/{i}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{tmp_path}/{i}'")
    spark.range(9).createOrReplaceTempView("orders_view")
    found = catalog.union_across_databases(spark, "ARCH_%", "orders%", "%_tmp").collect()
    assert {(r._source_relation, r.id) for r in found} == {("arch_2023.orders", 0), ("arch_2024.orders", 1)}
    with pytest.raises(ValueError):
        catalog.union_across_databases(spark, "none_%", "orders%")


def test_union_by_pattern_finds_tables_by_name(spark):
    from edimatch.sources import catalog

    for name, qty in (("asn_dc_north", 12), ("ASN_DC_SOUTH", 7), ("asn_archive", 99)):
        spark.createDataFrame([(f"PO-{qty}", qty)], "po_number string, item_qty long").createOrReplaceTempView(name)
    assert catalog.tables_like(spark, "ASN_DC%") == ["asn_dc_north", "asn_dc_south"]
    out = catalog.union_by_pattern(spark, "asn%", exclude="%archive")
    assert {(r._source_relation, r.item_qty) for r in out.collect()} == {("asn_dc_north", 12), ("asn_dc_south", 7)}
    assert catalog.like_to_regex("raw_8%").match("RAW_850_x") and not catalog.like_to_regex("raw_8%").match("rawX8")


def test_csv_landing_stream_appends_each_file_once(spark, tmp_path):
    from edimatch.streaming import jobs as stream_jobs

    # Landed files and manifest made up for the test.
    landed = tmp_path / "inbound" / "810"
    landed.mkdir(parents=True)
    cols = list(schemas.INVOICE_COLUMNS)
    manifest = spark.createDataFrame([(21, "inbound/810/x1.csv"), (22, "inbound/810/x2.csv")],
                                     "file_id long, file_name string")
    (landed / "x1.csv").write_text(",".join(cols) + "\n" + ",".join("I-1" if c == "invoice_number" else ""
                                                                   for c in cols) + "\n")
    raw_dir, ck = str(tmp_path / "raw"), str(tmp_path / "ck")
    stream_jobs.sync_landing(spark, str(landed), "810", raw_dir, ck, manifest)
    (landed / "x2.csv").write_text(",".join(reversed(cols)) + "\n" + ",".join(
        "I-2" if c == "invoice_number" else "" for c in reversed(cols)) + "\n")
    stream_jobs.sync_landing(spark, str(landed), "810", raw_dir, ck, manifest)
    stream_jobs.sync_landing(spark, str(landed), "810", raw_dir, ck, manifest)
    got = sorted((r.invoice_number, r._file_id) for r in spark.read.parquet(raw_dir).collect())
    assert got == [("I-1", 21), ("I-2", 22)]
    assert spark.read.parquet(raw_dir).count() == 2


def test_late_delivery_model_ranks_later_orders_better_than_chance(spark, sf01):
    from edimatch.plans import risk
    from edimatch.plans.model import Reconciliation
    from edimatch.sources import tables as T

    model = Reconciliation.from_tables(spark, sf01)
    train = risk.training_lines(model.shipment_match, T.read_catalog(spark, sf01)).cache()
    auc, n_train, n_test = risk.holdout_auc(train, "2025-07-01")
    waiting_auc, _, n_waiting = risk.holdout_auc(train, "2025-07-01", "has_shipped = 0")
    train.unpersist()
    print(f"AUC on later orders: {auc:.3f}, before they left {waiting_auc:.3f}")
    assert n_train > 1000 and n_test > 1000 and n_waiting > 1000
    assert auc > 0.6
    assert waiting_auc > 0.5
    # A line that waits long past its dates is riskier than the same line in time.
    model_now = risk.fit(train)
    scored = [risk.score(model_now, risk.open_lines(model.shipment_match, T.read_catalog(spark, sf01), day)).agg(
        F.avg("late_risk")).first()[0] for day in (dt.date(2024, 1, 1), dt.date(2026, 2, 19))]
    assert scored[0] < 0.5 < scored[1]


def _as_part_files(spark, tables_dir, table, folder, newest_first=True):
    """The table as a folder of three part files with load times in the given order."""
    rows = spark.read.parquet(f"{tables_dir}/{table}.parquet").orderBy(F.col("_loaded_at").desc() if newest_first else "_loaded_at")
    rows.repartitionByRange(3, F.col("_loaded_at").desc()).write.parquet(f"{folder}/{table}.parquet")


def test_streams_read_tables_stored_as_folders_and_lose_no_late_file(spark, odd, tmp_path):
    from edimatch.streaming import jobs as stream_jobs

    for table in stream_jobs.TABLES:
        _as_part_files(spark, odd, table, tmp_path)
    notices = spark.read.parquet(f"{odd}/{schemas.SHIP_NOTICES}.parquet")
    out = str(tmp_path / "distinct")
    for _ in range(2):  # the second call resumes and finds nothing new
        got = stream_jobs.stream_dedup_ship_notices(spark, str(tmp_path), out, max_files_per_trigger=1)
        assert got.count() == notices.distinct().count()
    assert got.exceptAll(notices.distinct()).count() == 0
    landed = stream_jobs.sync_landing_stream(spark, str(tmp_path), str(tmp_path / "landed"))
    assert landed.filter("doc_type = '856'").count() == notices.count()
    hourly = stream_jobs.stream_hourly_landing_counts(spark, str(tmp_path), str(tmp_path / "hourly"))
    assert hourly.filter("doc_type = '856'").agg(F.sum("rows")).first()[0] == notices.count()


@pytest.mark.parametrize("order", ["falling", "rising"])
def test_long_chains_of_linked_nodes_take_few_rounds(spark, order):
    from edimatch.operators.graph import connected_components

    chain = [0, *range(1000, 0, -1)] if order == "falling" else list(range(1001))
    rounds = []
    found = connected_components(spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long"), "a", "b", rounds.append)
    assert found.filter("component = 0").count() == found.count() == 1001
    assert len(rounds) < 20
