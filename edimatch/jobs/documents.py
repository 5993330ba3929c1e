"""Jobs on the document lifecycle: loading, re-deliveries, latest versions and validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.functions import gtin, parsing
from edimatch.functions.arithmetic import exact_total
from edimatch.functions.text import trim_unicode
from edimatch.operators import graph, transforms
from edimatch.plans import kpis, staging
from edimatch.plans.matching import LINE_KEY
from edimatch.sources import archive, catalog, landing, sinks, tables

# A ship notice or invoice is late when it lands more than this many days after its business date.
LATE_AFTER_DAYS = 7
# Delivered goods count as unbilled when no invoice names them this many days later, seen from this day.
UNBILLED_AFTER_DAYS = 30
UNBILLED_AS_OF = "2026-01-15"
# Size of the distinct-count sketches of the column profile: 2^14 registers.
SKETCH_BITS = 14
# Rows of the archive are told apart by this much of their SHA-256, as bytes.
DIGEST_BYTES = 16
# Longest run of line numbers generated in one array when filling gaps.
GAP_CHUNK = 10_000


# What identifies a line across the versions of its document.
VERSION_KEYS = {
    schemas.ORDERS: ["po_number", "line_number"],
    schemas.SHIP_NOTICES: ["bol_shipment_number", "line_number"],
    schemas.INVOICES: ["invoice_number", "line_number"],
}


def _utc_day(timestamp: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(timestamp)) / 86400).cast("int"))


def _per_file_counts(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [df.groupBy(F.col("_file_id").alias("file_id")).agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"))
        .withColumn("doc_type", F.lit(schemas.DOC_TYPE_OF_TABLE[t]))
        for t, df in raw.items()]
    return reduce(DataFrame.unionByName, parts)


def load_raw_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the contents of landed files to the raw tables of their type, each file once.

    Returns per loaded file its rows in the raw table, load times, and whether the
    manifest lists it. Running again loads only files that came in since. CSV files
    themselves are loaded with :func:`edimatch.sources.landing.load_files`.
    """
    folder = sinks.progress_folder(spark, "raw", tables_dir, list(schemas.DOCUMENT_COLUMNS), out_dir)
    raw = {table: landing.append_new_files(rows, table, f"{folder}/{table}")
           for table, rows in tables.read_raw_documents(spark, tables_dir).items()}
    counts = _per_file_counts(raw)
    manifest = tables.read_landed_files(spark, tables_dir) \
        .select(F.col("file_id").alias("_mid"), F.col("doc_type").alias("_mtype")).distinct()
    joined = counts.join(manifest, (counts["file_id"] == manifest["_mid"])
                         & (counts["doc_type"] == manifest["_mtype"]), "left")
    return joined.select("doc_type", "file_id", "loaded_rows", "first_loaded_at", "last_loaded_at",
                         F.col("_mid").isNotNull().alias("in_manifest"))


def reconcile_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's declared line count against the rows actually loaded."""
    counts = _per_file_counts(tables.read_raw_documents(spark, tables_dir)) \
        .select(F.col("file_id").alias("_fid"), F.col("doc_type").alias("_dtype"), "loaded_rows")
    files = tables.read_landed_files(spark, tables_dir)
    joined = files.join(counts, (files["file_id"] == counts["_fid"])
                        & (files["doc_type"] == counts["_dtype"]), "left")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long")
    declared = F.col("control_line_count")
    status = (F.when(loaded == 0, F.lit("not_loaded"))
              .when(declared.isNull(), F.lit("unknown_count"))
              .when(declared != loaded, F.lit("count_mismatch"))
              .otherwise(F.lit("ok")))
    return joined.select("file_id", "doc_type", "file_name", "control_line_count",
                         loaded.alias("loaded_rows"), status.alias("status"))


def redelivered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents delivered in more than one file, telling plain re-sends from revisions.

    Documents in several files are found from their numbers and file ids alone;
    only their lines are then compared. A document is revised when some distinct
    line (all document columns) is missing from one of its files: each distinct
    line counts the files carrying it, and that count is compared with the
    document's file count. Lines are compared by a digest of all their columns,
    so their text is neither shuffled nor sorted.
    """
    parts = []
    for table, df in tables.read_raw_documents(spark, tables_dir).items():
        number = schemas.DOCUMENT_NUMBER[table]
        rows = df.filter(F.col(number).isNotNull()).withColumn("document_number", F.col(number))
        repeated = rows.groupBy("document_number").agg(
            F.count_distinct("_file_id").alias("files"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at")).filter(F.col("files") > 1)
        content = F.unhex(F.sha2(F.to_json(F.array(*schemas.DOCUMENT_COLUMNS[table])), 256))
        lines = rows.select("document_number", content.alias("_line"), "_file_id")
        fewest = lines.join(repeated.hint("merge"), "document_number", "left_semi").distinct() \
            .groupBy("document_number", "_line").agg(F.count(F.lit(1)).alias("_carried_by")) \
            .groupBy("document_number").agg(F.min("_carried_by").alias("_min_carried"))
        parts.append(repeated.join(fewest, "document_number").select(
            F.lit(schemas.DOC_TYPE_OF_TABLE[table]).alias("doc_type"), "document_number", "files", "first_loaded_at",
            "last_loaded_at", (F.col("_min_carried") < F.col("files")).alias("revised")))
    return reduce(DataFrame.unionByName, parts)


def latest_lines(raw: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Latest version per key: greatest _loaded_at, then _file_id, then document columns as text."""
    order = ["_loaded_at", "_file_id", *schemas.DOCUMENT_COLUMNS[table]]
    keyed = raw.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return transforms.latest_per_key(keyed, keys, order)


def merge_latest(spark: SparkSession, updates: DataFrame, table: str, keys: list[str],
                 current_path: str | None, out_path: str) -> DataFrame:
    """Upsert ``updates`` into the stored table at ``current_path`` and store it at ``out_path``.

    Existing and incoming rows compete under the same latest-version rule, so
    new keys are inserted, a key is replaced only by a newer version, and merging
    the same input again leaves the table unchanged.
    """
    combined = updates
    if current_path is not None and sinks.current_version(spark, current_path):
        combined = sinks.read_current(spark, current_path).unionByName(updates)
    return sinks.publish(latest_lines(combined, table, keys), out_path)


def _latest_job(spark: SparkSession, tables_dir: str, table: str, current_path: str | None,
                out_dir: str | None) -> DataFrame:
    """Merge the raw table into the current table: by default the one that the last run stored."""
    out = sinks.progress_folder(spark, f"current-{schemas.DOC_TYPE_OF_TABLE[table]}", tables_dir, [table], out_dir)
    raw = tables.read_table(spark, tables_dir, table)
    return merge_latest(spark, raw, table, VERSION_KEYS[table], current_path or out, out)


def latest_po_lines(spark: SparkSession, tables_dir: str, current_path: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Current order-line table: the latest version of each (po_number, line_number)."""
    return _latest_job(spark, tables_dir, schemas.ORDERS, current_path, out_dir)


def latest_asn_lines(spark: SparkSession, tables_dir: str, current_path: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Current ship-notice table: the latest version of each (bol_shipment_number, line_number)."""
    return _latest_job(spark, tables_dir, schemas.SHIP_NOTICES, current_path, out_dir)


def latest_invoice_lines(spark: SparkSession, tables_dir: str, current_path: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Current invoice table: the latest version of each (invoice_number, line_number)."""
    return _latest_job(spark, tables_dir, schemas.INVOICES, current_path, out_dir)


def versions_of_lines(seen: DataFrame) -> DataFrame:
    """The versions of each order line, from the line that was current at each of its load times.

    A version lasts until the next one applies. Loads that repeat the values before them add no
    version; values that change and change back make three.
    """
    values = [c for c in schemas.DOCUMENT_COLUMNS[schemas.ORDERS] if c not in VERSION_KEYS[schemas.ORDERS]]
    by_time = Window.partitionBy(*VERSION_KEYS[schemas.ORDERS]).orderBy("_loaded_at")
    before = seen.withColumn("_before", F.lag(F.struct(*values)).over(by_time))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]))
    first = F.col("_before").isNull()
    versions = before.withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(changed)) \
        .filter(first | (F.size("changed_columns") > 0))
    return versions.select(
        *VERSION_KEYS[schemas.ORDERS], F.row_number().over(by_time).cast("long").alias("version"), F.col("_loaded_at").alias("valid_from"),
        F.lead("_loaded_at").over(by_time).alias("valid_to"), "changed_columns", *values)


def order_line_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored history of order lines: every version the buyer sent, when it applied, and what changed.

    Beside it lies the current line at each load time. New loads are merged into that table first, so
    an order that arrives late takes its place between the versions already known.
    """
    folder = sinks.progress_folder(spark, "order-line-history", tables_dir, [schemas.ORDERS], out_dir)
    keys = [*VERSION_KEYS[schemas.ORDERS], "_loaded_at"]
    seen = merge_latest(spark, tables.read_orders(spark, tables_dir), schemas.ORDERS, keys, f"{folder}/seen", f"{folder}/seen")
    return sinks.publish(versions_of_lines(seen), f"{folder}/history")


def order_line_ledger(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The stored ledger of current order lines: shipped, delivered and billed so far, and still open.

    The raw tables are read by their catalog names, which are first bound to ``tables_dir``.
    """
    catalog.register_table_folder(spark, tables_dir)
    current = {t: staging.STAGERS[t](latest_lines(spark.table(t), t, keys))
               for t, keys in VERSION_KEYS.items()}
    folder = sinks.result_folder(spark, "mart_order_line_ledger", tables_dir, mart_dir)
    return sinks.publish(kpis.order_line_ledger(*[current[t] for t in schemas.DOCUMENT_COLUMNS]), folder)


def late_arriving_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship notices and invoices that first landed more than seven days after their business date."""
    parts = []
    for table in (schemas.SHIP_NOTICES, schemas.INVOICES):
        df = tables.read_table(spark, tables_dir, table)
        number = schemas.DOCUMENT_NUMBER[table]
        docs = df.filter(F.col(number).isNotNull()).groupBy(F.col(number).alias("document_number")).agg(
            F.min(parsing.parse_date(schemas.BUSINESS_DATE[table])).alias("business_date"),
            F.min("_loaded_at").alias("first_loaded_at"))
        parts.append(docs.select(F.lit(schemas.DOC_TYPE_OF_TABLE[table]).alias("doc_type"), "*"))
    docs = reduce(DataFrame.unionByName, parts)
    days_late = F.datediff(_utc_day("first_loaded_at"), F.col("business_date")).cast("long")
    return docs.select("doc_type", "document_number", "business_date", "first_loaded_at",
                       days_late.alias("days_late")).filter(F.col("days_late") > LATE_AFTER_DAYS)


def missing_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line numbers absent from each order, between 1 and the order's highest line number.

    Works on the gaps between consecutive line numbers, so the output
    is generated only where numbers are missing; long gaps are cut into chunks so
    no single array grows with the gap.
    """
    o = tables.read_orders(spark, tables_dir)
    lines = o.select("po_number", parsing.parse_long("line_number").alias("n")) \
        .filter(F.col("po_number").isNotNull() & F.col("n").isNotNull())
    before = F.lag("n").over(Window.partitionBy("po_number").orderBy("n"))
    prev = F.coalesce(F.col("_prev"), F.lit(0).cast("long"))
    gaps = lines.withColumn("_prev", before).filter(F.col("n") >= 1).select("po_number", F.greatest(prev, F.lit(0).cast("long"))
                                                  .alias("lo"), F.col("n").alias("hi"))
    gaps = gaps.filter(F.col("hi") - F.col("lo") > 1) \
        .select("po_number", (F.col("lo") + 1).alias("first"), (F.col("hi") - 1).alias("last"))
    chunks = gaps.select("po_number", "first", "last", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("last") - F.col("first")) / GAP_CHUNK).cast("long")))
        .alias("chunk"))
    start = F.col("first") + F.col("chunk") * GAP_CHUNK
    end = F.least(F.col("last"), start + GAP_CHUNK - 1)
    return chunks.select("po_number", F.explode(F.sequence(start, end)).alias("missing_line_number"))


def unparseable_values(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Raw values that fail strict parsing, per table, column and value, with row counts.

    Each raw table is parsed once: its quarantined rows (raw row plus failing
    columns) are stored, and the report is aggregated from that stored, small
    quarantine rather than from the raw table again.
    """
    folder = sinks.result_folder(spark, "quarantine", tables_dir, quarantine_dir)
    parts = []
    for table, df in tables.read_raw_documents(spark, tables_dir).items():
        code = schemas.DOC_TYPE_OF_TABLE[table]
        stored = sinks.publish(staging.quarantine(df, table), f"{folder}/{code}")
        typed = list(schemas.TYPED_COLUMNS[table])
        values = F.create_map(*[x for c in typed for x in (F.lit(c), F.col(c))])
        failures = stored.select(values.alias("_values"), F.explode("failed_columns").alias("column_name"))
        parts.append(failures.groupBy("column_name", F.col("_values")[F.col("column_name")].alias("raw_value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(code).alias("doc_type"), "column_name", "raw_value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def invalid_gtins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GTINs on documents and in the catalog with a wrong length, non-digits or a bad check digit.

    Values are counted first (a partial aggregation), so validation runs once
    per distinct value rather than per row.
    """
    sources = [(t, tables.read_table(spark, tables_dir, t), "upc_gtin") for t in schemas.DOCUMENT_COLUMNS]
    sources.append((schemas.PRODUCT_CATALOG, tables.read_catalog(spark, tables_dir), "gtin"))
    parts = []
    for name, df, col in sources:
        counted = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("gtin")) \
            .agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counted.select(F.lit(name).alias("source"), "gtin",
                                    gtin.gtin_problem(F.col("gtin")).alias("reason"), "n_rows"))
    return reduce(DataFrame.unionByName, parts).filter(F.col("reason").isNotNull())


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every text column of the raw order table.

    The columns are unpivoted into (column_name, value) rows inside the scan's
    map stage and aggregated once per column, so each group carries one
    distinct-count sketch (standard error below 1%) instead of one wide buffer holding
    a sketch per column; the partial aggregation runs before any shuffle.
    """
    o = tables.read_orders(spark, tables_dir)
    cols = list(schemas.ORDER_COLUMNS)
    long_form = o.select(*cols).unpivot([], cols, "column_name", "value")
    v = F.col("value")
    profile = long_form.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(trim_unicode(v) == F.lit("")).alias("blanks"),
        F.min(F.char_length(v)).cast("long").alias("min_length"),
        F.max(F.char_length(v)).cast("long").alias("max_length"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.hll_sketch_estimate(F.hll_sketch_agg(v, SKETCH_BITS)).alias("approx_distinct"),
    )
    return profile.select("column_name", "rows", "nulls", "blanks", "min_length", "max_length",
                          "min_value", "max_value", "approx_distinct")


def partner_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group DUNS numbers linked through shared normalized names, transitively.

    Edges join a DUNS to a normalized name, from order lines and from master
    data; connected components of that graph are found by distributed label
    propagation (see :mod:`edimatch.operators.graph`).
    """
    from edimatch.functions.text import normalize_name

    orders = tables.read_orders(spark, tables_dir).select(
        F.col("ship_to_duns").alias("duns"), normalize_name(F.col("ship_to_name")).alias("name"))
    partners = tables.read_partners(spark, tables_dir).select(
        "duns", normalize_name(F.col("partner_name")).alias("name"))
    edges = orders.unionByName(partners).filter(
        F.col("duns").isNotNull() & F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    edges = edges.checkpoint()
    labels = graph.bipartite_components(edges, "duns", "name")
    names = edges.groupBy("duns").agg(F.count(F.lit(1)).alias("names"))
    return labels.join(names, "duns").select("duns", F.col("label").alias("cluster_id"), "names")


def duplicate_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines billed on more than one invoice number.

    Staged invoice lines are first reduced to distinct lines (re-sent files and
    exact repeats collapse); an order line (po_number as invoiced, line_number,
    GTIN) that then appears under two or more invoice numbers may be billed
    twice. Returns the invoice count and the billed quantity and amount summed
    over those distinct lines.
    """
    from edimatch.plans.model import Reconciliation

    invoices = Reconciliation.from_tables(spark, tables_dir).invoices
    key = ["po_number", "line_number", "upc_gtin"]
    distinct_lines = invoices.filter(F.col("po_number").isNotNull() & F.col("line_number").isNotNull()
                                     & F.col("upc_gtin").isNotNull()).dropDuplicates()
    per_line = distinct_lines.groupBy(*key).agg(
        F.count_distinct("invoice_number").alias("invoice_count"),
        exact_total("invoiced_qty").alias("billed_qty"),
        F.round(F.sum("invoiced_line_amount"), 2).cast("decimal(38,2)").alias("billed_amount"))
    return per_line.filter(F.col("invoice_count") > 1)


def partner_version_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a partner's covered days on which no master-data version is valid, one row per gap.

    A DUNS has few versions, so one ordered window per DUNS stays small.
    """
    versions = tables.read_partners(spark, tables_dir).select(
        "duns", "valid_from", F.coalesce("valid_to", F.lit("9999-12-31").cast("date")).alias("valid_to")) \
        .filter("valid_to > valid_from")
    before = Window.partitionBy("duns").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumn("covered_to", F.max("valid_to").over(before)).filter("covered_to < valid_from").select(
        "duns", F.col("covered_to").alias("gap_start"), F.col("valid_from").alias("gap_end"),
        F.datediff("valid_from", "covered_to").cast("long").alias("gap_days"))


def ship_notice_without_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship-notice lines delivered over 30 days ago whose order line no invoice names yet.

    Lines without an order number or line number can't be billed; they skip the join,
    where they would all meet in one task.
    """
    as_of = F.lit(UNBILLED_AS_OF).cast("date")
    age = F.datediff(as_of, F.col("actual_delivery_date"))
    notices = staging.stage_ship_notices(latest_asn_lines(spark, tables_dir)).filter(age > UNBILLED_AFTER_DAYS)
    billed = tables.read_invoices(spark, tables_dir).select(
        "po_number", parsing.parse_long("line_number").alias("line_number")).dropna().distinct()
    has_key = F.col("po_number").isNotNull() & F.col("line_number").isNotNull()
    unbilled = notices.filter(has_key).join(billed, ["po_number", "line_number"], "left_anti").unionByName(notices.filter(~has_key))
    return unbilled.select("bol_shipment_number", "po_number", "line_number", "upc_gtin", "ship_to_duns", "actual_delivery_date",
                           "shipped_qty", age.cast("long").alias("days_since_delivery"),
                           staging.exact_line_amount(F.col("shipped_qty"), F.col("unit_price")).alias("unbilled_amount"))


def archive_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy all document lines into text files by load date, and count what differs when they are read back.

    Rows are compared by a digest of all their columns, repeats counted, so that the
    comparison moves a few bytes per row and not the documents' text.
    """
    folder = sinks.result_folder(spark, "archive", tables_dir, out_dir)
    parts = []
    for table, rows in tables.read_raw_documents(spark, tables_dir).items():
        code, columns = schemas.DOC_TYPE_OF_TABLE[table], schemas.DOCUMENT_COLUMNS[table]
        source = rows.select(*columns, "_file_id", "_loaded_at", _utc_day("_loaded_at").alias("load_date"))
        content = F.array(*columns, F.col("_file_id").cast("string"), F.unix_micros("_loaded_at").cast("string"))
        digest = F.substring(F.unhex(F.sha2(F.to_json(content), 256)), 1, DIGEST_BYTES)
        sides = [side.select("load_date", digest.alias("row"), "_file_id", F.lit(copied).alias("copied"))
                 for side, copied in ((source, 0), (archive.archive(source, f"{folder}/{code}", "load_date", ["_file_id", "line_number"]), 1))]
        compared = sides[0].unionByName(sides[1]).groupBy("load_date", "row").agg(
            F.sum("copied").alias("copies"), F.count(F.lit(1)).alias("both"), F.max("_file_id").alias("file"))
        parts.append(compared.groupBy("load_date").agg(
            F.count_distinct(F.when(F.col("copies") > 0, F.col("file"))).alias("files"),
            F.sum("copies").alias("archived_rows"), F.sum(F.abs(F.col("both") - 2 * F.col("copies"))).alias("differing_rows"))
            .select(F.lit(code).alias("doc_type"), "load_date", "files", "archived_rows", "differing_rows"))
    return reduce(DataFrame.unionByName, parts)


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of clock hours (UTC) in which no file of a document type landed, up to the newest file of any type.

    Files are reduced to distinct hours first, so the window orders one row per hour.
    """
    hours = tables.read_landed_files(spark, tables_dir).select(
        "doc_type", F.floor(F.unix_seconds("landed_at") / 3600).alias("hour")).dropna(subset=["hour"]).distinct()
    end = hours.agg(F.max("hour") + 1).scalar()
    following = F.lead("hour").over(Window.partitionBy("doc_type").orderBy("hour"))
    silent = hours.select("doc_type", (F.col("hour") + 1).alias("first"), following.alias("next")) \
        .withColumn("next", F.coalesce("next", end)).filter("next > first")
    return silent.select("doc_type", F.timestamp_seconds(F.col("first") * 3600).alias("silent_from"),
                         F.timestamp_seconds(F.col("next") * 3600).alias("silent_until"),
                         (F.col("next") - F.col("first")).alias("silent_hours"))


# Why a line matches no order line: the first of these keys on which some order line agrees
# once case, surrounding white space and leading zeros are ignored.
LOOSE_MATCHES = {
    "spelling": ["po", "line", "gtin"],
    "gtin_mismatch": ["po", "line"],
    "line_mismatch": ["po", "gtin"],
    "not_on_order": ["po"],
}


def _loose_keys(lines: DataFrame) -> DataFrame:
    plain = lambda c: F.lower(trim_unicode(c))
    number = lambda c: F.regexp_replace(plain(c), "^0+", "")
    return lines.select("*", plain("po_number").alias("po"), number("line_number").alias("line"), number("upc_gtin").alias("gtin"))


def unmatched_line_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship-notice and invoice lines that match no order line, each with the reason.

    Repeats are counted first. Only lines without an exact match are compared loosely, each
    time with distinct keys, so no join multiplies rows. Lines that lack a key skip the joins.
    """
    ordered = tables.read_orders(spark, tables_dir).select(*LINE_KEY)
    lines = reduce(DataFrame.unionByName, [tables.read_table(spark, tables_dir, t).select(
        F.lit(schemas.DOC_TYPE_OF_TABLE[t]).alias("doc_type"), F.col(schemas.DOCUMENT_NUMBER[t]).alias("document_number"), *LINE_KEY)
        for t in (schemas.SHIP_NOTICES, schemas.INVOICES)])
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    explained = _loose_keys(counted.dropna(subset=LINE_KEY).join(ordered, LINE_KEY, "left_anti"))
    for reason, keys in LOOSE_MATCHES.items():
        known = _loose_keys(ordered).select(*keys).dropna().distinct().withColumn(reason, F.lit(reason))
        explained = explained.join(known, keys, "left")
    has_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LINE_KEY])
    unkeyed = counted.filter(~has_key).withColumn("reason", F.lit("missing_key"))
    return explained.withColumn("reason", F.coalesce(*LOOSE_MATCHES, F.lit("unknown_order"))).select(unkeyed.columns) \
        .unionByName(unkeyed).select(*lines.columns, "reason", "n_rows")
