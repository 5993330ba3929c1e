"""Structured Streaming jobs over the three document feeds.

Each job runs a streaming query with a checkpoint under its output folder and
``trigger(availableNow=True)``: it takes everything that has landed, then
stops. Running it again with the same folder resumes from the checkpoint and
takes only newly landed files. The returned DataFrame is a batch read of what
the stream has stored so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.functions import parsing
from edimatch.plans import staging
from edimatch.plans.model import Reconciliation
from edimatch.sources import sinks
from edimatch.streaming import feeds

# Landing-monitor window, and the age (days before the window's start date)
# from which a row counts as landing late.
LANDING_WINDOW = "1 hour"
LATE_LANDING_DAYS = 3
# Number of order-number buckets the perfect-order stream stores seen lines in;
# each micro-batch reads back only the buckets its order numbers fall into.
ORDER_BUCKETS = 256

TABLES = (schemas.ORDERS, schemas.SHIP_NOTICES, schemas.INVOICES)
# What the perfect-order mart takes from a line of any document.
MART_FIELDS = ("po_number", "line_number", "upc_gtin", "item_qty", "unit_price", "ship_date", "delivery_date")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sync_feed(spark: SparkSession, source_dir: str, table: str, raw_table_dir: str, checkpoint: str,
              file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append newly landed Parquet rows of one feed to its raw table, each file exactly once."""
    stream = feeds.read_feed(spark, source_dir, table, file_glob,
                             max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(raw_table_dir))
    _run(query)


def sync_csv_feed(spark: SparkSession, landing_dir: str, table: str, raw_table_dir: str, checkpoint: str,
                  manifest: DataFrame, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Append newly landed CSV files of one feed to its raw table, each file exactly once.

    The stream tells which files are new. Each micro-batch reads its files as a
    batch load does (columns bound by every file's own header, quoted line
    breaks kept, file id and load time stamped) and writes them to its own
    ``batch=<id>`` folder, so a replayed batch replaces its output instead of
    appending it twice.
    """
    from edimatch.sources import landing

    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(landing_dir).select(F.col("_metadata.file_path").alias("file"))
    columns = schemas.raw_schema(table).fieldNames()

    def load(batch: DataFrame, batch_id: int) -> None:
        files = [landing.file_pattern(r.file) for r in batch.distinct().collect()]
        if files:
            rows = landing.stamp(landing.read_landed_csv(batch.sparkSession, files, table), manifest)
            feeds.write_batch(rows.select(*columns), raw_table_dir, batch_id)

    query = (lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def sync_landing(spark: SparkSession, landing_dir: str, doc_type: str, raw_table_dir: str, checkpoint: str,
                 manifest: DataFrame, fmt: str = "csv") -> None:
    """Append newly landed files of one document type ('850', '856', '810') to its raw table.

    Run it on a schedule: each run takes only files that landed since the last
    one (progress is in ``checkpoint``) and stops when they are done.
    """
    table = schemas.TABLE_OF_DOC_TYPE[doc_type]
    if fmt == "csv":
        sync_csv_feed(spark, landing_dir, table, raw_table_dir, checkpoint, manifest)
    else:
        sync_feed(spark, landing_dir, table, raw_table_dir, checkpoint)


def _glob(table: str, file_globs: dict[str, str] | None) -> str | None:
    return (file_globs or {}).get(table)


def sync_landing_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None,
                        file_globs: dict[str, str] | None = None) -> DataFrame:
    """Append the three landing feeds to their raw tables; return the landed rows by type."""
    folder = sinks.progress_folder(spark, "landing-sync", tables_dir, TABLES, out_dir)
    parts = []
    for table in TABLES:
        raw_dir = f"{folder}/{table}"
        sync_feed(spark, tables_dir, table, raw_dir, f"{folder}/_checkpoints/{table}",
                  _glob(table, file_globs), max_files_per_trigger)
        landed = spark.read.schema(schemas.raw_schema(table)).parquet(raw_dir)
        parts.append(landed.select(
            F.lit(schemas.DOC_TYPE_OF_TABLE[table]).alias("doc_type"),
            F.col(schemas.DOCUMENT_NUMBER[table]).alias("document_number"),
            "line_number", "_file_id", "_loaded_at"))
    return reduce(DataFrame.unionByName, parts)


def stream_dedup_ship_notices(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              file_globs: dict[str, str] | None = None) -> DataFrame:
    """Pass each distinct ship-notice row through once, dropping exact repeats as they stream in.

    Rows are compared on all columns, the load time included, so a repeat can only
    be among rows of the same load day. Stored rows are kept by load day, and each
    micro-batch is compared with the days it contains. However late a file is
    processed, no row is lost and none is stored twice.
    """
    folder = sinks.progress_folder(spark, "asn-dedup", tables_dir, TABLES, out_dir)
    table, out = schemas.SHIP_NOTICES, f"{folder}/rows"
    columns = schemas.raw_schema(table).fieldNames()
    stored_schema = schemas.raw_schema(table).add("load_day", "date").add("batch", "long")
    stream = feeds.read_feed(spark, tables_dir, table, _glob(table, file_globs),
                             max_files_per_trigger=max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns).distinct()
        if feeds.has_batches(batch.sparkSession, out):
            days = [r[0] for r in rows.select(F.to_date("_loaded_at")).distinct().collect()]
            # A replayed batch must not be compared with its own earlier output.
            earlier = feeds.read_log(batch.sparkSession, out, stored_schema).filter(
                (F.col("batch") < batch_id) & (F.col("load_day").isin(days)))
            rows = rows.subtract(earlier.select(*columns))
        # Without this, every task would write a file for every day, and their number would grow with tasks times days.
        by_day = rows.withColumn("load_day", F.to_date("_loaded_at")).hint("rebalance", "load_day")
        feeds.write_batch(by_day, out, batch_id, ["load_day"])

    query = (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    if not feeds.has_batches(spark, out):
        return spark.createDataFrame([], schemas.raw_schema(table))
    return feeds.read_log(spark, out, stored_schema).select(*columns)


def _landing_rows(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None,
                  file_globs: dict[str, str] | None) -> DataFrame:
    parts = []
    for table in TABLES:
        stream = feeds.read_feed(spark, tables_dir, table, _glob(table, file_globs),
                                 max_files_per_trigger=max_files_per_trigger)
        parts.append(stream.select(
            F.lit(schemas.DOC_TYPE_OF_TABLE[table]).alias("doc_type"), "_loaded_at",
            parsing.parse_date(schemas.BUSINESS_DATE[table]).alias("business_date")))
    return reduce(DataFrame.unionByName, parts)


def stream_hourly_landing_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 file_globs: dict[str, str] | None = None) -> DataFrame:
    """Rows landed per document type and hour, and how many landed long after their business date.

    The aggregation runs in update mode without a watermark, so no row is ever
    dropped as late; the state holds one small row per (type, hour). Each
    micro-batch appends the groups it changed to a log, and the current counts
    are the newest log row per group.
    """
    folder = sinks.progress_folder(spark, "landing-monitor", tables_dir, TABLES, out_dir)
    log = f"{folder}/log"
    rows = _landing_rows(spark, tables_dir, max_files_per_trigger, file_globs)
    window = F.window("_loaded_at", LANDING_WINDOW)
    windowed = rows.select("doc_type", window.alias("w"), "business_date")
    start_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    late = F.col("business_date") < F.date_sub(start_day, LATE_LANDING_DAYS)
    counts = windowed.groupBy("doc_type", "w").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
    shaped = counts.select("doc_type", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "rows", "late_rows")

    def store(batch: DataFrame, batch_id: int) -> None:
        feeds.write_batch(batch, log, batch_id)

    query = (shaped.writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start())
    _run(query)
    current = feeds.latest_by_batch(feeds.read_log(spark, log), ["doc_type", "window_start"])
    return current.select("doc_type", "window_start", "window_end", "rows", "late_rows")


def _all_feeds(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None,
               file_globs: dict[str, str] | None) -> DataFrame:
    """One stream of the three feeds over the superset of their columns, tagged by table."""
    parts = []
    columns: list[str] = []
    for table in TABLES:
        for c in schemas.raw_schema(table).fieldNames():
            if c not in columns:
                columns.append(c)
    for table in TABLES:
        stream = feeds.read_feed(spark, tables_dir, table, _glob(table, file_globs),
                                 max_files_per_trigger=max_files_per_trigger)
        have = set(stream.columns)
        parts.append(stream.select(
            F.lit(table).alias("_table"),
            *[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def _without_spare_fields(lines: DataFrame) -> DataFrame:
    """Tagged raw lines of all feeds, emptied of what the mart doesn't need; lines that don't parse stay whole."""
    clean = reduce(lambda rest, table: rest.when(F.col("_table") == table, staging.parses_cleanly(table)), TABLES, F)
    marked = lines.withColumn("_clean", clean)
    return marked.select(*[F.col(c) if c in ("_table", *MART_FIELDS) else F.when(~F.col("_clean"), F.col(c)).alias(c)
                           for c in lines.columns])


def _bucket(po_number) -> F.Column:
    return F.pmod(F.xxhash64(po_number), F.lit(ORDER_BUCKETS))


def stream_perfect_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          file_globs: dict[str, str] | None = None) -> DataFrame:
    """Keep the perfect-order mart current as order, ship-notice and invoice lines land.

    Each micro-batch stores what the mart needs of its raw lines (rows that don't
    parse go to quarantine whole) in a seen-lines table partitioned by order-number bucket, then
    rebuilds the mart rows of just the order numbers it touched — from all lines
    seen so far for those orders, read back through bucket pruning — and logs
    them. A late ship notice or invoice therefore updates its order's row, and
    the mart is the newest logged row per order. The rebuild uses the same
    staging, matching and roll-up plan as the batch mart, so the final state
    equals the batch result over the complete tables.
    """
    folder = sinks.progress_folder(spark, "perfect-order-stream", tables_dir, TABLES, out_dir)
    seen, mart_log, quarantine = f"{folder}/seen", f"{folder}/mart_log", f"{folder}/quarantine"
    stream = _all_feeds(spark, tables_dir, max_files_per_trigger, file_globs)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Cluster rows by bucket so each bucket folder gets few files; the
        # rebalance hint lets adaptive execution split a hot bucket.
        tagged = _without_spare_fields(batch).withColumn("po_bucket", _bucket(F.col("po_number"))).hint("rebalance", "po_bucket")
        feeds.write_batch(tagged, seen, batch_id, partition_by=["po_bucket"])
        # From here on the stored rows are read, so the landed files are read and parsed as text only once.
        landed = session.read.schema(tagged.schema).parquet(f"{seen}/batch={batch_id}")
        for table in TABLES:
            rows = landed.filter(F.col("_table") == table).select(*schemas.raw_schema(table).fieldNames())
            feeds.write_batch(staging.quarantine(rows, table), f"{quarantine}/{table}", batch_id)
        touched = landed.select("po_number", "po_bucket").distinct()
        buckets = [r[0] for r in touched.select("po_bucket").distinct().collect()]  # at most ORDER_BUCKETS
        if not buckets:
            return
        history = feeds.read_log(session, seen).filter(F.col("po_bucket").isin(buckets))
        history = history.join(touched.select("po_number"), history["po_number"].eqNullSafe(
            touched["po_number"]), "left_semi")
        raw = {t: history.filter(F.col("_table") == t).select(*schemas.raw_schema(t).fieldNames())
               for t in TABLES}
        model = Reconciliation(raw[schemas.ORDERS], raw[schemas.SHIP_NOTICES], raw[schemas.INVOICES])
        feeds.write_batch(model.perfect_orders, mart_log, batch_id)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    empty = Reconciliation(*[spark.createDataFrame([], schemas.raw_schema(t)) for t in TABLES]).perfect_orders
    if not feeds.has_batches(spark, mart_log):
        return empty
    mart = feeds.latest_by_batch(feeds.read_log(spark, mart_log), ["po_number"])
    return mart.select(*empty.columns)
