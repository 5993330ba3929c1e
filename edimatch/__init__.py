"""edimatch: supply-chain document reconciliation on Apache Spark.

Purchase orders (EDI 850), advance ship notices (856) and invoices (810) are
staged from raw text, matched line by line, and rolled up into on-time-in-full,
fill-rate, invoice-discrepancy and perfect-order measures. Generic data-quality
checks and table transforms work on any DataFrame.

Layout:
    sources/    readers for raw tables, landed CSV files, the catalog; sinks
    functions/  column expressions (strict parsing, trimming, URLs, keys, geo)
    operators/  DataFrame -> DataFrame building blocks (checks, transforms, joins)
    plans/      the reconciliation model: staging, matching, marts, KPIs, tests
    streaming/  Structured Streaming jobs over the landing feeds
    jobs/       runnable jobs taking (spark, tables_dir)
"""

__version__ = "0.1.0"
