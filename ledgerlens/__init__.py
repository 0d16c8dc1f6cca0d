"""ledgerlens: behavioural profiles and reports over a loyalty-points ledger, on Spark.

The package turns a raw points ledger, its transaction lines, a product
catalogue and a member table into one behavioural profile row per customer,
plus the data-quality, reconciliation, reporting, incremental and streaming
jobs that keep such a profile trustworthy and current.

Layout:
    sources/    fixed schemas, readers and ingest jobs for the five source tables
    functions/  column expressions: time parsing, trailing windows, arg-max
    operators/  DataFrame -> DataFrame building blocks (ledger measures, products,
                time habits, members, quality checks, reports, segments)
    plans/      end-to-end jobs: profiles, snapshot tables, backfills, incremental folds
    streaming/  Structured Streaming jobs over a landing folder
"""

__version__ = "0.3.0"
