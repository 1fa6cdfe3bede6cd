"""gridlake: power-generation analytics on Apache Spark.

Hourly meter readings and plant registries are refined through bronze, silver and
gold tables, and dashboard datasets, business answers, data-quality audits and
streaming refreshes are computed from them with DataFrame functions.

Layout:
    functions/  column expressions (time parsing, validity rules, formatting, seeded draws)
    sources/    bronze loading, CSV and spreadsheet files, catalog publishing
    operators/  DataFrame -> DataFrame transformations (silver, gold, dashboards, audits)
    plans/      multi-step jobs (medallion refresh, dashboard refresh, corrections merge)
    streaming/  Structured Streaming versions of the ingest and gold refresh jobs
    jobs        one callable per named query, taking (spark, source_dir)
"""

__version__ = "0.1.0"
