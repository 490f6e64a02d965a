"""linesmith: batch and streaming analytics over raw line files, on Spark.

The library turns raw text lines (daily stock prices, dividends, company
lists, test scores, fixed-width weather observations, daily readings) and
keyed Parquet records into typed tables, quarantines of rejected lines and
reports.  Every job is a composition of DataFrame operations, so Catalyst
plans it and the work runs on the executors.

Layout:
    functions  column expressions (trimming, strict number/date parsing, text rendering)
    sources    readers that classify each raw line as header, valid or rejected
    operators  reusable DataFrame -> DataFrame steps (group extremes, top-k, lists, ranks)
    sinks      writers for text, CSV and Parquet outputs
    plans      the jobs, one function per query, each taking (spark, base_dir);
               persisting jobs in plans.jobs, SQL views in plans.views
    streaming  Structured Streaming versions of the ingest and report jobs
    cli        command-line launcher (python -m linesmith <job> --input ... --output ...)
"""

__version__ = "0.1.0"
