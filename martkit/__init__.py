"""martkit: a PySpark library for retail sales warehousing and reporting.

It stages raw sales data, cleanses it, loads dimensions and facts incrementally,
checks data quality, lays tables out for fast scans and answers analytical
questions (rankings, running totals, moving averages, growth), all as DataFrame
plans that Spark optimises and runs in parallel.

Layout:
    sources    reading input tables, CSV staging files, versioned table storage
    functions  column expressions: text cleansing, date parsing, exact money math
    operators  reusable DataFrame operators: ranking, numbering, loading, checks
    plans      the jobs and reports, each a function of (spark, data_dir)
    streaming  Structured Streaming jobs that keep the warehouse current
"""

__version__ = "0.1.0"
