"""Jobs and reports. Each public job takes ``(spark, data_dir)`` (plus optional
parameters) and returns a DataFrame; jobs that store tables also take a
``warehouse`` folder. DuckDB twin SQL sits beside a query as a
``*_SQL`` constant and states what the query returns."""
