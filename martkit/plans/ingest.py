"""Ingest of delivered staging files: parse with the declared staging schema,
store the parsed lines, the quarantined lines and a per-file count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.session import join_path, new_run_dir
from martkit.sources.csv_staging import read_csv_lines
from martkit.sources.storage import publish, publish_and_read
from martkit.sources.tables import STAGING_SALES_SCHEMA


def ingest_staging_files(spark: SparkSession, files: str, warehouse: str | None = None) -> DataFrame:
    """Read every CSV batch file under ``files`` into ``staging_sales``; bad lines
    go to ``staging_quarantine`` and their count per file to ``staging_file_report``."""
    wh = warehouse or new_run_dir(spark, "staging_sales_file_ingest")
    result = read_csv_lines(spark, files, STAGING_SALES_SCHEMA)
    publish(result.quarantine, join_path(wh, "staging_quarantine"))
    publish(result.per_file, join_path(wh, "staging_file_report"))
    return publish_and_read(result.rows, join_path(wh, "staging_sales"))
