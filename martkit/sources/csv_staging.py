"""Reading delivered CSV batch files with a declared schema, quarantining bad lines.

Files are read as text lines (each line keeps its file name), so every line
can be checked and, if bad, kept verbatim. A line is good when it has exactly
as many fields as the schema (commas outside double quotes, RFC 4180
quoting with doubled quotes) and every non-empty field converts to its
declared type. A line with an unclosed quote is bad. An empty field is NULL. Types are never inferred. Lines are
read one by one, so a field must not contain a line break: such a record is
read as two lines and is normally quarantined for its field counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import checkpoint_dir

DATE_FORMAT = "yyyy-MM-dd"

# A quoted field, with "" standing for one double quote inside it.
_QUOTED = '"(?:[^"]++|"")*+"'


@dataclass
class CsvIngest:
    rows: DataFrame        # parsed lines with the declared types
    quarantine: DataFrame  # file_name, line, reason
    per_file: DataFrame    # file_name, quarantined_lines


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, DATE_FORMAT)
    return text.try_cast(dtype)


def read_csv_lines(spark: SparkSession, paths: list[str] | str, schema: T.StructType) -> CsvIngest:
    """Parse CSV files that start with a header line naming the schema's columns.

    The parsed lines are checkpointed, so the three results share one parse."""
    checkpoint_dir(spark)
    names = schema.names
    header = ",".join(names)
    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
             .filter(F.col("line") != header))
    unquoted = F.regexp_replace("line", _QUOTED, "")
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    parsed = lines.select("file_name", "line", F.size(F.split(unquoted, ",", -1)).alias("_fields"),
                          F.contains(unquoted, F.lit('"')).alias("_open"),
                          F.from_csv("line", as_text.simpleString(), {"escape": '"'}).alias("_t"))
    typed = [_typed(F.col(f"_t.{f.name}"), f.dataType).alias(f.name) for f in schema.fields]
    bad_value = None
    for f in schema.fields:
        raw = F.col(f"_t.{f.name}")
        miss = raw.isNotNull() & (raw != "") & _typed(raw, f.dataType).isNull()
        bad_value = miss if bad_value is None else (bad_value | miss)
    reason = (F.when(F.col("_open"), F.lit("unclosed_quote"))
              .when(F.col("_fields") != len(names), F.lit("field_count"))
              .when(bad_value, F.lit("bad_value")))
    checked = parsed.select("file_name", "line", reason.alias("reason"), *typed).checkpoint()
    rows = checked.filter(F.col("reason").isNull()).select(*names)
    quarantine = checked.filter(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    per_file = (checked.groupBy("file_name")
                .agg(F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines")))
    return CsvIngest(rows, quarantine, per_file)


def write_csv_batches(df: DataFrame, folder: str, *folders_by: str) -> None:
    """Write rows as CSV with a header, NULL as an empty field, text quoted where
    needed, dates yyyy-mm-dd and times with six fractional digits. Columns in ``folders_by``
    name subfolders and are not written to the files."""
    (df.write.partitionBy(*folders_by).mode("errorifexists").option("header", True).option("escape", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", DATE_FORMAT).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(folder))
