"""Cleansing of staged records: customer previews and the stored customer
dimension, quarantine of unusable sign-up dates, staged sales line cleanup
and keyword categories for staged product names.

All cleansing is column expressions inside one projection; deduplication is
one aggregation keyed by the cleaned email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import text
from martkit.functions.dates import lenient_date, strict_date, strict_layout_match
from martkit.operators.dedup import keep_latest
from martkit.session import join_path, new_run_dir
from martkit.sources.storage import publish_and_read
from martkit.sources.tables import Tables

_OUT = ["row_id", "customer_id", "customer_name", "email", "phone", "country_code", "signup_date"]


def cleansed_records(stg: DataFrame, name_rule, date_rule, *kept: str) -> DataFrame:
    """Every staged record with its details cleaned, and the columns ``kept`` as they are."""
    return stg.select(
        "row_id", "customer_id", *kept,
        name_rule("full_name").alias("customer_name"),
        text.clean_email("email").alias("email"),
        text.clean_phone("phone").alias("phone"),
        text.map_country_code("country_code").alias("country_code"),
        date_rule("signup_date").alias("signup_date"),
    )


def _newest_dated_per_email(cleaned: DataFrame) -> DataFrame:
    kept = keep_latest(cleaned, ["email"], latest="signup_date", lowest_id="row_id")
    return kept.filter(F.col("signup_date").isNotNull()).select(*_OUT)


def customer_preview_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case names, lenient dates, then the newest dated record per email.

    All records without an email form one group, so at most one of them is kept.
    """
    stg = Tables(spark, data_dir).stg_customers
    return _newest_dated_per_email(cleansed_records(stg, text.preview_name, lenient_date))


TITLE_WORDS_SQL = ("array_to_string(list_transform(string_split(trim(regexp_replace(full_name, '(?i)mr\\.\\s*', '', 'g')), ' '), "
                "lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ')")
PHONE_SQL = "CASE WHEN lower(trim(phone)) = 'null' THEN NULL ELSE trim(phone) END"
CODE_SQL = ("CASE WHEN lower(trim(country_code)) IN ('us', 'usa') THEN 'USA' "
         "WHEN lower(trim(country_code)) IN ('sg', 'sgp') THEN 'SGP' "
         "WHEN lower(trim(country_code)) IN ('mm', 'mmr') THEN 'MMR' ELSE 'UNKNOWN' END")
LENIENT_DATE_SQL = ("COALESCE("
            "CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END, "
            "CASE WHEN regexp_full_match(signup_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(signup_date, '%Y/%m/%d') AS DATE) END, "
            "CASE WHEN regexp_full_match(signup_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(signup_date, '%m-%d-%Y') AS DATE) END)")
_MM, _DD = "(0[1-9]|1[0-2])", "(0[1-9]|[12][0-9]|3[01])"
_STRICT_MATCH = (f"(regexp_full_match(signup_date, '[0-9]{{4}}-{_MM}-{_DD}') OR "
                 f"regexp_full_match(signup_date, '[0-9]{{4}}/{_MM}/{_DD}') OR "
                 f"regexp_full_match(signup_date, '{_MM}-{_DD}-[0-9]{{4}}'))")
_STRICT = ("COALESCE("
           f"CASE WHEN regexp_full_match(signup_date, '[0-9]{{4}}-{_MM}-{_DD}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END, "
           f"CASE WHEN regexp_full_match(signup_date, '[0-9]{{4}}/{_MM}/{_DD}') THEN CAST(try_strptime(signup_date, '%Y/%m/%d') AS DATE) END, "
           f"CASE WHEN regexp_full_match(signup_date, '{_MM}-{_DD}-[0-9]{{4}}') THEN CAST(try_strptime(signup_date, '%m-%d-%Y') AS DATE) END)")
_SENTENCE = ("upper(substring(trim(replace(full_name, 'Mr. ', '')), 1, 1)) || "
             "lower(substring(trim(replace(full_name, 'Mr. ', '')), 2))")


def _dedup_sql(name_expr: str, date_expr: str) -> str:
    return f"""
WITH c AS (SELECT row_id, customer_id, {name_expr} AS customer_name, lower(trim(email)) AS email,
                  {PHONE_SQL} AS phone, {CODE_SQL} AS country_code, {date_expr} AS signup_date
           FROM stg_customers),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY email ORDER BY signup_date DESC NULLS LAST, row_id ASC) AS rn FROM c)
SELECT row_id, customer_id, customer_name, email, phone, country_code, signup_date
FROM r WHERE rn = 1 AND signup_date IS NOT NULL
"""


CUSTOMER_PREVIEW_CLEANSE_SQL = _dedup_sql(TITLE_WORDS_SQL, LENIENT_DATE_SQL)


def customer_dimension_rows(stg: DataFrame) -> DataFrame:
    """Sentence-case names, strictly validated dates, newest dated record per email."""
    return _newest_dated_per_email(cleansed_records(stg, text.dimension_name, strict_date))


def customer_dimension_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the clean customer dimension as table ``dim_customers``.

    Each run publishes a complete new version of the table; a rerun over the
    same input stores identical rows.
    """
    wh = warehouse or new_run_dir(spark, "customer_dimension_build")
    rows = customer_dimension_rows(Tables(spark, data_dir).stg_customers)
    return publish_and_read(rows, join_path(wh, "dim_customers"))


CUSTOMER_DIMENSION_BUILD_SQL = _dedup_sql(_SENTENCE, _STRICT)


def signup_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customer records whose sign-up date is unusable, with the reason:
    'missing' (NULL), 'layout' (fits no strict layout) or 'calendar' (fits one
    but names no real day)."""
    stg = Tables(spark, data_dir).stg_customers
    s = F.col("signup_date")
    reason = (F.when(s.isNull(), "missing")
              .when(~strict_layout_match(s), "layout")
              .when(strict_date(s).isNull(), "calendar"))
    return (stg.select("row_id", "customer_id", "signup_date", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


SIGNUP_DATE_QUARANTINE_SQL = f"""
WITH r AS (SELECT row_id, customer_id, signup_date,
                  CASE WHEN signup_date IS NULL THEN 'missing'
                       WHEN NOT {_STRICT_MATCH} THEN 'layout'
                       WHEN {_STRICT} IS NULL THEN 'calendar' END AS reason
           FROM stg_customers)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def clean_staging_sales(lines: DataFrame) -> DataFrame:
    """Delete invalid sales lines and fix name capitalisation.

    A line is deleted only when ``quantity <= 0 OR price <= 0 OR customer_name
    IS NULL`` is true; when the test is NULL (say a NULL quantity with a valid
    price and name) the line stays. Names get the first character upper and
    the rest lower, untrimmed.
    """
    invalid = (F.col("quantity") <= 0) | (F.col("price") <= 0) | F.col("customer_name").isNull()
    kept = lines.filter(~F.coalesce(invalid, F.lit(False)))
    return kept.withColumns({
        "customer_name": text.capitalize_first("customer_name"),
        "product_name": text.capitalize_first("product_name"),
    })


def staging_sales_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales lines without the invalid ones, names re-capitalised."""
    return clean_staging_sales(Tables(spark, data_dir).staging_sales)


STAGING_SALES_CLEANSE_SQL = """
SELECT sale_id,
       upper(substring(customer_name, 1, 1)) || lower(substring(customer_name, 2)) AS customer_name,
       upper(substring(product_name, 1, 1)) || lower(substring(product_name, 2)) AS product_name,
       quantity, price, sale_date, batch_id, line_no, loaded_at
FROM staging_sales
WHERE NOT COALESCE(quantity <= 0 OR price <= 0 OR customer_name IS NULL, FALSE)
"""


def categorized_products(stg_orders: DataFrame) -> DataFrame:
    """Distinct staged product names (NULL once) with their keyword category."""
    names = stg_orders.select("product_name").distinct()
    return names.withColumn("category", text.categorize("product_name", text.PRODUCT_CATEGORY_RULES,
                                                        text.OTHER_CATEGORY))


def product_category_by_pattern(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Give each distinct staged product name the category of the first keyword
    it contains, else 'Other'; stored as table ``dim_product``."""
    wh = warehouse or new_run_dir(spark, "product_category_by_pattern")
    rows = categorized_products(Tables(spark, data_dir).stg_orders)
    return publish_and_read(rows, join_path(wh, "dim_product"))


PRODUCT_CATEGORY_SQL = """
CASE WHEN contains(lower(product_name), 'laptop') THEN 'Electronics'
     WHEN contains(lower(product_name), 'mouse') OR contains(lower(product_name), 'keyboard')
          OR contains(lower(product_name), 'headset') THEN 'Accessories'
     WHEN contains(lower(product_name), 'smart phone') THEN 'Electronics'
     ELSE 'Other' END"""

PRODUCT_CATEGORY_BY_PATTERN_SQL = f"""
SELECT product_name, {PRODUCT_CATEGORY_SQL} AS category FROM (SELECT DISTINCT product_name FROM stg_orders)
"""
