"""Text cleansing expressions for names, emails, phones and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country-code aliases folded to one code; any other value, NULL included, is UNKNOWN.
COUNTRY_CODE_ALIASES = {
    "us": "USA", "usa": "USA",
    "sg": "SGP", "sgp": "SGP",
    "mm": "MMR", "mmr": "MMR",
}
UNKNOWN_CODE = "UNKNOWN"

# Text that stands for a missing phone number, compared after trimming and lower-casing.
NULL_SENTINELS = ("null",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(c) -> Column:
    """First character upper case, all the rest lower case; no trimming.

    A leading blank therefore stays and the letter after it stays lower case.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def title_case_words(c) -> Column:
    """Each blank-separated word with its first character upper and the rest lower.

    Blanks between words are kept as they are (split on single blanks, rejoin).
    """
    words = F.split(_col(c), " ", -1)
    return F.array_join(F.transform(words, capitalize_first), " ")


def strip_honorific_any_case(c, honorific: str = "Mr.") -> Column:
    """Remove every ``honorific`` in any case together with the white space after it."""
    pattern = "(?i)" + honorific.replace(".", r"\.") + r"\s*"
    return F.regexp_replace(_col(c), pattern, "")


def preview_name(c) -> Column:
    """Name for the customer preview: honorific removed, trimmed, every word capitalised."""
    return title_case_words(F.trim(strip_honorific_any_case(c)))


def dimension_name(c, honorific: str = "Mr. ") -> Column:
    """Name for the stored customer dimension: literal honorific removed, trimmed,
    only the first letter upper case."""
    return capitalize_first(F.trim(F.replace(_col(c), F.lit(honorific), F.lit(""))))


def clean_email(c) -> Column:
    return F.lower(F.trim(_col(c)))


def clean_phone(c, sentinels=NULL_SENTINELS) -> Column:
    """Trimmed phone; NULL when it spells a missing value. Empty text stays empty."""
    t = F.trim(_col(c))
    return F.when(~F.lower(t).isin(*sentinels), t)


def map_country_code(c, aliases: dict[str, str] = COUNTRY_CODE_ALIASES, default: str = UNKNOWN_CODE) -> Column:
    """Fold country-code aliases to one code; anything else, NULL included, to ``default``."""
    key = F.lower(F.trim(_col(c)))
    expr = None
    for alias, code in aliases.items():
        expr = (F.when(key == alias, code) if expr is None else expr.when(key == alias, code))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def phone_digits(c) -> Column:
    """Only the digits 0-9 of a phone number."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def categorize(c, rules: list[tuple[list[str], str]], default: str) -> Column:
    """Category of the first rule whose keyword occurs in the text, ignoring case.

    ``rules`` is an ordered list of (keywords, category); NULL text gets ``default``.
    """
    text = F.lower(_col(c))
    expr = None
    for keywords, category in rules:
        cond = None
        for kw in keywords:
            hit = F.contains(text, F.lit(kw.lower()))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default)


# Ordered keyword rules that give a staged product its category; the first match wins.
PRODUCT_CATEGORY_RULES = [
    (["Laptop"], "Electronics"),
    (["Mouse", "Keyboard", "Headset"], "Accessories"),
    (["Smart Phone"], "Electronics"),
]
OTHER_CATEGORY = "Other"
