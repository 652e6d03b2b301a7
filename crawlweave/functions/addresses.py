"""URL expressions. A URL may be any string and is never normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlweave.schemas import MAX_URL_LENGTH

_HOST_PATTERN = r"\A(?i:https?)://([^/?#:]+)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of an HTTP or HTTPS URL, or null for any other URL."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def too_long(url_expr: str) -> str:
    """Build a SQL predicate for ``url_expr`` exceeding ``MAX_URL_LENGTH``. Null yields false."""
    return f"(char_length({url_expr}) > {MAX_URL_LENGTH}) IS TRUE"
