"""SQL expressions for the derived columns and validation rules of crawl records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlweave.functions.addresses import too_long

# The URL that a record's content is stored under.
PAGE_URL = "coalesce(canonical_url, url)"
# The source URL of the record's redirect, or null if it has none.
REDIRECTED_URL = "IF(redirect_type IS NOT NULL AND old_url != url, old_url, NULL)"

# Maps each rule name to a predicate that is true when a record violates it.
URL_RULES = {
    "null_url": "url IS NULL OR exists(links, link -> link IS NULL)",
    "url_too_long": " OR ".join(
        [too_long(column) for column in ("url", "old_url", "canonical_url")]
        + [f"exists(links, link -> {too_long('link')})"]
    ),
    "icon_too_long": too_long("icon"),
}
PAGE_RULES = {"null_content": "content IS NULL"}


def violated_rules(conditions: dict[str, str]) -> Column:
    """Return an array of the rule names whose SQL condition is true, in the given order."""
    checks = [
        f"IF({condition}, '{rule}', NULL)" for rule, condition in conditions.items()
    ]
    return F.expr(f"array_compact(array({', '.join(checks)}))")


def first_violated_rule() -> Column:
    """Return the first rule a record violates when checked in isolation, or null if it is valid."""
    cases = [
        f"WHEN {condition} THEN '{rule}'"
        for rule, condition in (URL_RULES | PAGE_RULES).items()
    ]
    return F.expr(f"CASE {' '.join(cases)} END")
