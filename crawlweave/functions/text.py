"""Tokenizer shared by indexing, search and the text models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The a-z range is redundant with \p{L}, but checking it first halves the matching time.
_TOKEN_PATTERN = r"[a-z\p{L}\p{N}]+"
# A dotted capital I (U+0130) lowercases to an i plus a combining mark, so it terminates its token.
_RAW_TOKEN_PATTERN = r"[a-z[\p{L}\p{N}&&[^İ]]]++İ?|İ"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]*+"


def tokens(text: Column | str) -> Column:
    """Lowercase ``text`` and extract maximal runs of Unicode letters and numbers. Null stays null."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Return the sorted, distinct ``tokens``. The result is independent of word order."""
    return F.sort_array(F.array_distinct(tokens(text)))


def token_spans(text: Column | str) -> Column:
    """Return the original text of each token, including its trailing separator."""
    return F.regexp_extract_all(
        text, F.lit(f"(?:{_RAW_TOKEN_PATTERN}){_SEPARATOR_PATTERN}"), 0
    )


def strip_separator(span: Column | str) -> Column:
    """Remove the trailing separator from an element of ``token_spans``."""
    return F.regexp_extract(span, _RAW_TOKEN_PATTERN, 0)
