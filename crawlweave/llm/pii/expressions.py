"""SQL expression builders for spans. All take and return SQL strings and avoid quadratic work."""

from crawlweave.functions.arrays import let, prefix_scan

CONTEXT_CHARS = 32


def regex_matches(text: str, pattern: str, prefilter: str = "true") -> str:
    """Build SQL for the leftmost, non-overlapping matches of ``pattern``.

    Each match has ``start``, ``end``, ``value``, ``before`` and ``after``, with offsets in code
    points. The search is skipped where ``prefilter`` is false, so this cheap predicate must be true
    for every text containing a match.
    """
    match_structs = let(
        f"""transform(found, (value, i) -> named_struct(
            'start', ends[i] - char_length(value), 'end', ends[i], 'value', value,
            'before', right(gaps[i], {CONTEXT_CHARS}),
            'after', left(gaps[i + 1], {CONTEXT_CHARS})))""",
        gaps=f"split({text}, r'{pattern}')",
        steps="transform(found, (value, i) -> char_length(gaps[i]) + char_length(value))",
        ends=prefix_scan("steps"),
    )
    matches = f"if({prefilter}, regexp_extract_all({text}, r'{pattern}', 0), array())"
    return let(f"if(size(found) = 0, array(), {match_structs})", found=matches)


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def passes_luhn(value: str) -> str:
    return f"luhn_check({extract_digits(value)})"


def passes_mod97(value: str) -> str:
    """Build SQL for the IBAN checksum: with the first four characters moved last, mod 97 is 1."""
    chars = f"regexp_extract_all(substr({value}, 5) || left({value}, 4), '[0-9A-Z]', 0)"
    return f"""aggregate({chars}, 0, (rest, symbol) ->
        (rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97) = 1"""
