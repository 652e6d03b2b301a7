"""Rule-based detection of base spans: strict format matches that the model cannot override."""

from crawlweave.llm.pii.expressions import extract_digits, regex_matches, passes_luhn

_DIGIT_COUNT = f"char_length({extract_digits('hit.value')})"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Maps each PII kind to a regex, a prefilter and a validation predicate. Possessive quantifiers and
# leading lookbehinds find the same matches as plain patterns, but avoid rescanning a long run from
# each of its characters or overflowing the stack on it.
_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains({text}, '@')",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "{has_digit}",
        f"forall(split(hit.value, '[.]'), part -> part RLIKE '^{_OCTET}$')",
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        "{has_digit}",
        f"{_DIGIT_COUNT} IN (16, 17, 18, 19) AND {passes_luhn('hit.value')}",
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "contains({text}, '+')",
        f"{_DIGIT_COUNT} >= 8 AND {_DIGIT_COUNT} <= 15",
    ),
}
BASE_KINDS = list(_RULES)


def base_spans(text: str, has_digit: str) -> str:
    """Build SQL for all base spans (``kind``, ``start``, ``end``), ordered by kind, then start."""
    span_exprs = [
        f"""transform(
            filter({regex_matches(text, pattern, prefilter.format(text=text, has_digit=has_digit))},
                hit -> {is_valid}),
            hit -> named_struct('kind', '{kind}', 'start', hit.start, 'end', hit.end))"""
        for kind, (pattern, prefilter, is_valid) in _RULES.items()
    ]
    return f"concat({', '.join(span_exprs)})"
