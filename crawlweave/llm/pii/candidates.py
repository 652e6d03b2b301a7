"""High-recall generators of candidate PII spans, and the features used to score them."""

from dataclasses import dataclass

from crawlweave.llm.pii.expressions import (
    extract_digits,
    regex_matches,
    passes_luhn,
    passes_mod97,
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans for one kind of PII.

    Attributes:
        kind: The PII kind assigned to the candidates.
        pattern: A high-recall regex that also matches many false positives.
        cues: A lowercase regex of context keywords that typically precede this kind.
        well_formed: A SQL predicate that validates the format or check digit of ``hit.value``.
        hint: A cheap SQL prefilter that must be true for every text containing a match.
    """

    kind: str
    pattern: str
    cues: str
    well_formed: str
    hint: str = "{has_digit}"


def _value_matches(pattern: str) -> str:
    return f"hit.value RLIKE r'^(?:{pattern})$'"


def _preceded_by_cue(cues: str, max_gap: int) -> str:
    return rf"lower(hit.before) RLIKE r'(?<!\p{{L}})(?:{cues})(?!\p{{L}}).{{0,{max_gap}}}$'"


GENERATORS = [
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at | @ )[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
        r"e-?mail|mail|contact|write|reach|courriel|correo|kontakt",
        _value_matches(
            r".*(?:[\[(]at[\])]| @ ).*[ .\])][a-z]{2,6}|.* dot (?:com|org|net|edu|gov|\w\w)"
        ),
        r"{text} RLIKE r'at[\])]| @ | at [\w-]++(?:\.\w| ?[\[(]?dot)'",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        r"ip|ipv6|address|adresse|host|client",
        _value_matches(r"\w{4}:(?:(?:\w+:){6}|.*:?(?<=:):.*)\w+"),
        "contains({text}, ':')",
    ),
    CandidateGenerator(
        "card",
        r"(?<![\w.])[0-9](?:[ -]?[0-9]){12,18}(?!\w)",
        r"card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
        f"{_value_matches('[3-6].*')} AND {passes_luhn('hit.value')}",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])\+?\(?[0-9][0-9 ()./-]{5,18}[0-9](?!\w)",
        r"tel|phone|telephone|telefon|téléphone|teléfono|mobile|cell|fax|call|whatsapp",
        _value_matches(
            r"(?:\(\d{3}\) ?|(?:1-)?\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}"
        ),
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w.-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        r"ssn|social security|taxpayer|tax id|national id",
        _value_matches(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        r"iban|account|konto|compte|cuenta",
        passes_mod97("hit.value"),
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4})(?![\w/-])",
        r"born|birth|birthday|dob|geboren|geburtsdatum|née? le|naissance|nacimiento",
        _value_matches(r"(?:.*\D)?(?:19|20)\d\d(?:-.*)?"),
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9]|AKIA)(?=[0-9_+-]*+[A-Za-z])[\w+-]{12,}+",
        r"token|secret|key|apikey|password|passwd|passwort|bearer",
        _value_matches(r"(?:gh[pousr]_|sk[-_]|xox[abp]-|AKIA)[\w-]{16,}"),
        "{has_digit} OR contains({text}, 'AKIA')",
    ),
]

# Negative context: keywords that precede a non-PII number or code, and units that follow one.
_COUNTER_CUES = (
    "order|invoice|ticket|tracking|serial|part|item|sku|isbn|ean|ref|version|build|commit|sha|md5|"
    "hash|checksum|timestamp|total|price|published|updated|available|mac"
)
_UNITS = r"%|€|(?:usd|eur|bytes|[kmg]b|km|kg|ms|people|views)\b"

# Features are low-cardinality integers, so training examples aggregate into few distinct rows.
_SHARED_FEATURES = {
    "length": "least(char_length(hit.value) DIV 4, 10)",
    "digits": f"least(char_length({extract_digits('hit.value')}), 20)",
    "groups": "least(regexp_count(hit.value, '[0-9A-Za-z]+'), 8)",
    "counter_cue": _preceded_by_cue(_COUNTER_CUES, 12),
    "assigned": r"""hit.before RLIKE r'[:=]\s*["\x27]?$'""",
    "attached": r"hit.before RLIKE r'(?:[#$€/]|\d[ ,.])$'",
    "unit": f"lower(hit.after) RLIKE r'^ ?(?:{_UNITS})'",
}
FEATURES = ["generator", "well_formed", "cue", *_SHARED_FEATURES]


def candidate_spans(text: str, has_digit: str) -> str:
    """Build SQL for the ``start``, ``end`` and ``features`` of every generator's candidates."""
    candidate_exprs = [
        f"""transform({regex_matches(text, g.pattern, g.hint.format(text=text, has_digit=has_digit))},
            hit -> named_struct('generator', {index}, 'well_formed', {g.well_formed},
                'cue', {_preceded_by_cue(g.cues, 16)}, 'start', hit.start, 'end', hit.end,
                'value', hit.value, 'before', hit.before, 'after', hit.after))"""
        for index, g in enumerate(GENERATORS)
    ]
    features = ", ".join(
        f"int({_SHARED_FEATURES.get(name, f'hit.{name}')})" for name in FEATURES
    )
    return f"""transform(concat({", ".join(candidate_exprs)}),
        hit -> named_struct('start', hit.start, 'end', hit.end, 'features', array({features})))"""
