"""Generate training examples for unannotated corpora by injecting synthetic values into text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.llm.pii.expressions import passes_luhn, passes_mod97

# Template placeholders for a random digit, a digit from 2 to 9, a hexadecimal digit, a letter, and
# an alphanumeric character. A trailing "?" is a Luhn check digit, and a trailing "??" is the two
# digits that make an IBAN checksum valid.
_ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "&": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
}
# Each entry holds a PII kind (empty for a hard negative), prefix phrases, and value templates.
# Alternatives are separated by "|", and an empty phrase adds no prefix.
_VALUE_TEMPLATES = [
    (
        "email",
        "||Email: |contact ",
        "~~~~ [at] ~~~~ [dot] com|~~.~~~(at)~~~~.org|~~~~ @ ~~~~.de",
    ),
    ("email", "|write to ", "~~~~~ at ~~~~~~ dot com|~~~.~~~~## at ~~~~ dot co dot uk"),
    ("email", "E-mail: |mail ", "~~~~~ at ~~~~~.org"),
    (
        "",
        "|| available ",
        "~~~~~ at ~~~~~~.com|~~~~ at ~~~~~.txt|~~~ at ##.##|~~~~ at ~~~ dot ~~~~~",
    ),
    (
        "ip",
        "|IP: |client ",
        "2001:db8:&&&&:&&&&:&&&:&&&&:&&:&&&&|2001:db8::&&&&|2&&&:&&&::&&:&&&&",
    ),
    ("", "|at |MAC address ", "1#:3#:0#|&&:&&:&&:&&:&&:&&|#:#:#|add::face|::1"),
    (
        "card",
        "||card ",
        "37## ###### ####?|34############?|36## ###### ###?|4###########?",
    ),
    ("card", "||Visa: ", "4### #### #### ###?|5##############?"),
    (
        "card",
        "card number |Visa |credit card: |tarjeta ",
        "4###############|5###-####-####-####",
    ),
    (
        "",
        "|||order |tracking no. ",
        "################|#############|#### #### #### ####|##############",
    ),
    ("", "ISBN |EAN: |serial ", "978-#-####-####-#|4###########?|35############?"),
    (
        "phone",
        "||call |Tel: ",
        "(###) ###-####|%##-###-####|%##.###.####|1-%##-###-####|0% ## ## ## ##",
    ),
    (
        "phone",
        "Phone: |tel. |call me on |Telefon |fax ",
        "0## #######|%#########|###-####|0#### ######",
    ),
    (
        "phone",
        "mobile |teléfono: |phone number is ",
        "%## ### ###|%## ### ####|0##/########|%########",
    ),
    (
        "",
        "|||total |ref: ",
        "#######|##########|19##-20##|# ### ###|##.######|1.%.####|### ### ###",
    ),
    (
        "",
        "||version ",
        "%##.#.%##.%##|10.#.#####.###|## ## ## ##|#########|####-####-##",
    ),
    ("", "order |part no. |invoice #", "%##-###-####|%##-%#-%###|##########"),
    ("national_id", "|SSN: |social security no. ", "1##-%#-%###|4##-%#-%###"),
    ("national_id", "SSN |tax id: ", "#########|### ## ####"),
    (
        "iban",
        "|IBAN: ",
        "DE## #### #### #### #### ??|GB##BANK############??|ES####################??",
    ),
    (
        "iban",
        "IBAN |account: ",
        "FR## #### #### #### #### #### ###|DE####################",
    ),
    ("", "||item ", "AB##############|XK## #### ####|SN##########"),
    (
        "birth_date",
        "born |DOB: |date of birth: |geboren am |née le ",
        "19##-0%-1#|1#.0%.19##|%/2#/200#",
    ),
    ("", "|||on |published: ", "20##-0%-1#|19##-0%-2#|1#.0%.19##|%/2#/201#"),
    (
        "secret",
        'token = "|api_key: |SECRET=|Bearer |password is ',
        f"{'&' * 40}|{'*' * 31}#|{'*' * 13}#",
    ),
    ("secret", "|key: ", f"ghp_{'*' * 35}#|sk-{'*' * 23}#"),
    (
        "",
        "||commit |sha: |id = ",
        f"{'&' * 40}|{'&' * 32}|{'*' * 13}#|~~~~~-~~~~~~-20##|~~~~_~~~~~~_v#",
    ),
]
_PROSE_CHARS = 80


def generate_synthetic_examples(
    documents: DataFrame, n_examples: int = 6_000, max_snippets: int = 500
) -> DataFrame:
    """Generate ``n_examples`` short rows of ``text`` and labeled ``spans`` for ``train_pii_model``.

    Each row has one value, either PII or a hard negative, inserted into a snippet from one of at
    most ``max_snippets`` documents. If there are no documents, the values have no surrounding prose.
    """
    snippets = (
        documents.filter(f"char_length(text) >= {_PROSE_CHARS}")
        .selectExpr(
            f"substr(text, char_length(text) DIV 2 - 39, {_PROSE_CHARS}) AS prose"
        )
        .orderBy(F.xxhash64("prose"))
        .limit(max_snippets)
        .agg(
            F.expr(
                "sort_array(collect_list(regexp_replace(prose, '[0-9@]', ''))) AS carriers"
            )
        )
    )

    def pick_by_hash(choices: str, salt: str) -> str:
        return f"{choices}[pmod(xxhash64(example, {salt}), size({choices}))]"

    templates = F.array(*(F.array(*map(F.lit, entry)) for entry in _VALUE_TEMPLATES))
    alphabets = F.create_map(
        *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
    )
    random_char = pick_by_hash("split(alphabets[mark], '')", "place")
    suffix = "right(string(number), length(draft) - length(stem))"
    is_valid = f"if(draft LIKE '%??', {passes_mod97('value')}, {passes_luhn('value')})"
    valid_values = f"filter(transform(sequence(100, 199), number -> stem || {suffix}), value -> {is_valid})"
    return (
        snippets.select(
            "carriers",
            F.explode(F.sequence(F.lit(1), F.lit(n_examples))).alias("example"),
        )
        .selectExpr(
            "example", pick_by_hash("array_append(carriers, '')", "-1") + " AS prose"
        )
        .repartition(8)
        .withColumns({"forms": templates, "alphabets": alphabets})
        .withColumn("form", F.expr(pick_by_hash("forms", "-2")))
        .withColumn("template", F.expr(pick_by_hash("split(form[2], '[|]')", "-3")))
        .selectExpr(
            "form[0] AS kind",
            f"left(prose, {_PROSE_CHARS // 2}) || ' ' || "
            + pick_by_hash("split(form[1], '[|]')", "-4")
            + " AS opening",
            f"substr(prose, {_PROSE_CHARS // 2 + 1}) AS closing",
            f"""concat_ws('', transform(split(template, ''),
                (mark, place) -> coalesce({random_char}, mark))) AS draft""",
        )
        .withColumn("stem", F.expr("replace(draft, '?')"))
        .withColumn("value", F.expr(f"if(stem = draft, draft, {valid_values}[0])"))
        .selectExpr(
            "concat(opening, value, ', ', closing) AS text",
            """filter(array(named_struct('kind', kind, 'start', char_length(opening),
                'end', char_length(opening || value))), span -> span.kind != '') AS spans""",
        )
    )
