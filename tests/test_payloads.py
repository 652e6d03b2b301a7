"""Fuzz tests comparing the JSON reader with Python's parser on random and corrupted payloads."""

import json
import random
from datetime import datetime

from crawlweave.operators.search.presentation import with_language
from crawlweave.queries import batches
from tests.brute_force import records
from tests.comparison import assert_same_rows, mask_nondeterministic_values
from tests.datasets import Dataset

KEYS = [*records.TEXT_KEYS, "metadata", "links", "links", "redirect_type", "other"]
LITERALS = (
    "null true 0 -0 301 -2147483649 1.50 1e2 1E-400 0.1234567890123456789 1" + "0" * 30
)
STRINGS = [
    "",
    "a",
    "301",
    "null",
    "1.5",
    "[]",
    '{"url": "a"}',
    '"',
    "\\",
    "é🌿\n",
    '"metadata": "',
]


def nested_json(depth, value="0"):
    for level in range(depth):
        value = f'{{"url": {value}}}' if level % 3 == 1 else f"[{value}, 1.50]"
    return value


def random_json(rng, depth, kind=None):
    kind = kind or rng.choice(
        ["literal", "string", "string"] + ["array", "object"] * (depth > 0)
    )
    if kind == "array" and rng.random() < 0.05:
        return nested_json(rng.randint(13, 200), random_json(rng, 1))
    whitespace = rng.choice(["", "", " ", "\n\t"])
    if kind == "literal":
        return rng.choice(LITERALS.split())
    if kind == "string":
        return json.dumps(rng.choice(STRINGS), ensure_ascii=rng.random() < 0.5)
    values = [random_json(rng, depth - 1) + whitespace for _ in range(rng.randrange(6))]
    if kind == "array":
        return f"[{whitespace}{','.join(values)}]"
    members = (
        f'{whitespace}"{rng.choice(KEYS)}"{whitespace}:{whitespace}{value}'
        for value in values
    )
    return f"{{{','.join(members)}}}"


def random_payload(rng):
    """Generate a random payload. About one in three is corrupted at a random offset."""
    kinds = rng.choices(["object", "object", "object", None], k=rng.randrange(4))
    payload = f"[{', '.join(random_json(rng, 3, kind) for kind in kinds)}]"
    if rng.random() < 1 / 3 and "\\ud" not in payload:
        offset = rng.randrange(len(payload) + 1)
        replacement = rng.choice(["", *"[]{}\",:'x0 "])
        return payload[:offset] + replacement + payload[offset + rng.randrange(2) :]
    return payload


def test_parsing_and_validation_match_python_on_random_payloads(spark, tmp_path):
    rng = random.Random(11)
    nested_array = "[" * 40 + "]" * 40
    payloads = [random_payload(rng) for _ in range(3000)]
    payloads.append(
        f'[{{"metadata": {nested_array}, "url": "after a deep value", "links": 0}}]'
    )
    payloads.append(
        json.dumps(
            [{"url": "long", "content": '\\"' * 300_000, "links": ["a"] * 50_000}]
        )
    )
    rows = [
        {"batch_id": batch_id, "received_at": datetime(2024, 3, 1), "payload": payload}
        for batch_id, payload in enumerate(payloads)
    ]
    dataset = Dataset.write(tmp_path, crawl_batches=rows)

    errors_df = batches.validate_batches(spark, dataset.path)
    assert_same_rows(errors_df.collect(), records.validate_batches(dataset))
    parsed_df = batches.read_batch_records(spark, dataset.path)
    assert_same_rows(
        mask_nondeterministic_values(parsed_df.collect(), parsed_df.columns),
        mask_nondeterministic_values(
            records.read_batch_records(dataset), parsed_df.columns
        ),
    )


def test_deeply_nested_value_does_not_affect_rest_of_batch(spark, tmp_path):
    double_encoded_record = json.dumps('{"url":"ghost","content":"boo"}')
    payload = f"""[{double_encoded_record}, {{"url": "deep", "content": "", "other": {nested_json(500)}}},
        {{"url": "a", "content": "", "ti\\u0074le": 1.50, "metadata": [0.1234567890123456789]}},
        {{"url": "b", "content": "", "metadata": "hello"}}]"""
    row = {"batch_id": 1, "received_at": datetime(2024, 3, 1), "payload": payload}
    path = Dataset.write(tmp_path, crawl_batches=[row]).path
    errors = batches.validate_batches(spark, path).collect()
    assert sorted(errors) == [(1, 0, "null_content"), (1, 0, "null_url")]
    parsed_df = batches.read_batch_records(spark, path).orderBy("position")
    assert parsed_df["url", "title", "metadata"].collect() == [
        (None, None, None),
        ("deep", None, None),
        ("a", "1.50", "[0.1234567890123456789]"),
        ("b", None, '"hello"'),
    ]


def test_language_accepts_only_strings_in_deeply_nested_metadata(spark):
    cases = {
        "5": "unknown",
        '"5"': "5",
        "true": "unknown",
        '"FR"': "fr",
        '["de"]': "unknown",
    }
    rows = [(f'{{"a": {nested_json(40)}, "lang": {value}}}',) for value in cases]
    pages_df = with_language(spark.createDataFrame(rows, "metadata string"))
    assert [page.lang for page in pages_df.collect()] == list(cases.values())
