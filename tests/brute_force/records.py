"""Record-by-record reference implementations of batch parsing and validation."""

import json
import re
from collections import Counter

TEXT_KEYS = (
    "url",
    "old_url",
    "canonical_url",
    "title",
    "description",
    "content",
    "icon",
)


def _reject_json_constant(constant):
    raise ValueError(constant)


DECODER = json.JSONDecoder(parse_constant=_reject_json_constant)


def parts(raw_json):
    """Return the raw text of each element of a JSON array, or each key and value of an object."""
    fragments, offset = [], 0
    while True:
        offset = re.compile(r"\s*[\[{,:]?\s*").match(raw_json, offset).end()
        if raw_json[offset] in "]}":
            return fragments
        _, end = DECODER.raw_decode(raw_json, offset)
        fragments.append(raw_json[offset:end])
        offset = end


def as_text(raw_json):
    if raw_json is None or raw_json == "null":
        return None
    return json.loads(raw_json) if raw_json.startswith('"') else raw_json


def parse_record(raw_json):
    fragments = parts(raw_json) if raw_json.startswith("{") else []
    fields = dict(zip(map(json.loads, fragments[::2]), fragments[1::2]))
    record = {key: as_text(fields.get(key)) for key in TEXT_KEYS}
    status = as_text(fields.get("redirect_type"))
    links = fields.get("links")
    is_integer = (
        status
        and re.fullmatch("[+-]?[0-9]+", status)
        and -(2**31) <= int(status) < 2**31
    )
    is_array = links is not None and links.startswith("[")
    return record | {
        "metadata": fields.get("metadata"),
        "redirect_type": int(status) if is_integer else None,
        "bad_redirect_type": status is not None and not is_integer,
        "links": [as_text(link) for link in parts(links)] if is_array else None,
        "links_not_array": links is not None and not is_array,
    }


def parse_payload(payload):
    """Parse a payload into records. Return [] if it is None, or None if it is not a JSON array."""
    if payload is None:
        return []
    try:
        if not isinstance(DECODER.decode(payload), list):
            return None
    except ValueError:
        return None
    return [
        parse_record(raw_json) | {"seq": seq}
        for seq, raw_json in enumerate(parts(payload))
    ]


def page_url(record):
    return record["url"] if record["canonical_url"] is None else record["canonical_url"]


def redirects(record):
    return record["redirect_type"] is not None and record["old_url"] not in (
        None,
        record["url"],
    )


def declared_urls(record):
    return [
        record[key]
        for key in ("url", "old_url", "canonical_url")
        if record[key] is not None
    ]


def all_urls(record):
    return declared_urls(record) + [
        link for link in record["links"] or [] if link is not None
    ]


def deduplicate_by(records, key):
    first_by_key = {}
    for record in sorted(records, key=lambda record: record["seq"]):
        first_by_key.setdefault(key(record), record)
    return list(first_by_key.values())


def deduplicate_by_url(records):
    return deduplicate_by(records, lambda record: record["url"])


def address_faults(record):
    checks = {
        "null_url": record["url"] is None or None in (record["links"] or []),
        "url_too_long": any(len(url) > 2048 for url in all_urls(record)),
        "icon_too_long": len(record["icon"] or "") > 2048,
        "links_not_array": record.get("links_not_array"),
    }
    return [rule for rule, is_violated in checks.items() if is_violated]


def find_violations(records):
    if records is None:
        return [(-1, "not_an_array")]
    deduped = deduplicate_by_url(records)
    violations = [
        (r["seq"], "bad_redirect_type") for r in records if r.get("bad_redirect_type")
    ]
    violations += [(r["seq"], rule) for r in deduped for rule in address_faults(r)]
    violations += [
        (r["seq"], "null_content")
        for r in deduplicate_by(deduped, page_url)
        if r["content"] is None
    ]
    return violations


def first_record_violation(record):
    violations = address_faults(record) + ["null_content"] * (record["content"] is None)
    return violations[0] if violations else None


def valid_staged_records(tables):
    return deduplicate_by_url(
        r for r in tables["staged_pages"] if first_record_violation(r) is None
    )


def batches_in_order(tables):
    """Return batches deduplicated by ID and sorted by time, each with its parsed ``records``."""
    batches = {batch["batch_id"]: batch for batch in tables["crawl_batches"]}.values()
    batches = sorted(
        batches, key=lambda batch: (batch["received_at"], batch["batch_id"])
    )
    return [batch | {"records": parse_payload(batch["payload"])} for batch in batches]


def accepted_batches(tables):
    valid_batches = [
        b for b in batches_in_order(tables) if not find_violations(b["records"])
    ]
    return [
        batch | {"records": deduplicate_by_url(batch["records"])}
        for batch in valid_batches
    ]


def updates_in_order(tables):
    updates = {
        update["update_id"]: update for update in tables["failure_updates"]
    }.values()
    valid_updates = [
        u for u in updates if u["url"] is not None and u["failed_tries"] is not None
    ]
    return sorted(
        valid_updates, key=lambda update: (update["reported_at"], update["update_id"])
    )


def read_batch_records(tables):
    for batch in batches_in_order(tables):
        for r in batch["records"] or []:
            link_count = None if r["links"] is None else len(r["links"])
            texts = (r[key] for key in TEXT_KEYS)
            yield batch["batch_id"], r["seq"], *texts, r[
                "redirect_type"
            ], link_count, r["metadata"]


def validate_batches(tables):
    return [
        (b["batch_id"], *v)
        for b in batches_in_order(tables)
        for v in find_violations(b["records"])
    ]


def accepted_records(tables):
    for batch in batches_in_order(tables):
        if find_violations(batch["records"]):
            continue
        url_counts = Counter(record["url"] for record in batch["records"])
        deduped = deduplicate_by_url(batch["records"])
        page_rows = deduplicate_by(deduped, page_url)
        redirect_rows = deduplicate_by(
            filter(redirects, deduped), lambda record: record["old_url"]
        )
        for r in deduped:
            lineage = (batch["batch_id"], r["url"], r["seq"], batch["received_at"])
            yield *lineage, page_url(r), url_counts[
                r["url"]
            ] - 1, r in page_rows, r in redirect_rows


def dedup_batch(tables):
    for record in deduplicate_by_url(tables["staged_pages"]):
        fields = [value for key, value in record.items() if key != "links"]
        yield *fields, None if record["links"] is None else len(record["links"])


def validate_batch(tables):
    return find_violations(tables["staged_pages"])
