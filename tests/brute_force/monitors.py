"""Expected output of the streaming monitors after all input has been processed."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.brute_force import records as rec
from tests.brute_force.graph import host
from tests.brute_force.store import ReferenceStore


def _fetches_by_url(tables):
    fetches = defaultdict(list)
    for batch in rec.accepted_batches(tables):
        for record in batch["records"]:
            fetches[record["url"]].append((batch["received_at"], record["content"]))
    return fetches


def _failures(tables):
    return [
        update for update in rec.updates_in_order(tables) if update["failed_tries"] > 0
    ]


def stream_evictions(tables):
    store = ReferenceStore(tables)
    link_counts = Counter(
        endpoint for link in store.link_pairs() for endpoint in set(link)
    )
    for update in rec.updates_in_order(tables):
        if update["failed_tries"] >= 5 and update["url"] in store.ids:
            url_id = store.ids.pop(update["url"])
            cause = update["reported_at"], update["update_id"]
            yield url_id, update["url"], *cause, link_counts[
                url_id
            ], url_id in store.pages


def stream_crawl_throughput(tables):
    hourly_counts = defaultdict(list)
    for batch in rec.batches_in_order(tables):
        hour = batch["received_at"].replace(minute=0, second=0, microsecond=0)
        crawler = "unknown" if batch["crawler"] is None else batch["crawler"]
        is_rejected = bool(rec.find_violations(batch["records"]))
        records = batch["records"] or []
        accepted_count = 0 if is_rejected else len(rec.deduplicate_by_url(records))
        hourly_counts[hour, crawler].append(
            (1, is_rejected, len(records), accepted_count)
        )
    return [(*key, *map(sum, zip(*counts))) for key, counts in hourly_counts.items()]


def stream_url_discovery(tables):
    stored = ReferenceStore(tables).ids
    first_seen = {}
    declared = set()
    for batch in rec.accepted_batches(tables):
        for record in batch["records"]:
            declared.update(rec.declared_urls(record))
            for url in rec.all_urls(record):
                first_seen.setdefault(url, (batch["received_at"], batch["batch_id"]))
    return [
        (url, *first, url not in declared)
        for url, first in first_seen.items()
        if url not in stored
    ]


def stream_content_changes(tables):
    for url, fetches in _fetches_by_url(tables).items():
        change_times = [
            curr[0] for prev, curr in pairwise(fetches) if prev[1] != curr[1]
        ]
        yield url, len(fetches), len(change_times), fetches[-1][0], max(
            change_times, default=None
        )


def stream_host_outages(tables):
    sessions_by_host = defaultdict(list)
    for update in _failures(tables):
        if hostname := host(update["url"]):
            sessions = sessions_by_host[hostname]
            event_time = update["reported_at"]
            if not sessions or event_time - sessions[-1][-1]["reported_at"] > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(update)
    for hostname, sessions in sessions_by_host.items():
        for session in sessions:
            if (url_count := len({update["url"] for update in session})) >= 3:
                yield hostname, session[0]["reported_at"], session[-1][
                    "reported_at"
                ], len(session), url_count


def stream_failure_recoveries(tables):
    fetches = _fetches_by_url(tables)
    for update in _failures(tables):
        failed_at = update["reported_at"]
        recoveries = (
            ts
            for ts, _ in fetches[update["url"]]
            if failed_at < ts <= failed_at + timedelta(hours=6)
        )
        yield update["update_id"], update["url"], update[
            "failed_tries"
        ], failed_at, next(recoveries, None)
