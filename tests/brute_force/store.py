"""In-memory reference store that applies batches and updates sequentially."""

from collections import Counter, defaultdict
from datetime import datetime

from tests.brute_force import records as rec

NOW = datetime(2024, 3, 3)
CONTENT_COLUMNS = ("title", "description", "content", "icon", "metadata")
STATUS_COLUMNS = "failed_tries queued last_crawled_at created_at"
REMAINING_URL_COLUMNS = "id failed_tries canonical_url_id redirect_to_id out_links in_links has_page has_rank"


def select_columns(rows, columns):
    return [tuple(row[column] for column in columns.split()) for row in rows]


class ReferenceStore:
    def __init__(self, tables=None):
        tables = defaultdict(list) if tables is None else tables
        self.urls = {row["id"]: dict(row) for row in tables["crawl_urls"]}
        self.ids = {row["url"]: row["id"] for row in tables["crawl_urls"]}
        self.links = defaultdict(set)
        for row in tables["crawl_links"]:
            self.links[row["source_url_id"]].add(row["destination_url_id"])
        self.redirects = {
            row["source_url_id"]: dict(row) for row in tables["crawl_redirects"]
        }
        self.pages = {row["url_id"]: dict(row) for row in tables["crawl_pages"]}
        self.ranks = {row["url_id"]: row["rank"] for row in tables["crawl_ranks"]}
        self.last_id = max([0, *self.urls])
        self.evictions = Counter()

    def address(self, url_id):
        return None if url_id is None else self.urls[url_id]["url"]

    def link_pairs(self):
        return [
            (source, target)
            for source, targets in self.links.items()
            for target in targets
        ]

    def register(self, address, now):
        if address not in self.ids:
            self.last_id += 1
            self.ids[address] = self.last_id
            self.urls[self.last_id] = {
                "id": self.last_id,
                "url": address,
                "failed_tries": 0,
                "last_crawled_at": None,
                "queued": False,
                "created_at": now,
                "canonical_url_id": None,
            }

    def register_all(self, records, now):
        for record in records:
            for address in rec.all_urls(record):
                self.register(address, now)
        return self

    def stamp(self, address, now):
        self.urls[self.ids[address]].update(
            failed_tries=0, queued=False, last_crawled_at=now
        )

    def write_redirects(self, records, now):
        for record in rec.deduplicate_by(
            filter(rec.redirects, records), lambda r: r["old_url"]
        ):
            source = self.ids[record["old_url"]]
            self.redirects.setdefault(
                source, {"source_url_id": source, "created_at": now}
            ).update(
                destination_url_id=self.ids[record["url"]],
                redirect_type=record["redirect_type"],
            )
        return self

    def clear_redirects(self, records):
        for record in records:
            if record["redirect_type"] is None:
                self.redirects.pop(self.ids.get(record["url"]), None)
        return self

    def merge(self, records, now):
        self.register_all(records, now).write_redirects(records, now).clear_redirects(
            records
        )
        for record in records:
            url_id = self.ids[record["url"]]
            self.urls[url_id]["canonical_url_id"] = self.ids.get(
                record["canonical_url"]
            )
            self.links[url_id] = {self.ids[link] for link in record["links"] or []}
            for address in rec.declared_urls(record):
                self.stamp(address, now)
        for record in rec.deduplicate_by(records, rec.page_url):
            key = self.ids[rec.page_url(record)]
            page = self.pages.setdefault(key, {"url_id": key, "created_at": now})
            page.update({field: record[field] for field in CONTENT_COLUMNS})
        return self

    def ingest(self, tables):
        for batch in rec.accepted_batches(tables):
            self.merge(batch["records"], batch["received_at"])
        return self

    def delete(self, address):
        deleted_id = self.ids.pop(address, None)
        if deleted_id is None:
            return
        for table in (self.urls, self.links, self.redirects, self.pages, self.ranks):
            table.pop(deleted_id, None)
        for targets in self.links.values():
            targets.discard(deleted_id)
        self.redirects = {
            k: r
            for k, r in self.redirects.items()
            if r["destination_url_id"] != deleted_id
        }
        for row in self.urls.values():
            if row["canonical_url_id"] == deleted_id:
                row["canonical_url_id"] = None

    def report(self, update):
        if update["url"] in self.ids:
            self.urls[self.ids[update["url"]]]["failed_tries"] = update["failed_tries"]
            if update["failed_tries"] >= 5:
                self.delete(update["url"])
                self.evictions[update["url"]] += 1

    def evict(self, tables):
        for update in rec.updates_in_order(tables):
            self.report(update)
        return self

    def replay(self, tables):
        events = [
            (b["received_at"], 0, b["batch_id"], b)
            for b in rec.accepted_batches(tables)
        ]
        events += [
            (u["reported_at"], 1, u["update_id"], u)
            for u in rec.updates_in_order(tables)
        ]
        for event_time, is_update, _, event in sorted(events):
            if is_update:
                self.report(event)
            else:
                self.merge(event["records"], event_time)
        return self

    def profiles(self):
        in_links = Counter(target for _, target in self.link_pairs())
        for url_id, row in self.urls.items():
            redirect = self.redirects.get(url_id, {})
            page = self.pages.get(url_id, {})
            yield row | {
                "canonical_url": self.address(row["canonical_url_id"]),
                "redirect_to_id": redirect.get("destination_url_id"),
                "redirect_url": self.address(redirect.get("destination_url_id")),
                "redirect_type": redirect.get("redirect_type"),
                "title": page.get("title"),
                "content": page.get("content"),
                "out_links": len(self.links.get(url_id, ())),
                "in_links": in_links[url_id],
                "has_page": url_id in self.pages,
                "has_rank": url_id in self.ranks,
                "evictions": self.evictions[row["url"]],
            }

    def listed_urls(self):
        return select_columns(self.profiles(), f"url {STATUS_COLUMNS} canonical_url")

    def listed_links(self):
        return [
            (self.address(source), self.address(target))
            for source, target in self.link_pairs()
        ]

    def listed_redirects(self):
        for source, row in self.redirects.items():
            target = self.address(row["destination_url_id"])
            yield self.address(source), target, row["redirect_type"], row["created_at"]

    def listed_pages(self):
        for url_id, page in self.pages.items():
            yield self.address(url_id), *(
                page[field] for field in CONTENT_COLUMNS
            ), page["created_at"]


def loaded(tables):
    return ReferenceStore(tables).merge(rec.valid_staged_records(tables), NOW)


def register_staged_urls(tables):
    return ReferenceStore(tables).register_all(rec.valid_staged_records(tables), NOW)


def requested(tables, action):
    return {row["url"] for row in tables["url_requests"] if row["action"] == action}


def open_store(tables):
    for name in ("urls", "links", "redirects", "pages", "ranks"):
        keys = [next(iter(row.values())) for row in tables[f"crawl_{name}"]]
        yield "new", name, 0, None
        yield "reopened", name, len(keys), max(keys, default=None)


def ingest_crawl_batches(tables):
    columns = (
        "canonical_url redirect_url redirect_type title content out_links in_links"
    )
    return select_columns(
        ReferenceStore(tables).ingest(tables).profiles(),
        f"url id {STATUS_COLUMNS} {columns}",
    )


def bootstrap_store_from_files(tables):
    return _all_rows(ReferenceStore().ingest(tables))


def ingest_batch(tables):
    return _all_rows(loaded(tables))


def _all_rows(store):
    rows = [
        ("urls", *row)
        for row in select_columns(store.profiles(), "url canonical_url created_at")
    ]
    rows += [("links", *link, None) for link in store.listed_links()]
    rows += [("redirects", *row[:2], row[-1]) for row in store.listed_redirects()]
    return rows + [("pages", row[0], None, row[-1]) for row in store.listed_pages()]


def replay_crawl_and_failures(tables):
    columns = (
        "canonical_url redirect_url out_links in_links has_page has_rank evictions"
    )
    return select_columns(
        ReferenceStore(tables).replay(tables).profiles(),
        f"url {STATUS_COLUMNS} {columns}",
    )


def stream_ingest(tables):
    return ReferenceStore(tables).ingest(tables).listed_pages()


def bulk_load_with_quarantine(tables):
    store = loaded(tables)
    valid_records = rec.valid_staged_records(tables)
    outcomes = {record["seq"]: "page_taken" for record in valid_records}
    outcomes |= {
        record["seq"]: "merged"
        for record in rec.deduplicate_by(valid_records, rec.page_url)
    }
    for record in tables["staged_pages"]:
        if record["seq"] in outcomes:
            url_id = store.ids[record["url"]]
            stored_values = len(store.links[url_id]), store.urls[url_id]["created_at"]
            yield record["seq"], outcomes[record["seq"]], *stored_values
        else:
            yield record["seq"], rec.first_record_violation(
                record
            ) or "duplicate", None, None


def register_new_urls(tables):
    existing_urls = ReferenceStore(tables).urls
    new_urls = [
        row
        for row in register_staged_urls(tables).urls.values()
        if row["id"] not in existing_urls
    ]
    return select_columns(new_urls, "url id failed_tries queued created_at")


def discover_urls(tables):
    return [row[:1] for row in register_new_urls(tables)]


def upsert_fetched_urls(tables):
    store = ReferenceStore(tables)
    for record in rec.valid_staged_records(tables):
        store.register(record["url"], NOW)
        store.stamp(record["url"], NOW)
    return select_columns(store.urls.values(), f"url {STATUS_COLUMNS}")


def mark_crawled(tables):
    return select_columns(loaded(tables).urls.values(), f"url {STATUS_COLUMNS}")


def update_canonicals(tables):
    return select_columns(loaded(tables).profiles(), "url canonical_url")


def upsert_urls(tables):
    return select_columns(
        loaded(tables).profiles(), f"url id {STATUS_COLUMNS} canonical_url"
    )


def upsert_redirects(tables):
    return (
        register_staged_urls(tables)
        .write_redirects(rec.valid_staged_records(tables), NOW)
        .listed_redirects()
    )


def clear_redirects(tables):
    remaining = (
        ReferenceStore(tables)
        .clear_redirects(rec.valid_staged_records(tables))
        .redirects.values()
    )
    return select_columns(
        remaining, "source_url_id destination_url_id redirect_type created_at"
    )


def merge_redirects(tables):
    return loaded(tables).listed_redirects()


def extract_links(tables):
    return {
        (r["url"], link)
        for r in rec.valid_staged_records(tables)
        for link in r["links"] or []
    }


def replace_outlinks(tables):
    return loaded(tables).listed_links()


def canonical_pages(tables):
    deduplicated = rec.deduplicate_by(rec.valid_staged_records(tables), rec.page_url)
    return [
        (rec.page_url(r), *(r[field] for field in CONTENT_COLUMNS))
        for r in deduplicated
    ]


def upsert_pages(tables):
    return loaded(tables).listed_pages()


def link_changes(tables):
    before = set(ReferenceStore(tables).listed_links())
    after = set(replace_outlinks(tables))
    return [(*link, "added" if link in after else "removed") for link in before ^ after]


def page_changes(tables):
    store = ReferenceStore(tables)
    for record in rec.deduplicate_by(rec.valid_staged_records(tables), rec.page_url):
        address = rec.page_url(record)
        page = store.pages.get(store.ids.get(address))
        changed = [
            page is None or page[field] != record[field] for field in CONTENT_COLUMNS
        ]
        change_type = (
            "text" if any(changed[:3]) else "other" if any(changed) else "same"
        )
        yield address, record["seq"], change_type if page else "new", address != record[
            "url"
        ]


def evict_failed_urls(tables):
    return select_columns(
        ReferenceStore(tables).evict(tables).profiles(), REMAINING_URL_COLUMNS
    )


def delete_urls(tables):
    store = ReferenceStore(tables)
    for address in requested(tables, "delete"):
        store.delete(address)
    return select_columns(store.profiles(), REMAINING_URL_COLUMNS)


def rekey_urls(tables):
    store = ReferenceStore(tables)
    changes = set(select_columns(tables["id_changes"], "id new_id"))
    changes = [
        (old, new)
        for old, new in changes
        if old in store.urls and new not in (None, old)
    ]
    old_id_counts = Counter(old for old, _ in changes)
    new_id_counts = Counter(new for _, new in changes)
    referenced_ids = {
        *store.redirects,
        *(row["destination_url_id"] for row in store.redirects.values()),
    }
    referenced_ids |= {row["canonical_url_id"] for row in store.urls.values()}
    statuses, id_mapping = {}, {}
    for old, new in changes:
        if old_id_counts[old] > 1 or new_id_counts[new] > 1:
            statuses[old] = "conflict"
        elif new in store.urls:
            statuses[old] = "id_in_use"
        elif old in referenced_ids:
            statuses[old] = "referenced"
        else:
            statuses[old], id_mapping[old] = "applied", new
    for row in store.profiles():
        url_id = row["id"]
        max_target_id = max(
            (id_mapping.get(target, target) for target in store.links.get(url_id, ())),
            default=None,
        )
        url_stats = (
            row["out_links"],
            row["in_links"],
            max_target_id,
            row["has_page"],
            row["has_rank"],
        )
        yield row["url"], id_mapping.get(url_id, url_id), statuses.get(
            url_id, "untouched"
        ), *url_stats


def prune_unreferenced_urls(tables):
    store = ReferenceStore(tables)
    referenced_ids = {url_id for link in store.link_pairs() for url_id in link} | {
        *store.pages,
        *store.redirects,
    }
    referenced_ids |= {row["destination_url_id"] for row in store.redirects.values()}
    referenced_ids |= {
        r["canonical_url_id"]
        for r in store.urls.values()
        if r["canonical_url_id"] != r["id"]
    }
    candidates = [
        row
        for row in store.profiles()
        if not row["last_crawled_at"] and not row["queued"]
    ]
    return select_columns(
        [row for row in candidates if row["id"] not in referenced_ids],
        "id url created_at has_rank",
    )
