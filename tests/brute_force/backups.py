"""Row-by-row reference implementations of the integrity checks and backup restore."""

STRUCTS = {
    "urls": "url_row",
    "links": "link_row",
    "redirects": "redirect_row",
    "pages": "page_row",
    "ranks": "rank_row",
}
NULLABLE_COLUMNS = {
    "last_crawled_at",
    "canonical_url_id",
    "title",
    "description",
    "metadata",
    "icon",
}
FOREIGN_KEYS = {
    "urls": ["canonical_url_id"],
    "links": ["source_url_id", "destination_url_id"],
    "redirects": ["source_url_id", "destination_url_id"],
    "pages": ["url_id"],
    "ranks": ["url_id"],
}


def _primary_key(table, row):
    return tuple(row.values())[: 2 if table == "links" else 1]


def _has_null(row):
    return any(
        value is None and column not in NULLABLE_COLUMNS
        for column, value in row.items()
    )


def _exceeds_max_length(row):
    return len(row.get("url") or row.get("icon") or "") > 2048


def _count_duplicates(keys):
    keys = [key for key in keys if None not in key]
    return len(keys) - len(set(keys))


def check_integrity(tables):
    live = {table: tables[f"crawl_{table}"] for table in STRUCTS}
    backup = {
        table: [row[struct] for row in tables["backup_rows"] if row[struct] is not None]
        for table, struct in STRUCTS.items()
    }
    for label, store in (("live", live), ("backup", backup)):
        valid_ids = {row["id"] for row in store["urls"]} | {None}
        for table, rows in store.items():
            yield label, table, "not_null", sum(map(_has_null, rows))
            yield label, table, "primary_key", _count_duplicates(
                _primary_key(table, row) for row in rows
            )
            if table == "urls":
                yield label, table, "unique_url", _count_duplicates(
                    (row["url"],) for row in rows
                )
            if table in ("urls", "pages"):
                yield label, table, "too_long", sum(map(_exceeds_max_length, rows))
            for column in FOREIGN_KEYS[table]:
                yield label, table, column, sum(
                    row[column] not in valid_ids for row in rows
                )


def restore_backup(tables):
    outcomes, seen_keys, unique_rows = {}, set(), []
    for entry in sorted(tables["backup_rows"], key=lambda entry: entry["row_id"]):
        populated = [
            (table, entry[struct]) for table, struct in STRUCTS.items() if entry[struct]
        ]
        if (
            len(populated) != 1
            or _has_null(populated[0][1])
            or _exceeds_max_length(populated[0][1])
        ):
            outcomes[entry["row_id"]] = "invalid"
            continue
        table, row = populated[0]
        keys = {(table, _primary_key(table, row))} | (
            {row["url"]} if table == "urls" else set()
        )
        if keys & seen_keys:
            outcomes[entry["row_id"]] = "duplicate"
        else:
            unique_rows.append((entry["row_id"], table, row))
        seen_keys |= keys
    restored_ids = {row["id"] for _, table, row in unique_rows if table == "urls"} | {
        None
    }
    for row_id, table, row in unique_rows:
        has_valid_refs = all(
            row[column] in restored_ids for column in FOREIGN_KEYS[table]
        )
        outcomes[row_id] = (
            "loaded" if has_valid_refs else "repaired" if table == "urls" else "orphan"
        )
    return outcomes.items()
