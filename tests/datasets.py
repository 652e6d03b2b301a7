"""Parquet test datasets, read and written without Spark."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_ENDPOINT_COLUMNS = {"source_url_id": _ID, "destination_url_id": _ID}
_TEXT_COLUMNS = {"title": _TEXT, "description": _TEXT, "content": _TEXT}
COLUMNS = {
    "crawl_urls": {
        "id": _ID,
        "url": _TEXT,
        "failed_tries": pa.int16(),
        "last_crawled_at": _TIME,
        "queued": pa.bool_(),
        "created_at": _TIME,
        "canonical_url_id": _ID,
    },
    "crawl_links": _ENDPOINT_COLUMNS,
    "crawl_redirects": _ENDPOINT_COLUMNS
    | {"redirect_type": pa.int32(), "created_at": _TIME},
    "crawl_pages": {
        "url_id": _ID,
        **_TEXT_COLUMNS,
        "metadata": _TEXT,
        "created_at": _TIME,
        "icon": _TEXT,
    },
    "crawl_ranks": {"url_id": _ID, "rank": pa.float64()},
    "crawl_batches": {
        "batch_id": _ID,
        "crawler": _TEXT,
        "received_at": _TIME,
        "payload": _TEXT,
    },
    "staged_pages": {
        "seq": _ID,
        "url": _TEXT,
        "old_url": _TEXT,
        **_TEXT_COLUMNS,
        "icon": _TEXT,
        "metadata": _TEXT,
        "links": pa.list_(_TEXT),
        "redirect_type": pa.int32(),
        "canonical_url": _TEXT,
    },
    "failure_updates": {
        "update_id": _ID,
        "url": _TEXT,
        "failed_tries": pa.int16(),
        "reported_at": _TIME,
    },
    "id_changes": {"id": _ID, "new_id": _ID},
    "url_requests": {"request_id": _ID, "action": _TEXT, "url": _TEXT},
    "search_queries": {
        "query_id": _ID,
        "query": _TEXT,
        "asked_at": _TIME,
        "chosen_url_id": _ID,
    },
}
BACKUP_STRUCTS = {
    f"{kind}_row": f"crawl_{kind}s"
    for kind in ("url", "link", "redirect", "page", "rank")
}
COLUMNS["backup_rows"] = {"row_id": _ID} | {
    struct: pa.struct(COLUMNS[table]) for struct, table in BACKUP_STRUCTS.items()
}


def write_rows(path, table_name, rows):
    """Write dicts to a Parquet file using the schema of ``table_name``; missing keys become nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[table_name])), path
    )


class Dataset(dict):
    """A dataset directory whose tables are lazily loaded as lists of dicts."""

    def __init__(self, path):
        super().__init__()
        self.path = str(path)

    @classmethod
    def write(cls, path, **tables):
        """Create a dataset directory from the given tables; omitted tables are written empty."""
        for name in COLUMNS:
            write_rows(f"{path}/{name}.parquet", name, tables.get(name, []))
        return cls(path)

    def __missing__(self, name):
        self[name] = pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
        return self[name]
