"""Schemas and limits for the store tables and input feeds."""

from dataclasses import dataclass

# Maximum length of a stored URL or icon, in code points.
MAX_URL_LENGTH = 2048
# A URL is deleted when an update sets its failure counter to this value or more.
EVICTION_THRESHOLD = 5


@dataclass(frozen=True)
class TableSpec:
    """Columns and constraints of one store table.

    Attributes:
        columns: Mapping of column name to Spark type, in storage order.
        key: Primary key columns.
        optional: Nullable columns.
        url_ids: Foreign key columns that reference ``urls.id``.
        address: The column limited to ``MAX_URL_LENGTH``, if any.
    """

    columns: dict[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    url_ids: tuple[str, ...] = ()
    address: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


STORE_TABLES = {
    "urls": TableSpec(
        columns={
            "id": "bigint",
            "url": "string",
            "failed_tries": "smallint",
            "last_crawled_at": "timestamp_ntz",
            "queued": "boolean",
            "created_at": "timestamp_ntz",
            "canonical_url_id": "bigint",
        },
        key=("id",),
        optional=("last_crawled_at", "canonical_url_id"),
        url_ids=("canonical_url_id",),
        address="url",
    ),
    "links": TableSpec(
        columns={"source_url_id": "bigint", "destination_url_id": "bigint"},
        key=("source_url_id", "destination_url_id"),
        url_ids=("source_url_id", "destination_url_id"),
    ),
    "redirects": TableSpec(
        columns={
            "source_url_id": "bigint",
            "destination_url_id": "bigint",
            "redirect_type": "int",
            "created_at": "timestamp_ntz",
        },
        key=("source_url_id",),
        url_ids=("source_url_id", "destination_url_id"),
    ),
    "pages": TableSpec(
        columns={
            "url_id": "bigint",
            "title": "string",
            "description": "string",
            "content": "string",
            "metadata": "string",
            "created_at": "timestamp_ntz",
            "icon": "string",
        },
        key=("url_id",),
        optional=("title", "description", "metadata", "icon"),
        url_ids=("url_id",),
        address="icon",
    ),
    "ranks": TableSpec(
        columns={"url_id": "bigint", "rank": "double"},
        key=("url_id",),
        url_ids=("url_id",),
    ),
}

# Page columns that a fetch overwrites, and the searchable subset.
CONTENT_FIELDS = ("title", "description", "content", "icon", "metadata")
TEXT_FIELDS = ("title", "description", "content")

# Maps each store table to the struct column that holds its rows in a backup.
BACKUP_COLUMNS = {
    "urls": "url_row",
    "links": "link_row",
    "redirects": "redirect_row",
    "pages": "page_row",
    "ranks": "rank_row",
}

CRAWL_BATCHES = (
    "batch_id bigint, crawler string, received_at timestamp_ntz, payload string"
)
STAGED_PAGES = (
    "seq bigint, url string, old_url string, title string, description string, content string, "
    "icon string, metadata string, links array<string>, redirect_type int, canonical_url string"
)
FAILURE_UPDATES = (
    "update_id bigint, url string, failed_tries smallint, reported_at timestamp_ntz"
)
ID_CHANGES = "id bigint, new_id bigint"
URL_REQUESTS = "request_id bigint, action string, url string"
SEARCH_QUERIES = (
    "query_id bigint, query string, asked_at timestamp_ntz, chosen_url_id bigint"
)
BACKUP_ROWS = "row_id bigint, " + ", ".join(
    f"{column} struct<{STORE_TABLES[table].schema}>"
    for table, column in BACKUP_COLUMNS.items()
)
