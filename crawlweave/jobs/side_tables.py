"""Names of the side tables that jobs publish alongside a store's five core tables."""

# Rejected, quarantined and evicted data, with the reason. Each run appends to these tables.
REJECTED_BATCHES = "rejected_batches"
QUARANTINED_RECORDS = "quarantined_records"
EVICTION_LOG = "eviction_log"

# Results and reports from a job's most recent run.
APPLIED_ID_CHANGES = "applied_id_changes"
REJECTED_ID_CHANGES = "refused_id_changes"
EVICTION_COUNTS = "eviction_counts"
FETCH_LIST = "fetch_list"
PRUNED_URLS = "pruned_urls"
RESTORE_OUTCOMES = "restore_outcomes"
QUARANTINED_BACKUP_ROWS = "quarantined_backup_rows"
SEARCH_RESULTS = "search_results"

# Ids of all processed feed rows, used to keep processing idempotent.
SEEN_BATCHES = "seen_batches"
SEEN_UPDATES = "seen_updates"

# Per-URL history, keyed by ``id``, used to apply late-arriving rows as if they arrived in order.
ADDRESS_HISTORY = "address_history"
REDIRECT_HISTORY = "redirect_history"
COUNTER_VERSIONS = "counter_versions"
REMOVED_LINKS = "links_gone"
TABLES_KEYED_BY_URL_ID = (
    ADDRESS_HISTORY,
    REDIRECT_HISTORY,
    COUNTER_VERSIONS,
    REMOVED_LINKS,
)
