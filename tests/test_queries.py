"""Test every exact query against its brute-force reference implementation."""

import pytest

from crawlweave.queries import batches, models, staged
from crawlweave.queries.catalog import all_queries
from tests.brute_force import backups, graph, monitors, records, store
from tests.brute_force import ranks as plain_ranks
from tests.brute_force import search as plain_search
from tests.comparison import assert_same_rows, mask_nondeterministic_values

REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (backups, graph, monitors, records, store, plain_ranks, plain_search)
    for name, function in vars(module).items()
}
EXACT_QUERIES = [
    query
    for name, query in all_queries().items()
    if query.__module__ != models.__name__
    and not name.startswith(("approx_", "link_communities"))
]
ID_GENERATING_QUERIES = (
    batches.ingest_crawl_batches,
    staged.register_new_urls,
    staged.upsert_urls,
)


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_brute_force(query, result, dataset):
    stored_ids = [0, *(row["id"] for row in dataset["crawl_urls"])]
    max_stored_id = max(stored_ids) if query in ID_GENERATING_QUERIES else None
    expected = list(REFERENCE_IMPLEMENTATIONS[query.__name__](dataset))
    assert all(len(row) == len(result.columns) for row in expected)
    assert_same_rows(
        mask_nondeterministic_values(result.rows, result.columns, max_stored_id),
        mask_nondeterministic_values(expected, result.columns, max_stored_id),
    )


@pytest.mark.parametrize("query", ID_GENERATING_QUERIES)
def test_ids_are_distinct(query, result):
    assert len({row.id for row in result.rows}) == len(result.rows)
