"""Small examples with hand-computed results that illustrate ingest and link resolution rules."""

import json
from datetime import datetime

import pytest

from crawlweave.queries import batches, links
from tests.comparison import assert_same_rows
from tests.datasets import Dataset

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


def test_bootstraps_store_from_two_batches(spark, tmp_path):
    first_batch = [
        {"url": "a", "links": ["b", "c", "b"]},
        {
            "url": "b",
            "old_url": "o",
            "redirect_type": 301,
            "canonical_url": "k",
            "links": ["a"],
        },
        {"url": "b", "old_url": "lost", "redirect_type": 302, "links": ["lost too"]},
        {"url": "d", "canonical_url": "a"},
    ]
    second_batch = [
        {"url": "b", "links": []},
        {"url": "d", "canonical_url": "a", "links": ["e"]},
        {"url": "c", "old_url": "o", "redirect_type": 308, "links": ["a"]},
    ]
    rows = [
        {
            "batch_id": received_at.day,
            "received_at": received_at,
            "payload": json.dumps([record | {"content": ""} for record in records]),
        }
        for received_at, records in ((TUESDAY, second_batch), (MONDAY, first_batch))
    ]
    dataset = Dataset.write(tmp_path, crawl_batches=rows)
    assert_same_rows(
        batches.bootstrap_store_from_files(spark, dataset.path).collect(),
        [
            *(("urls", url, None, MONDAY) for url in "abcko"),
            ("urls", "d", "a", MONDAY),
            ("urls", "e", None, TUESDAY),
            ("redirects", "o", "c", MONDAY),
            *(
                ("links", source, target, None)
                for source, target in ("ab", "ac", "ca", "de")
            ),
            *(("pages", url, None, MONDAY) for url in "ak"),
            *(("pages", url, None, TUESDAY) for url in "bc"),
        ],
    )


def test_links_are_resolved_by_one_hop_and_registered_as_views(spark, tmp_path):
    canonicals = {2: 3, 5: 6, 7: 3, 10: 2}
    redirects = {4: 5, 7: 8, 8: 9}
    expected_by_link = {
        (1, 2): (1, 3),  # Destination resolves to its canonical URL
        (1, 3): (1, 3),  # Duplicate edge after resolution
        (1, 4): (1, 6),  # Redirect target resolves to its canonical URL
        (1, 7): (
            1,
            8,
        ),  # Redirect overrides the URL's own canonical; only one hop is followed
        (1, 10): (1, 2),  # Canonical chains are also followed for only one hop
        (2, 3): (3, 3),  # Source resolves to its canonical URL; the self-loop is kept
        (4, 1): (4, 1),  # Source redirect is ignored
    }

    def make_edge_rows(edges):
        return [{"source_url_id": src, "destination_url_id": dst} for src, dst in edges]

    dataset = Dataset.write(
        tmp_path,
        crawl_urls=[
            {"id": n, "canonical_url_id": canonicals.get(n)} for n in range(1, 11)
        ],
        crawl_redirects=make_edge_rows(redirects.items()),
        crawl_links=make_edge_rows(expected_by_link),
    )
    links.resolved_links(spark, dataset.path)
    assert_same_rows(
        spark.sql("TABLE resolved_links").collect(), set(expected_by_link.values())
    )
    assert_same_rows(
        spark.sql("TABLE outgoing_links").collect(), [(1, 4), (3, 1), (4, 1)]
    )
