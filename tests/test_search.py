"""Search tests not covered by the end-to-end queries: pruning, skipping and very long texts."""

import random

import pytest
from pyspark.sql import functions as F

from crawlweave.jobs import ingest
from crawlweave.sources.index_tables import TERMS
from tests.brute_force import search as brute_force
from tests.comparison import assert_same_rows, get_physical_plan
from tests.datasets import Dataset
from tests.stores import assert_index_is_current, create_store


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Build a dataset with far more matches than the result limit.

    It has Zipf-distributed terms, duplicate content, and queries with +/- operators.
    """
    rng = random.Random(2)

    def sample_terms(max_terms):
        weights = [1 / rank for rank in range(1, 81)]
        return rng.choices(
            [f"w{term_id}" for term_id in range(80)],
            weights,
            k=rng.randint(1, max_terms),
        )

    texts = [" ".join(sample_terms(12)) for _ in range(200)]
    return Dataset.write(
        tmp_path_factory.mktemp("crowded"),
        crawl_urls=[{"id": n, "url": f"page {n}"} for n in range(400)],
        crawl_pages=[
            {"url_id": n, "content": rng.choice(texts + texts[:2] * 40)}
            for n in range(400)
        ],
        crawl_ranks=[
            {"url_id": n, "rank": rng.random() ** 9} for n in range(0, 400, 3)
        ],
        search_queries=[
            {
                "query_id": n,
                "query": " ".join(
                    rng.choice("    +-") + term for term in sample_terms(5)
                ),
            }
            for n in range(600)
        ],
    )


@pytest.fixture
def numbers(spark):
    """Return IDs for both pages and searches. Joining on a term they all share yields 900M rows."""
    return spark.range(30_000)


@pytest.fixture
def pages(numbers):
    empty_columns = (
        f"'' AS {column}" for column in ("title", "description", "metadata")
    )
    return numbers.selectExpr(
        "id AS url_id", "'of the w' || id AS content", *empty_columns
    )


def test_term_dictionary_stays_current_with_infrequent_rewrites(
    spark, tmp_path_factory
):
    dataset = Dataset.write(
        tmp_path_factory.mktemp("crawl"),
        crawl_urls=[{"id": n, "url": f"page {n}"} for n in range(7)],
        crawl_pages=[{"url_id": n, "content": f"the w{n}"} for n in range(7)],
    )
    store = create_store(
        spark, dataset, tmp_path_factory.mktemp("store")
    ).rebuild_index()
    changed_ids_df = spark.range(1).toDF("url_id")
    rewrite_flags = []
    for text in ("the the new", "the the new", "w0 w1", "", "new"):
        content = F.when(F.col("url_id") == 0, text).otherwise(F.col("content"))
        state = store.state.replace(
            pages=store.state.pages.withColumn("content", content)
        )
        previous_store = store
        store = store.publish(state, changed_pages=changed_ids_df)
        assert_index_is_current(store)
        rewrite_flags.append(
            previous_store.snapshot.tables[TERMS] != store.snapshot.tables[TERMS]
        )
    assert rewrite_flags == [False, False, False, True, False]


def test_small_term_filter_is_pushed_down_to_index_scan(spark, awkward, tmp_path):
    index = create_store(spark, awkward, tmp_path).rebuild_index().index
    weights_df = index.weights(spark.createDataFrame([("fox",)], "term string"))
    assert "EqualTo(term,fox)" in get_physical_plan(weights_df)
    assert "crawl_pages" not in "".join(weights_df.inputFiles())
    expected = brute_force.ReferenceIndex.of(awkward).scores(["fox"])
    assert_same_rows(weights_df.select("url_id", "weight").collect(), expected.items())
