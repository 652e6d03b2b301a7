"""Queries that train a model, save it, and apply it to unseen data.

Each query saves its model to ``model_path``, which defaults to scratch storage.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.functions.times import timestamp
from crawlweave.learning import forecasts, thesaurus, topics
from crawlweave.learning.search_ranking import SearchRanker, candidate_features
from crawlweave.operators.ingest.staging import select_valid_records
from crawlweave.operators.search.index import build_partial_index, build_vocabulary
from crawlweave.operators.search.scoring import rank_boosts
from crawlweave.operators.search.searches import (
    plain_searches,
    search_terms,
    searched_terms,
)
from crawlweave.plans.lineage import materialize, new_scratch_path
from crawlweave.plans.skew import lookup_join
from crawlweave.queries.trial import EXPORT_TIME
from crawlweave.sources.tables import DataFolder

# Hold out about 20% of the examples for evaluation and train on the rest.
_HOLDOUT_FILTER = "url_id % 5 = 0"


def learn_search_ranking(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    train_until: datetime = EXPORT_TIME + timedelta(days=1),
) -> DataFrame:
    """Train a ranker on earlier search clicks and rerank the top 20 matches of later searches."""
    data = DataFolder(spark, data_dir)
    searches = plain_searches(data.read("search_queries"))
    index = build_partial_index(data.state.pages, search_terms(searches))
    candidates = candidate_features(index, searches, rank_boosts(data.state))
    train_filter = F.col("asked_at") < timestamp(train_until)
    path = model_path or new_scratch_path(spark, "model")
    ranker = SearchRanker.train(searches.filter(train_filter), candidates, path)
    return ranker.reorder(searches.filter(~train_filter), candidates)


def predict_url_eviction(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the predicted eviction risk and actual outcome for held-out reported URLs."""
    data = DataFolder(spark, data_dir)
    urls = data.read("crawl_urls")
    updates = data.read("failure_updates")
    examples = materialize(forecasts.eviction_examples(urls, updates))
    path = model_path or new_scratch_path(spark, "model")
    model = forecasts.train_eviction_model(
        examples.filter(f"NOT {_HOLDOUT_FILTER}"), path
    )
    return model.score(examples.filter(_HOLDOUT_FILTER), "risk").select(
        "url_id", "evicted", "risk"
    )


def predict_page_change(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each held-out page's change probability and the outcome observed on its next fetch."""
    data = DataFolder(spark, data_dir)
    records = select_valid_records(data.read("staged_pages"))
    examples = materialize(forecasts.change_examples(data.state, records))
    path = model_path or new_scratch_path(spark, "model")
    model = forecasts.train_change_model(
        examples.filter(f"NOT {_HOLDOUT_FILTER}"), path
    )
    predictions = model.score(examples.filter(_HOLDOUT_FILTER), "probability")
    return predictions.select("url_id", "changed", "probability")


def cluster_pages_by_topic(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    dimensions: int = 2**15,
) -> DataFrame:
    """Cluster pages into twelve topic shards so that a search only needs to scan a few."""
    counts = topics.term_counts(
        DataFolder(spark, data_dir).read("crawl_pages"), dimensions
    )
    model = topics.train_topic_model(
        counts, model_path or new_scratch_path(spark, "model")
    )
    return topics.assign_topics(model, counts)


def learn_related_terms(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Find five similar terms for each in-vocabulary query term, for use in query expansion.

    ``pages`` and ``related_pages`` are the document frequencies of the query and related terms.
    """
    data = DataFolder(spark, data_dir)
    pages = data.read("crawl_pages")
    vocabulary = materialize(build_vocabulary(pages))
    query_terms = searched_terms(data.read("search_queries")).join(vocabulary, "term")
    vectors = thesaurus.learn_vectors(
        pages, model_path or new_scratch_path(spark, "model")
    )
    related = query_terms.join(thesaurus.related_terms(vectors, query_terms), "term")
    expansions = lookup_join(
        related, vocabulary.toDF("related_term", "related_pages"), "related_term"
    )
    return expansions.select(*related.columns, "related_pages")
