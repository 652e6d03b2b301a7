"""Tests for the ML models: output invariants on every dataset and accuracy on holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from crawlweave.learning import forecasts, thesaurus, topics
from crawlweave.learning.risk import RiskModel
from crawlweave.learning.search_ranking import SearchRanker
from crawlweave.queries import models
from crawlweave.sources.tables import DataFolder
from tests.brute_force import records as rec
from tests.brute_force.search import search_bm25, tokens
from tests.brute_force.store import ReferenceStore
from tests.comparison import assert_same_rows
from tests.datasets import COLUMNS, Dataset

TRAINING_CUTOFF = datetime(2024, 3, 2)


def area_under_curve(rows):
    positives, negatives = (
        [row[2] for row in rows if row[1] == label] for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def get_holdout_searches(dataset):
    holdout = (
        row for row in dataset["search_queries"] if row["asked_at"] >= TRAINING_CUTOFF
    )
    return {row["query_id"]: row["chosen_url_id"] for row in holdout}


def copy_dataset_with_overrides(dataset, path, **overrides):
    return Dataset.write(
        path, **({name: dataset[name] for name in COLUMNS} | overrides)
    )


@pytest.mark.parametrize("query", [models.predict_url_eviction])
def test_eviction_forecast_covers_holdout_urls(query, result, dataset):
    ids = ReferenceStore(dataset).ids
    evicted = defaultdict(bool)
    for update in rec.updates_in_order(dataset):
        if ids.get(update["url"], 1) % 5 == 0:
            evicted[ids[update["url"]]] |= update["failed_tries"] >= 5
    assert_same_rows([row[:2] for row in result.rows], evicted.items())
    assert all(0 <= row.risk <= 1 for row in result.rows)


@pytest.mark.parametrize("query", [models.predict_page_change])
def test_change_forecast_covers_holdout_pages(query, result, dataset):
    store = ReferenceStore(dataset)
    deduplicated = rec.deduplicate_by(rec.valid_staged_records(dataset), rec.page_url)
    contents = {
        store.ids.get(rec.page_url(record)): record["content"]
        for record in deduplicated
    }
    expected = [
        (url_id, page["content"] != contents[url_id])
        for url_id, page in store.pages.items()
        if url_id in contents and url_id % 5 == 0
    ]
    assert_same_rows([row[:2] for row in result.rows], expected)
    assert all(0 <= row.probability <= 1 for row in result.rows)


@pytest.mark.parametrize("query", [models.learn_search_ranking])
def test_search_ranker_reranks_bm25_candidates(query, result, dataset):
    holdout = get_holdout_searches(dataset)
    candidates = [
        (row[0], row[2]) for row in search_bm25(dataset, 20) if row[0] in holdout
    ]
    assert_same_rows([row[:2] for row in result.rows], candidates)
    positions = Counter()
    for row in sorted(result.rows, key=lambda row: (-row.score, row.url_id)):
        positions[row.query_id] += 1
        assert math.isfinite(row.score) and row.position == positions[row.query_id]


@pytest.mark.parametrize("query", [models.cluster_pages_by_topic])
def test_pages_with_tokens_are_clustered_consistently_by_content(
    query, result, dataset
):
    contents = {page["url_id"]: page["content"] for page in dataset["crawl_pages"]}
    assert sorted(row.url_id for row in result.rows) == sorted(contents)
    cluster_by_content = {}
    for url_id, cluster in result.rows:
        assert cluster in (range(12) if tokens(contents[url_id]) else [None])
        assert cluster_by_content.setdefault(contents[url_id], cluster) == cluster


@pytest.mark.parametrize("query", [models.learn_related_terms])
def test_related_terms_are_other_indexed_terms_ranked_by_similarity(
    query, result, dataset
):
    search_counts = Counter(
        t for row in dataset["search_queries"] for t in set(tokens(row["query"]))
    )
    texts = (
        page[key]
        for page in dataset["crawl_pages"]
        for key in ("title", "description", "content")
    )
    indexed_terms = {term for text in texts for term in tokens(text)}
    positions = Counter()
    for row in sorted(result.rows, key=lambda row: (-row.similarity, row.related_term)):
        positions[row.term] += 1
        assert (
            row.searches == search_counts[row.term]
            and row.position == positions[row.term] <= 5
        )
        assert row.related_term in indexed_terms and row.related_term != row.term
        assert 0 < row.similarity <= 1


def test_eviction_forecast_is_accurate_and_can_be_loaded(spark, datasets, tmp_path):
    path = datasets["sf0.1"].path
    rows = models.predict_url_eviction(spark, path, str(tmp_path)).collect()
    assert area_under_curve(rows) >= 0.8

    features_df = forecasts.eviction_features(
        DataFolder(spark, path).read("crawl_urls")
    )
    risks = dict(
        RiskModel.load(spark, tmp_path)
        .score(features_df, "risk")["url_id", "risk"]
        .collect()
    )
    assert all(risks[row.url_id] == pytest.approx(row.risk) for row in rows)


def test_change_forecast_is_accurate(spark, datasets):
    rows = models.predict_page_change(spark, datasets["sf0.1"].path).collect()
    assert area_under_curve(rows) >= 0.7


def test_search_ranker_outperforms_bm25_and_can_be_loaded(spark, datasets, tmp_path):
    dataset = datasets["sf0.01"]
    rows = models.learn_search_ranking(spark, dataset.path, str(tmp_path)).collect()
    clicks = [
        click for click in get_holdout_searches(dataset).items() if click[1] is not None
    ]

    def mean_reciprocal_rank(positions):
        return sum(1 / positions.get(click, math.inf) for click in clicks) / len(clicks)

    bm25_mrr = mean_reciprocal_rank(
        {(row[0], row[2]): row[1] for row in search_bm25(dataset, 20)}
    )
    assert (
        mean_reciprocal_rank({row[:2]: row.position for row in rows}) >= bm25_mrr + 0.05
    )
    assert (
        SearchRanker.load(spark, tmp_path).regression.weights["relative_title_score"]
        > 0
    )


def test_holdout_labels_do_not_leak_into_eviction_forecast(spark, awkward, tmp_path):
    ids = ReferenceStore(awkward).ids
    relabeled_updates = [
        (
            update | {"failed_tries": 0}
            if ids.get(update["url"], 1) % 5 == 0 and update["failed_tries"] is not None
            else update
        )
        for update in awkward["failure_updates"]
    ]
    modified = copy_dataset_with_overrides(
        awkward, tmp_path, failure_updates=relabeled_updates
    )
    before, after = (
        models.predict_url_eviction(spark, d.path).collect()
        for d in (awkward, modified)
    )
    assert any(row.evicted for row in before) and not any(row.evicted for row in after)
    assert_same_rows([row[::2] for row in before], [row[::2] for row in after])


def test_holdout_clicks_do_not_leak_into_search_ranker(spark, awkward, tmp_path):
    url_id = awkward["crawl_pages"][0]["url_id"]
    relabeled_searches = [
        row | {"chosen_url_id": url_id} if row["asked_at"] >= TRAINING_CUTOFF else row
        for row in awkward["search_queries"]
    ]
    modified = copy_dataset_with_overrides(
        awkward, tmp_path, search_queries=relabeled_searches
    )
    before, after = (
        models.learn_search_ranking(spark, d.path).collect()
        for d in (awkward, modified)
    )
    assert before and relabeled_searches != awkward["search_queries"]
    assert_same_rows(before, after)


def test_holdout_fetches_do_not_leak_into_change_forecast(spark, datasets, tmp_path):
    dataset = datasets["sf0.001"]
    ids = ReferenceStore(dataset).ids
    rewritten_pages = [
        (
            record | {"content": "rewritten"}
            if ids.get(rec.page_url(record), 1) % 5 == 0
            and record["content"] is not None
            else record
        )
        for record in dataset["staged_pages"]
    ]
    modified = copy_dataset_with_overrides(
        dataset, tmp_path, staged_pages=rewritten_pages
    )
    before, after = (
        models.predict_page_change(spark, d.path).collect() for d in (dataset, modified)
    )
    assert all(row.changed for row in after) and not all(row.changed for row in before)
    assert_same_rows([row[::2] for row in before], [row[::2] for row in after])


def test_topic_feature_dimension_is_configurable(spark, awkward):
    counts_df = topics.term_counts(
        DataFolder(spark, awkward.path).read("crawl_pages"), 2**20
    )
    assert counts_df.first().counts.size == 2**20


def test_topics_are_cohesive_and_model_can_be_loaded(spark, datasets, tmp_path):
    dataset = datasets["sf0.01"]
    path = str(tmp_path / "model")
    clusters = dict(models.cluster_pages_by_topic(spark, dataset.path, path).collect())
    docs = {p["url_id"]: Counter(tokens(p["content"])) for p in dataset["crawl_pages"]}
    docs = {url_id: counts for url_id, counts in docs.items() if counts}
    doc_freq = Counter(term for counts in docs.values() for term in counts)
    cluster_sums = defaultdict(Counter)
    for url_id, counts in docs.items():
        tfidf = {
            term: n * math.log(len(docs) / doc_freq[term]) for term, n in counts.items()
        }
        norm = math.hypot(*tfidf.values())
        cluster_sums[clusters[url_id]].update(
            {term: weight / norm for term, weight in tfidf.items()}
        )
    cohesion = sum(math.hypot(*vector.values()) for vector in cluster_sums.values())
    assert cohesion >= 1.5 * math.hypot(*sum(cluster_sums.values(), Counter()).values())
    assert max(Counter(clusters.values()).values()) <= len(docs) / 2

    counts = topics.term_counts(DataFolder(spark, dataset.path).read("crawl_pages"))
    assert (
        dict(topics.assign_topics(PipelineModel.load(path), counts).collect())
        == clusters
    )


def test_identical_pages_form_one_topic(spark, tmp_path):
    pages = [{"url_id": url_id, "content": "the same words"} for url_id in range(20)]
    actual_df = models.cluster_pages_by_topic(
        spark, Dataset.write(tmp_path, crawl_pages=pages).path
    )
    assert len({row.cluster for row in actual_df.collect()}) == 1


def test_terms_with_shared_contexts_are_related_without_cooccurring(spark, tmp_path):
    rng = random.Random(3)
    synonym_contexts = {
        "car auto lorry": "fast drive road wheel fuel",
        "soup stew broth": "hot bowl spoon salt cook",
    }
    pages = [
        {
            "url_id": url_id,
            "content": "the {1} {2} {0} {3} the".format(
                rng.choice(synonyms.split()), *rng.sample(contexts.split(), 3)
            ),
        }
        for url_id, (synonyms, contexts) in enumerate([*synonym_contexts.items()] * 150)
    ]
    searches = [{"query_id": 1, "query": "Auto soup unheard"}]
    dataset = Dataset.write(tmp_path, crawl_pages=pages, search_queries=searches)
    neighbors_df = models.learn_related_terms(spark, dataset.path).filter(
        "position <= 2"
    )
    assert_same_rows(
        neighbors_df["term", "related_term"].collect(),
        [("auto", "car"), ("auto", "lorry"), ("soup", "stew"), ("soup", "broth")],
    )


def test_related_terms_have_exact_cosine_similarity_and_high_recall(
    spark, datasets, tmp_path
):
    path = str(tmp_path / "model")
    rows = models.learn_related_terms(spark, datasets["sf0.01"].path, path).collect()
    vectors = {
        term: np.array(vector) for term, vector in spark.read.parquet(path).collect()
    }
    matrix = np.array(list(vectors.values()))
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1)
    top5_thresholds = {
        row.term: np.sort(matrix @ vectors[row.term])[-6] for row in rows
    }
    for row in rows:
        assert row.similarity == pytest.approx(
            vectors[row.term] @ vectors[row.related_term]
        )
    top5_hits = sum(row.similarity >= top5_thresholds[row.term] - 1e-8 for row in rows)
    assert top5_hits >= 0.9 * 5 * len(top5_thresholds)


def test_related_terms_finds_nearest_neighbors_in_dense_cluster(spark):
    matrix = 1 + np.random.default_rng(2).normal(scale=0.01, size=(16_000, 8))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [(str(term_id), vector) for term_id, vector in enumerate(matrix.tolist())]
    vectors_df = spark.createDataFrame(rows, "term string, vector array<double>")
    related = thesaurus.related_terms(
        vectors_df, vectors_df.filter("int(term) < 12")
    ).collect()
    actual = {(int(row.term), int(row.related_term)) for row in related}
    expected = {
        (term, neighbor)
        for term in range(12)
        for neighbor in np.argsort(-matrix @ matrix[term])[1:6]
    }
    assert len(actual & expected) == len(related) == 60
