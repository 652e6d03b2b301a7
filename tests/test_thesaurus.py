"""Tests that term vectors and nearest neighbors are exact under tiling, with low shuffle cost."""

import numpy as np
import pytest

from crawlweave.learning import cooccurrence, thesaurus
from tests.comparison import assert_same_rows
from tests.costs import measured_costs

VOCABULARY_SIZE = 300
TEXTS = np.random.default_rng(4).integers(VOCABULARY_SIZE, size=(600, 60))


@pytest.fixture
def pages(spark):
    rows = [
        (url_id, "", None, " ".join(map(str, text)))
        for url_id, text in enumerate(TEXTS)
    ]
    schema = "url_id long, title string, description string, content string"
    return spark.createDataFrame(rows, schema)


def test_training_shuffles_fewer_rows_than_matrix_cells(spark, pages, tmp_path):
    with measured_costs(spark) as metrics:
        vectors_df = thesaurus.learn_vectors(pages, str(tmp_path / "model"))
    assert vectors_df.count() == VOCABULARY_SIZE
    assert 0 < metrics.shuffled_rows < VOCABULARY_SIZE**2 / 4


def test_tiled_matrix_product_matches_dense_product(pages, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_PAIRS", 5_000)
    monkeypatch.setattr(cooccurrence, "STRIPE_TERMS", 50)
    counts = np.zeros((VOCABULARY_SIZE, VOCABULARY_SIZE))
    for offset in (1, 2):
        np.add.at(counts, (TEXTS[:, offset:], TEXTS[:, :-offset]), 1)
    counts = (counts + counts.T) * (1 - np.eye(VOCABULARY_SIZE))
    lift = counts.sum() * counts / np.outer(counts.sum(0), counts.sum(0))
    weights = np.sqrt(counts * np.log(np.maximum(lift, 1)))

    matrix = cooccurrence.Cooccurrences.count(pages, window=2)
    vectors_df = matrix.terms.selectExpr("*", "array(1D, double(term)) AS vector")
    actual = (
        matrix.times(vectors_df, 2)
        .selectExpr("int(term)", "vector[0]", "vector[1]")
        .collect()
    )
    assert matrix.tiles.count() > matrix.stripes == 6
    expected = np.column_stack(
        [
            np.arange(VOCABULARY_SIZE),
            weights.sum(1),
            weights @ np.arange(VOCABULARY_SIZE),
        ]
    )
    assert np.array(sorted(actual)) == pytest.approx(expected, rel=1e-9)


def test_tiled_bucket_returns_exact_neighbors_and_breaks_ties_by_term(
    spark, monkeypatch
):
    monkeypatch.setattr(thesaurus, "TILE_TERMS", 7)
    unit_vectors = np.random.default_rng(5).normal(size=(20, 3))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    vectors = {str(n): unit_vectors[n % 20] for n in range(60)}
    rows = [(term, vector.tolist()) for term, vector in vectors.items()]
    vectors_df = spark.createDataFrame(rows, "term string, vector array<double>")
    expected = []
    for term in map(str, range(30)):
        ranked = sorted(
            (-round(vectors[term] @ v, 9), t) for t, v in vectors.items() if t != term
        )
        expected += [
            (term, rank, t, float(-s)) for rank, (s, t) in enumerate(ranked[:5], 1)
        ]
    actual_df = thesaurus.related_terms(vectors_df, vectors_df.filter("int(term) < 30"))
    assert_same_rows(actual_df.collect(), expected)
