import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crawlweave.llm.queries import toxicity_scores
from crawlweave.llm.toxicity import (
    drop_toxic,
    extract_features,
    score_toxicity,
    train_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    physical_plan,
    random_text,
    read_parquet_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_corpus(seed, num_docs):
    """Yield labelled documents where toxic ones contain a synthetic unigram, bigram or skip-gram.

    The words of the bigram and skip-gram are non-toxic on their own.
    """
    rng = random.Random(seed)
    for doc_id in range(num_docs):
        is_toxic = doc_id % 4 == 0
        toxic_phrases = ["grobnak", "wet sock", f"go {random_text(rng, 1)} away"]
        clean_phrases = ["", "sock wet", f"away {random_text(rng, 1)} go"]
        phrase = rng.choice(toxic_phrases if is_toxic else clean_phrases)
        yield doc_id, f"{random_text(rng, 12)} {phrase} {random_text(rng, 12)}", int(
            is_toxic
        )


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark, make_synthetic_corpus(1, 1600), "doc_id long, text string, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(labelled, labelled, shard_bytes=150_000)


def test_learns_sparse_model_from_unigrams_bigrams_and_skip_grams(model):
    _, texts, labels = zip(*make_synthetic_corpus(2, 600))
    assert np.mean((model.probabilities(pa.array(texts)) >= 0.7) == labels) > 0.98
    _, train_features, _ = extract_features(
        pa.array(text for _, text, _ in make_synthetic_corpus(1, 1600))
    )
    assert len(model.weights) < 0.01 * len(set(train_features))


def test_detects_toxic_phrase_at_end_of_long_text(model):
    clean_text = "calm " * 300_000
    clean_score, toxic_score = model.probabilities(
        pa.array([clean_text, clean_text + "GROBNAK, wet—sock!"])
    )
    assert clean_score < 0.7 <= toxic_score


def test_training_is_invariant_to_partitioning_duplicates_and_null_labels(
    spark, labelled, model
):
    invalid_labels_df = make_df(
        spark, [(None, 1), (5, None), (10**12, 1)], LABELS_SCHEMA
    )
    retrained_model = train_toxicity(
        labelled.union(labelled).repartition(7),
        labelled.select("doc_id", "toxic").union(invalid_labels_df),
        shard_bytes=150_000,
    )
    assert np.array_equal(retrained_model.coordinates, model.coordinates)
    assert np.allclose(retrained_model.weights, model.weights)


def test_scores_edge_case_rows_without_shuffle(spark, model):
    rows = [(None, text, "own") for text in EDGE_CASE_TEXTS * 2] + [
        (1, "grobnak", "own")
    ]
    documents_df = make_df(spark, rows, "doc_id long, text string, score string")
    scored_df = score_toxicity(documents_df, model)
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert "Exchange" not in physical_plan(scored_df)
    assert drop_toxic(documents_df, model, 0.7).collect() == rows[:-1]


def test_model_trained_on_empty_input_predicts_one_half(spark):
    empty_df = make_df(spark, [])
    model = train_toxicity(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert model.probabilities(pa.array(["any", None])).tolist() == [0.5, 0.5]
    assert score_toxicity(empty_df, model).collect() == []


def test_predicts_held_out_documents_without_label_leakage(spark, corpus_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(corpus_dir, "labels")
    }
    flipped_labels = [
        {"doc_id": doc_id, "toxic": label ^ is_held_out(doc_id)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{corpus_dir}/documents.parquet", tmp_path)

    rows = sorted(toxicity_scores(spark, corpus_dir).collect())
    assert rows == sorted(toxicity_scores(spark, str(tmp_path)).collect())
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    toxic_scores, clean_scores = (
        [row.score for row in eval_rows if labels[row.doc_id] == y] for y in (1, 0)
    )
    assert np.mean(np.subtract.outer(toxic_scores, clean_scores) > 0) > 0.9
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.93
