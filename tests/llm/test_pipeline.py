import random
from collections import Counter

import pytest

import corpus_pipeline
from crawlweave.llm.bpe import decode_ids
from crawlweave.llm.corpus import BPE_RANKS
from crawlweave.llm.workers import broadcast_vocabulary
from crawlweave.plans.lineage import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, make_df, random_text

CORPUS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, epoch string"
)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output for a synthetic corpus where 'grobnak' is toxic."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: random_text(rng, 60, 300) + " grobnak" * (doc_id % 5 == 0)
        for doc_id in range(900)
    }
    texts |= {
        1000: texts[1],
        1001: f"{texts[2]} more",
        1002: "Write to jane@example.org today.",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 2000))
    rows = [
        (
            doc_id,
            text,
            "de" if doc_id % 8 == 0 else "en",
            "blog",
            text and len(text) or 0,
            "own",
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(600)]
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    documents_df = make_df(spark, [*rows, rows[3], (None,) * 6], CORPUS_SCHEMA)
    results = {}
    results["input"] = documents_df
    for name, stage in corpus_pipeline.STAGES:
        results[name] = documents_df = materialize(
            stage(spark, documents_df, str(data_dir))
        )
    return results


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_schema(stages):
    *upstream_dfs, _ = stages.values()
    assert all(df.dtypes == stages["input"].dtypes for df in upstream_dfs)


def test_drops_only_toxic_documents_including_unlabelled(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter(range(0, 900, 5))


def test_removes_exact_duplicates_near_duplicates_and_repeated_rows(stages):
    assert ids(stages["toxicity"]) - ids(stages["near_dedup"]) == Counter(
        [3, 1000, 1001]
    )


def test_redacts_only_texts_containing_pii(stages):
    before_df, after_df = (
        stages[name].filter("text IS NOT NULL") for name in ("near_dedup", "pii")
    )
    (redacted_row,) = after_df.exceptAll(before_df).collect()
    assert (redacted_row.text, redacted_row.n_chars) == ("Write to [EMAIL] today.", 23)
    assert ids(stages["pii"]) == ids(stages["near_dedup"])


def test_upsamples_underrepresented_language_to_target_weight(stages):
    word_counts = Counter()
    for row in stages["mixing"].collect():
        word_counts[row.lang] += len((row.text or "").split())
    assert word_counts["de"] / word_counts["en"] == pytest.approx(15 / 55, rel=0.01)


def test_token_ids_decode_to_mixed_texts(spark, stages):
    decoded_df = decode_ids(stages["bpe"], broadcast_vocabulary(spark, BPE_RANKS))
    assert Counter(
        (row.doc_id, row.decoded.decode()) for row in decoded_df.collect()
    ) == Counter((row.doc_id, row.text or "") for row in stages["mixing"].collect())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, [], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
