import random
from collections import Counter
from dataclasses import replace

import pytest

from crawlweave.llm.mixing import MixtureConfig, leaf_budgets, mix_sources
from crawlweave.llm.queries import source_mixture
from tests.llm.samples import make_df, physical_plan, random_text, read_parquet_rows

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
RECIPE = MixtureConfig(
    weights={
        ("web",): 3,
        ("books",): 1,
        ("*", "en"): 2,
        ("books", "en"): 1,
        ("*", "*", "spam"): 0,
    },
    domains={"library": "books"},
    max_epochs=2,
)


@pytest.mark.parametrize(
    "total, expected",
    [
        # No shortfall: the budget splits 3:1 between domains and 2:1 between web languages.
        (400, {"blog": 100, "forum": 100, "wiki": 100, "library": 100}),
        # The forum source is exhausted; its shortfall is reallocated only to its sibling.
        (1200, {"blog": 400, "forum": 200, "wiki": 300, "library": 300}),
        # English web sources are exhausted; their shortfall goes only to the other web language.
        (2400, {"blog": 600, "forum": 200, "wiki": 1000, "library": 600}),
        (4400, {"blog": 600, "forum": 200, "wiki": 2000, "library": 1600}),
        (10**9, {"blog": 600, "forum": 200, "wiki": 2000, "library": 4000}),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, total, expected):
    leaves = [("en", "blog", 300), ("en", "forum", 100), ("de", "wiki", 1000)]
    leaves += [("en", "library", 2000), ("en", "spam", 9000), ("fr", "spam", 9000)]
    documents_df = make_df(
        spark,
        [(0, "", *leaf) for leaf in leaves],
        f"{SOURCED_DOCUMENTS_SCHEMA}, size long",
    )
    budgets_df = leaf_budgets(
        documents_df, replace(RECIPE, total_tokens=total), tokens="size"
    )
    assert {row.source: row.budget for row in budgets_df.collect()} == expected


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["blog", "forum", "wiki", "library", "spam"], [20, 1, 4, 5, 2], k=3000
    )
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 20)), rng.choice(["en", "de"]), source)
        for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)


def test_each_leaf_meets_budget_with_only_last_epoch_partial(documents):
    mixture_rows = mix_sources(documents, RECIPE).collect()
    assert len({(row.doc_id, row.epoch) for row in mixture_rows}) == len(mixture_rows)
    for leaf in leaf_budgets(documents, RECIPE).collect():
        tokens_by_epoch = Counter()
        for row in mixture_rows:
            if (row.lang, row.source) == (leaf.lang, leaf.source):
                tokens_by_epoch[row.epoch] += len(row.text.split())
        assert abs(tokens_by_epoch.total() - leaf.budget) <= 10
        assert all(
            tokens_by_epoch[epoch] == leaf.tokens
            for epoch in range(max(tokens_by_epoch))
        )


def test_sample_depends_on_seed_and_smaller_budget_selects_subset(documents):
    def sample_doc_ids(df, **overrides):
        mixture_df = mix_sources(df, replace(RECIPE, max_epochs=1, **overrides))
        return {row.doc_id for row in mixture_df.collect()}

    larger_sample = sample_doc_ids(documents, total_tokens=9000)
    assert sample_doc_ids(documents.repartition(7), total_tokens=5000) < larger_sample
    assert sample_doc_ids(documents, total_tokens=9000, seed=1) != larger_sample


def test_handles_edge_case_rows(spark):
    texts = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "c"),
        (3, "c"),
        (4, "long " * 200_000),
    ]
    rows = [(*text, None, None, "own", "own", "own") for text in texts]
    rows.append((5, "", "en", "wordless", "own", "own", "own"))
    schema = f"{SOURCED_DOCUMENTS_SCHEMA}, uses string, row string, epoch string"
    mixture_df = mix_sources(
        make_df(spark, rows, schema), MixtureConfig(total_tokens=10**9, max_epochs=3)
    )
    assert mixture_df.columns[4:] == ["uses", "row", "domain", "epoch", "n_tokens"]
    assert Counter(mixture_df.collect()) == Counter(
        (*row[:6], "web", epoch, len((row[1] or "").split()))
        for row in rows[:-1]
        for epoch in range(3)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(make_df(spark, [], SOURCED_DOCUMENTS_SCHEMA), RECIPE).collect()
        == []
    )


def test_default_mixture_matches_corpus_size_and_target_shares(spark, corpus_dir):
    total_tokens = sum(
        len(row["text"].split()) for row in read_parquet_rows(corpus_dir, "documents")
    )
    mixture_df = source_mixture(spark, corpus_dir)
    shares = {
        row[0]: row[1] / total_tokens
        for row in mixture_df.groupBy("domain").sum("n_tokens").collect()
    }
    assert shares == pytest.approx({"web": 0.6, "news": 0.25, "books": 0.15}, abs=0.02)
    assert not any(
        keyword in physical_plan(mixture_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
