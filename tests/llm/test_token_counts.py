import random
from collections import Counter

import pytest

from crawlweave.llm.queries import token_counts
from crawlweave.llm.token_counts import (
    count_tokens,
    encode_chunks,
    load_tokenizer,
    merge_chunk_counts,
)
from crawlweave.llm.workers import broadcast_vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, make_df, random_text, read_parquet_rows

# Sensitive to chunk boundaries: special tokens, contractions, combining marks, Hangul jamo and
# characters that expand when normalized.
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "'ll",
        "'re",
        "'",
        "!?",
        "...",
        "42",
    ),
    *("e\u0301", "\u0323\u0307", "\u1100\u1161", "\u11a8", "İ", "Σ", "漢字", "👍"),
    *("the", "ing", "Word", " ", "  ", "\n", "\u00a0", "\x1c"),
]


def count_tokens_unchunked(tokenizer, text):
    return len(
        load_tokenizer(tokenizer.value).encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return broadcast_vocabulary(spark, "word_bpe_49k.json")


@pytest.mark.parametrize(
    "name, drops_white_space",
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_chunked_counts_match_unchunked_counts(spark, name, drops_white_space):
    tokenizer = broadcast_vocabulary(spark, name)
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(1200))) for _ in range(250)]
    texts += [*EDGE_CASE_TEXTS, "x" * 5000, " " * 3000, random_text(rng, 40_000)] * 2
    rows = [(None, text, "own", "own", "own") for text in texts]
    schema = "doc_id long, text string, row string, digest string, n_tokens string"
    counts_df = count_tokens(
        make_df(spark, rows, schema), tokenizer, drops_white_space, 301, 200
    )
    assert Counter(counts_df.collect()) == Counter(
        (*row[:-1], count_tokens_unchunked(tokenizer, row[1])) for row in rows
    )


def test_only_chunks_without_shared_token_boundary_need_wider_overlap(spark, tokenizer):
    prose = random_text(random.Random(1), 300)
    rows = [("prose", prose), ("blob", f"{prose} {'q' * 700} {prose}")]
    texts_df = make_df(spark, rows, "digest string, text string")

    def get_aligned_digests(stride, overlap):
        merged_df = merge_chunk_counts(
            encode_chunks(texts_df, tokenizer, stride, overlap)
        )
        return {row.digest for row in merged_df.collect() if row.aligned}

    assert get_aligned_digests(300, 100) == {"prose"}
    assert get_aligned_digests(900, 900) == {"prose", "blob"}


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert count_tokens(make_df(spark, []), tokenizer).collect() == []


def test_corpus_counts_match_tokenizer_library(spark, corpus_dir, tokenizer):
    expected = []
    for row in read_parquet_rows(corpus_dir, "documents"):
        num_tokens = count_tokens_unchunked(tokenizer, row["text"])
        expected.append(
            (row["doc_id"], len(row["text"].encode()), num_tokens, num_tokens > 2048)
        )
    assert sorted(token_counts(spark, corpus_dir).collect()) == sorted(expected)
