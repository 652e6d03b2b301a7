import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlweave.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from crawlweave.llm.corpus import BPE_RANKS
from crawlweave.llm.queries import bpe_round_trip
from crawlweave.llm.workers import broadcast_vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, make_df, physical_plan, read_parquet_rows


@pytest.fixture(scope="module")
def ranks(spark):
    return broadcast_vocabulary(spark, BPE_RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    token_ranks = load_vocabulary(ranks.value).ranks
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )


def merge_naively(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True),
    st.lists(st.text("abc", min_size=1, max_size=70).map(str.encode)),
    st.sampled_from([1, 20]),
)
def test_merges_leftmost_lowest_rank_pair_first_in_small_and_large_batches(
    tokens, pieces, copies
):
    pieces = pieces * copies
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([i]) for i in range(256)] + tokens)
    }
    expected = [merge_naively(piece, ranks) for piece in pieces]
    ids, lengths = Vocabulary(ranks).encode(pieces)
    assert ids.tolist() == sum(expected, [])
    assert lengths.tolist() == [len(piece) for piece in expected]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    rng = random.Random(3)
    alphabet = " \n\t\x0b\x1c\x85\u00a0\u3000'stllre09٣aéß漢👍\u0301.-"
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(alphabet, k=200)) for _ in range(300)
    ]
    texts += [
        "a" * 5000,
        "".join(rng.choices("etaoin", k=9000)),
        "many words, " * 300_000,
    ]
    rows = [(None, text, "own", "own") for text in texts]
    documents = make_df(
        spark, rows, "doc_id long, text string, token_ids string, decoded string"
    )
    result = decode_ids(encode_texts(documents, ranks), ranks).toArrow().to_pydict()
    assert list(result) == documents.columns
    assert result["token_ids"] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert result["decoded"] == [(text or "").encode() for text in texts]


def test_splitting_of_newer_unicode_characters_matches_tiktoken(spark, ranks, library):
    chars = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000))))
    # The contraction stays one piece after a letter or number and is split after any other character.
    texts = [
        "'s".join(chars[start : start + 500]) + "'s"
        for start in range(0, len(chars), 500)
    ]
    encoded = encode_texts(
        make_df(spark, [(text,) for text in texts], "text string"), ranks
    )
    rows = encoded.toArrow().to_pylist()
    assert (
        sum(row["token_ids"] != library.encode_ordinary(row["text"]) for row in rows)
        == 0
    )


def test_unknown_ids_decode_to_the_replacement_character(ranks):
    vocabulary = load_vocabulary(ranks.value)
    valid_id = vocabulary.ranks[b"a"]
    sequences = pa.array([None, [], [valid_id, None, -1, 10**6]], pa.list_(pa.int32()))
    assert vocabulary.decode(sequences).to_pylist() == [
        b"",
        b"",
        "a\ufffd\ufffd\ufffd".encode(),
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert decode_ids(encode_texts(make_df(spark, []), ranks), ranks).collect() == []


def test_encodes_corpus_once_without_shuffle(spark, corpus_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        serialized_ids = ",".join(map(str, ids)).encode()
        return (
            doc_id,
            len(ids),
            sha256(serialized_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = bpe_round_trip(spark, corpus_dir)
    expected = [
        build_expected_row(row["doc_id"], row["text"])
        for row in read_parquet_rows(corpus_dir, "documents")
    ]
    assert sorted(result.collect()) == sorted(expected)
    plan = physical_plan(result)
    assert "Exchange" not in plan and plan.count("over_slices(text") == 1
