"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.llm.bpe import decode_ids, encode_texts
from crawlweave.llm.corpus import (
    BPE_RANKS,
    HOLDOUT_CONDITION,
    MIXTURE,
    TOXICITY_THRESHOLD,
    train_corpus_pii_model,
    train_corpus_toxicity_model,
    read_table,
    read_texts,
)
from crawlweave.llm.embedding_dedup import IS_FINITE_SQL, embedding_duplicate_groups
from crawlweave.llm.html_extraction import extract_main_text
from crawlweave.llm.impact_search import build_impact_index, search_top_k
from crawlweave.llm.licenses import scan_licenses
from crawlweave.llm.minhash import near_duplicate_groups
from crawlweave.llm.mixing import mix_sources
from crawlweave.llm.pii.detection import find_pii
from crawlweave.llm.pii.rules import BASE_KINDS
from crawlweave.llm.signatures import SimilarityConfig
from crawlweave.llm.token_counts import count_tokens
from crawlweave.llm.toxicity import score_toxicity
from crawlweave.llm.workers import broadcast_vocabulary

CONTEXT_TOKENS = 2048


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors by inner product for every fiftieth embedding.

    Components are first quantized to integers as ``floor(256 * x)``. Self-matches are excluded.
    """
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(IS_FINITE_SQL)
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS vector"
        )
    )
    return search_top_k(
        build_impact_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and whether it was ``held_out`` of training."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, train_corpus_toxicity_model(documents, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 on three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, SimilarityConfig(3, 85)).drop("text_hash")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token IDs and decoded text."""
    ranks = broadcast_vocabulary(spark, BPE_RANKS)
    documents = read_texts(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text"
    )
    return decode_ids(encode_texts(documents, ranks), ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.95, and count each embedding's links."""
    return embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of its rule-based spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return (
        find_pii(documents, train_corpus_pii_model(documents))
        .withColumn("base", F.expr("filter(spans, span -> span.base)"))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
                for kind in BASE_KINDS
            ),
            f"sha2({spans_template.format('base')}, 256) AS base_sha256",
            f"{spans_template.format('spans')} AS spans",
        )
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default data mixture, with one row per document and ``epoch`` it appears in."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"), MIXTURE)
    return mixture.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over a 2,048-token context window."""
    documents = read_texts(spark, data_dir, "documents", "doc_id").selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    tokenizer = broadcast_vocabulary(spark, "word_bpe_49k.json")
    return count_tokens(documents, tokenizer, drops_white_space=True).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the count and positions of base phrase matches."""
    labels_template = "array_join(array_sort(array_distinct({}.label)), ',')"
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .selectExpr(
            "doc_id", "licenses.*", "filter(licenses.spans, span -> span.base) AS base"
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            f"{labels_template.format('base')} AS base_labels",
            f"{labels_template.format('spans')} AS labels",
            "score",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
