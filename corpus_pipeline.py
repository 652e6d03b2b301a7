"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All stages but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.llm.bpe import encode_texts
from crawlweave.llm.corpus import (
    BPE_RANKS,
    MIXTURE,
    TOXICITY_THRESHOLD,
    train_corpus_pii_model,
    train_corpus_toxicity_model,
    read_table,
)
from crawlweave.llm.minhash import drop_near_duplicates
from crawlweave.llm.mixing import mix_sources
from crawlweave.llm.pii.detection import redact_pii
from crawlweave.llm.signatures import SimilarityConfig
from crawlweave.llm.toxicity import drop_toxic
from crawlweave.llm.workers import broadcast_vocabulary
from crawlweave.plans.lineage import materialize
from crawlweave.session import configure


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop documents scoring 0.7 or higher."""
    return drop_toxic(
        docs, train_corpus_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    configure(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``."""
    redacted = redact_pii(docs, train_corpus_pii_model(docs))
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample sources that exceed their budget and upsample those that fall short."""
    configure(spark)
    nested_docs = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    return mix_sources(nested_docs, MIXTURE).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    encoded = encode_texts(docs, broadcast_vocabulary(spark, BPE_RANKS))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
