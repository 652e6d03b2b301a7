"""Corpus readers and settings shared by the built-in queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.llm.mixing import MixtureConfig
from crawlweave.llm.pii.detection import PiiModel, train_pii_model
from crawlweave.llm.pii.examples import generate_synthetic_examples
from crawlweave.llm.toxicity import ToxicityModel, train_toxicity
from crawlweave.plans.frames import ensure_parallelism
from crawlweave.session import configure

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
# Hold out the labels of one third of the documents for evaluation.
HOLDOUT_CONDITION = "(crc32(string(doc_id)) % 3 <=> 1)"
# The token budget equals the corpus size: 60% open web, and 55% English within each domain.
MIXTURE = MixtureConfig(
    weights={
        ("web",): 60,
        ("news",): 25,
        ("books",): 15,
        ("*", "en"): 55,
        ("*", "de"): 15,
        ("*", "es"): 15,
        ("*", "fr"): 15,
    },
    domains={
        f"src{number}": "news" if number < 17 else "books" for number in range(11, 20)
    },
    max_epochs=2,
)
# Parquet files of this size benefit from parallelism, but usually have one row group, so one task.
_UNSPLIT_FILE_BYTES = range(2 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    """Read a table for CPU-heavy processing, repartitioning by ``key`` if most cores would idle."""
    df = read_table(spark, data_dir, name)
    if not 0 < len(df.inputFiles()) <= spark.sparkContext.defaultParallelism // 2:
        return df
    (max_file_size,) = df.select(
        F.max(df.metadataColumn("_metadata").file_size)
    ).first()
    return (
        ensure_parallelism(df, key)
        if (max_file_size or 0) in _UNSPLIT_FILE_BYTES
        else df
    )


def train_corpus_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus ``labels`` table, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.filter(f"NOT {HOLDOUT_CONDITION}"))


def train_corpus_pii_model(documents: DataFrame) -> PiiModel:
    """Train a PII model on synthetic values injected into the document text."""
    return train_pii_model(generate_synthetic_examples(documents))
