"""Toxicity scoring with a logistic regression model trained by FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each
hashed feature has its own learning rate, and L1 regularization leaves all but a few hundred weights
at exactly zero, so the model is cheap to broadcast and scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.llm.words import Words, extend_hashes
from crawlweave.llm.workers import make_arrow_udf, ship_library, iter_slices
from crawlweave.plans.lineage import materialize_measured, scratch_scope
from crawlweave.plans.skew import lookup_join

HASH_BITS = 22
# Bytes of training text per task. The extracted features take about four times as much memory.
SHARD_BYTES = 32 << 20

# These two features follow the hashed ones. Their weights have no L1 penalty and may be negative.
_INTERCEPT_INDEX = 1 << HASH_BITS
_LENGTH_INDEX = _INTERCEPT_INDEX + 1
_STEM_LENGTHS = (4, 5)
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. Each
    shard trains for enough epochs to reach ``updates`` steps, clamped to between 3 and 20 epochs.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    updates: int = 30_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of at most 2^22 + 2 non-zero ``weights`` and their ``coordinates``."""

    coordinates: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        dense_weights = np.zeros(_LENGTH_INDEX + 1)
        dense_weights[self.coordinates] = self.weights
        text_indices, coordinates, values = extract_features(
            texts, wanted=dense_weights != 0
        )
        return _sigmoid(
            np.bincount(text_indices, dense_weights[coordinates] * values, len(texts))
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    ftrl: FtrlConfig = FtrlConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on the ``text`` of the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Up to ``max_examples`` labelled documents are sampled by a hash of ``doc_id`` and used without
    truncation. They are hash-partitioned into shards of about ``shard_bytes``, each shard runs FTRL
    in its own task, and the weights are averaged. The model is independent of input partitioning.

    Null IDs and labels are ignored, and null text is treated as empty. Texts are deduplicated and
    conflicting labels are averaged. With no training examples, every text scores 0.5.
    """
    spark = documents.sparkSession
    ship_library(spark)
    targets = (
        labels.groupBy("doc_id").agg(F.expr("avg(double(toxic)) AS target")).dropna()
    )
    sample = (
        lookup_join(documents.select("doc_id").distinct(), targets, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope(spark):
        examples, metrics = materialize_measured(
            documents.selectExpr("doc_id", "coalesce(text, '') AS text")
            .join(F.broadcast(sample), "doc_id")
            .groupBy("text")
            .agg(F.avg("target").alias("target")),
            bytes=F.sum(F.octet_length("text")),
        )
        num_shards = (metrics["bytes"] or 0) // shard_bytes + 1
        weights = (
            examples.withColumn("draw", F.xxhash64("text"))
            .withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _train_shard(shard, ftrl),
                "coordinate long, weight double",
            )
            .groupBy("coordinate")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
            .sort_by("coordinate")
        )
    return ToxicityModel(weights["coordinate"].to_numpy(), weights["weight"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the toxicity of the full ``text`` on a scale from 0 to 1.

    All rows are preserved, and null text is scored as an empty string.
    """
    return documents.withColumn("score", _make_scoring_udf(documents, model)("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with their columns unchanged."""
    return documents.filter(_make_scoring_udf(documents, model)("text") < threshold)


def _make_scoring_udf(documents: DataFrame, model: ToxicityModel):
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_arrow_udf(
        spark,
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "double",
    )


def extract_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as (text index, coordinate, value) arrays, sorted by text.

    Values are log-scaled feature counts. ``wanted`` is a boolean mask over the hashed coordinates,
    used to avoid counting features with zero weight.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    words = Words.between_punctuation(normalized)
    width = _LENGTH_INDEX + 1
    flat_indices = [
        np.arange(len(texts)) * width + i for i in (_INTERCEPT_INDEX, _LENGTH_INDEX)
    ]
    for text_indices, coordinates in _hash_ngrams(words):
        mask = slice(None) if wanted is None else wanted[coordinates]
        flat_indices.append(text_indices[mask] * width + coordinates[mask])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_indices, coordinates = np.divmod(flat_indices, width)
    # Downweight word pairs: they far outnumber unigrams and would otherwise overfit single texts.
    values = (1 + np.log(counts)) * np.where(coordinates % 2, 0.5, 1.0)
    values[coordinates == _LENGTH_INDEX] = np.log1p(words.counts / 500)
    return text_indices, coordinates, values


def _hash_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash unigrams and stems to even coordinates, and bigrams and 1-skip bigrams to odd ones."""

    def to_even_coordinates(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - HASH_BITS)).view(np.int64) * 2

    text_indices = words.owners()
    hashes = words.hashes()
    yield text_indices, to_even_coordinates(hashes)
    for length in _STEM_LENGTHS:
        yield text_indices, to_even_coordinates(
            extend_hashes(words.hashes(length), np.uint64(length))
        )
    for distance in (1, 2):
        pair_hashes = extend_hashes(
            hashes[:-distance] + np.uint64(distance), hashes[distance:]
        )
        same_text = text_indices[:-distance] == text_indices[distance:]
        yield text_indices[distance:][same_text], to_even_coordinates(
            pair_hashes[same_text]
        ) + 1


def _train_shard(shard: pa.Table, ftrl: FtrlConfig) -> pa.Table:
    shard = shard.sort_by("draw")
    examples = []
    for texts in iter_slices(shard["text"].combine_chunks()):
        text_indices, coordinates, values = extract_features(texts)
        split = partial(
            np.split, indices_or_sections=np.flatnonzero(np.diff(text_indices)) + 1
        )
        examples += zip(
            split(coordinates.astype(np.int32)), split(values.astype(np.float32))
        )
    targets = shard["target"].to_pylist()

    neg_z, grad_sq_sums = np.zeros((2, _LENGTH_INDEX + 1), np.float32)
    for _ in range(min(max(math.ceil(ftrl.updates / len(examples)), 3), 20)):
        for (coordinates, values), target in zip(examples, targets):
            old_neg_z = neg_z.take(coordinates)
            old_sq_sums = grad_sq_sums.take(coordinates)
            weights = _proximal_weights(old_neg_z, old_sq_sums, ftrl)
            gradient = (_sigmoid(weights @ values) - target) * values
            new_sq_sums = old_sq_sums + gradient * gradient
            sigma = (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / ftrl.alpha
            neg_z.put(coordinates, old_neg_z - gradient + sigma * weights)
            grad_sq_sums.put(coordinates, new_sq_sums)
    weights = _proximal_weights(neg_z, grad_sq_sums, ftrl)
    nonzero = np.flatnonzero(weights)
    return pa.table(
        {"coordinate": nonzero, "weight": weights[nonzero].astype(np.float64)}
    )


def _proximal_weights(
    neg_z: np.ndarray, grad_sq_sums: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    """Compute the closed-form weights. The last two entries must be the intercept and the length.

    ``neg_z`` is the paper's ``z`` accumulator, negated. Hashed feature weights are constrained to
    be non-negative, so benign words cannot offset toxic ones.
    """
    thresholded = np.maximum(neg_z - ftrl.l1, 0)
    thresholded[-2:] = neg_z[-2:]
    return thresholded / ((ftrl.beta + np.sqrt(grad_sq_sums)) / ftrl.alpha + ftrl.l2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
