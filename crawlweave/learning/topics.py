"""Cluster pages into topical shards using spherical k-means over TF-IDF vectors."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.text import tokens
from crawlweave.plans.frames import ensure_parallelism, union_all
from crawlweave.plans.lineage import materialize

# Constant extra feature that prevents a zero vector when all of a page's terms have zero IDF.
_FLOOR = 1e-6


def term_counts(pages: DataFrame, dimensions: int = 2**15) -> DataFrame:
    """Compute a term frequency vector ``counts`` and a ``has_token`` flag for each ``url_id``.

    Terms are hashed into ``dimensions`` features, which bounds the model size; set it to about the
    vocabulary size. Training makes many passes over its input, so text is tokenized once here.
    """
    texts = ensure_parallelism(pages, "url_id").select(
        "url_id", tokens("content").alias("tokens")
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=dimensions
    )
    counts = hashing_tf.transform(texts).withColumn("has_token", F.size("tokens") > 0)
    return materialize(counts.drop("tokens")).withColumn("floor", F.lit(_FLOOR))


def train_topic_model(
    counts: DataFrame,
    path: str,
    num_clusters: int = 12,
    iterations: int = 10,
    seed: int = 1,
) -> PipelineModel:
    """Fit clusters on ``term_counts`` and save the model to ``path``, which must not exist.

    Load it with ``PipelineModel.load``. If no page has any tokens, the model has a single cluster.
    """
    non_empty = counts.filter("has_token")
    stages = [
        IDF(inputCol="counts", outputCol="weights"),
        VectorAssembler(inputCols=["weights", "floor"], outputCol="features"),
        KMeans(k=num_clusters, distanceMeasure="cosine", maxIter=iterations, seed=seed),
    ]
    if non_empty.isEmpty():
        stages = [SQLTransformer(statement="SELECT *, 0 AS prediction FROM __THIS__")]
    model = Pipeline(stages=stages).fit(non_empty)
    model.save(path)
    return model


def assign_topics(model: PipelineModel, counts: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to each ``url_id`` in ``term_counts``, or null if it has no tokens."""
    assigned = model.transform(counts.filter("has_token")).selectExpr(
        "url_id", "prediction AS cluster"
    )
    return union_all([assigned, counts.filter("NOT has_token").select("url_id")])
