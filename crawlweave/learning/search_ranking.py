"""Learning to rank: fit weights for the text fields and link rank from click data."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlweave.learning.logistic import LogisticModel
from crawlweave.operators.search.index import SearchIndex
from crawlweave.operators.search.scoring import SCORE_DECIMALS, best_pages
from crawlweave.operators.search.searches import per_query
from crawlweave.plans.lineage import materialize
from crawlweave.plans.skew import lookup_join
from crawlweave.schemas import TEXT_FIELDS
from crawlweave.sources.snapshots import Snapshot

_SIGNALS = (*(f"{name}_score" for name in TEXT_FIELDS), "matched_terms", "boost")
FEATURES = tuple(f"relative_{signal}" for signal in _SIGNALS)


def candidate_features(
    index: SearchIndex, searches: DataFrame, boosts: DataFrame, k: int = 20
) -> DataFrame:
    """Compute ``FEATURES`` for the top ``k`` text matches of each distinct ``search``.

    Users choose among the candidates of a single search, so each signal is mean-centered within
    that search.
    """
    hits = best_pages(index, searches, k).drop("boost")
    centered = [
        f"{signal} - avg({signal}) OVER (PARTITION BY search) AS {feature}"
        for signal, feature in zip(_SIGNALS, FEATURES)
    ]
    return materialize(
        lookup_join(hits, boosts, "url_id").selectExpr("search", "url_id", *centered)
    )


@dataclass(frozen=True)
class SearchRanker:
    """Scores each candidate by the log odds that a user clicks it."""

    regression: LogisticModel

    @classmethod
    def train(
        cls, searches: DataFrame, candidates: DataFrame, path: str
    ) -> SearchRanker:
        """Train on the ``searches`` whose ``chosen_url_id`` is a candidate and publish to ``path``.

        Falls back to ranking by text score unless there are both clicked and unclicked examples.
        """
        candidate_keys = candidates.selectExpr("search", "url_id AS chosen_url_id")
        clicks = lookup_join(
            searches, candidate_keys, ["search", "chosen_url_id"], "semi"
        )
        examples = per_query(clicks, candidates).selectExpr(
            "*", "url_id = chosen_url_id AS chosen"
        )
        regression = LogisticModel.fit(
            examples, FEATURES, "chosen", regularization=0.001
        )
        if not regression.weights:
            regression = LogisticModel(
                dict.fromkeys(FEATURES[: len(TEXT_FIELDS)], 1.0), 0.0
            )
        Snapshot.latest(searches.sparkSession, path).publish(
            regression=asdict(regression)
        )
        return cls(regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SearchRanker:
        """Load the latest model published to ``path``."""
        return cls(
            LogisticModel(**Snapshot.latest(spark, path).properties["regression"])
        )

    def reorder(self, searches: DataFrame, candidates: DataFrame) -> DataFrame:
        """Rerank the candidates of each ``query_id``, returning ``score`` and ``position``."""
        window = Window.partitionBy("search").orderBy(F.desc("score"), "url_id")
        scored = candidates.withColumn(
            "score", F.round(self.regression.log_odds(), SCORE_DECIMALS)
        )
        ranked = scored.withColumn("position", F.row_number().over(window))
        return per_query(searches, ranked).select(
            "query_id", "url_id", "score", "position"
        )
