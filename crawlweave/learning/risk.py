"""Binary classification from numeric features and categorical features such as the host."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.learning.logistic import LogisticModel
from crawlweave.plans.lineage import materialize_measured
from crawlweave.plans.skew import lookup_join
from crawlweave.sources.snapshots import Snapshot

# Weight of the prior, in examples, when smoothing a group's rate toward the overall rate.
PRIOR_EXAMPLES = 3


@dataclass(frozen=True, eq=False)
class GroupRates:
    """Per-group positive rates from the training data, used for target encoding.

    There may be as many groups as hosts, so ``counts`` is joined as a DataFrame, not collected.
    """

    columns: Sequence[str]
    overall: float
    counts: DataFrame

    def add_to(self, df: DataFrame, label_col: str | None = None) -> DataFrame:
        """Add ``<column>_odds``, the smoothed log odds of the row's group, for every column.

        For training data, pass ``label_col`` to exclude each row's own label (leave-one-out).
        """
        own_label, own_count = (f"int({label_col})", 1) if label_col else ("0", 0)
        positives = (
            f"coalesce(positives, 0) - {own_label} + {PRIOR_EXAMPLES * self.overall}D"
        )
        total = f"coalesce(examples, 0) - {own_count} + {PRIOR_EXAMPLES}"
        log_odds = F.expr(f"ln(({positives}) / ({total} - ({positives})))")
        for column in self.columns:
            counts = self.counts.filter(F.col("grouping") == column).selectExpr(
                f"value AS {column}", "positives", "examples"
            )
            df = lookup_join(df, counts, column, "left").withColumn(
                f"{column}_odds", log_odds
            )
            df = df.drop("positives", "examples")
        return df


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A logistic regression over numeric features and ``GroupRates`` target encodings."""

    rates: GroupRates
    regression: LogisticModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        numeric_cols: Sequence[str],
        group_cols: Sequence[str],
        label: str,
        path: str,
    ) -> RiskModel:
        """Train a model to predict ``label`` from non-null columns and publish it to ``path``."""
        examples, metrics = materialize_measured(
            examples, overall=F.expr(f"(count_if({label}) + 1) / (count(*) + 2)")
        )
        stack_args = ", ".join(f"'{column}', {column}" for column in group_cols)
        counts = (
            examples.selectExpr(
                label, f"stack({len(group_cols)}, {stack_args}) AS (grouping, value)"
            )
            .groupBy("grouping", "value")
            .agg(F.count_if(label).alias("positives"), F.count("*").alias("examples"))
        )
        draft = Snapshot.latest(examples.sparkSession, path).draft()
        rates = GroupRates(
            group_cols, metrics["overall"], draft.replace("group_counts", counts)
        )
        features = [*numeric_cols, *(f"{column}_odds" for column in group_cols)]
        model = LogisticModel.fit(rates.add_to(examples, label), features, label)
        draft.properties.update(
            groups=group_cols, overall=rates.overall, regression=asdict(model)
        )
        draft.publish()
        return cls(rates, model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load the latest model published to ``path``."""
        snapshot = Snapshot.latest(spark, path)
        counts = snapshot.read("group_counts")
        properties = snapshot.properties
        rates = GroupRates(properties["groups"], properties["overall"], counts)
        return cls(rates, LogisticModel(**properties["regression"]))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_col``."""
        return self.rates.add_to(df).withColumn(
            output_col, self.regression.probability()
        )
