"""Sample a corpus to target weights using token budgets on a domain/language/source hierarchy.

The token budget is allocated top-down in proportion to the weights. A node's capacity is its token
count times ``max_epochs``. Any shortfall is redistributed to its siblings, and to an ancestor's
siblings only when the whole subtree is exhausted. Each leaf then orders its documents by a seeded
hash that changes per epoch, and takes the prefix whose token count is closest to its budget.

Only DataFrame operations are used. Only token counts are shuffled, and a leaf's running total is
computed in slices, so the corpus can be arbitrarily skewed towards one source.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlweave.llm.rows import unpack_rows
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.ordering import with_running_aggregates
from crawlweave.plans.skew import lookup_join

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"
# Default token count for a document: the number of words separated by ASCII whitespace.
WORD_COUNT_SQL = r"regexp_count(text, r'\S+')"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target data mixture.

    Attributes:
        weights: Each node's weight relative to its siblings, keyed by path: ``("web",)``,
            ``("web", "en")`` or ``("web", "en", "forum")``. Using ``"*"`` for every ancestor acts
            as a wildcard; an exact path takes precedence. A weight of zero excludes the subtree.
        domains: Mapping from source to domain.
        default_domain: Domain for sources not in ``domains``.
        default_weight: Weight for nodes not in ``weights``.
        total_tokens: Total token budget; defaults to the corpus size.
        max_epochs: Maximum number of times a document can be sampled.
        seed: Random seed for document ordering.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if not all(
            0 <= w < math.inf for w in (self.default_weight, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative.")
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError("A mixture needs at least one epoch and no negative size.")


def mix_sources(
    documents: DataFrame, config: MixtureConfig, tokens: str = WORD_COUNT_SQL
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain``, ``epoch`` and ``n_tokens``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; ``tokens`` is the SQL expression for a
    document's token count. The added columns replace existing ones of the same name. A null
    language or source maps to the 'unknown' node, and a null token count is zero; a leaf without
    tokens gets no budget. Duplicate rows are each counted and are sampled together. If the corpus
    cannot fill the budget, all of it is used ``max_epochs`` times. The sample is independent of
    partitioning.
    """
    rows = _with_hierarchy_columns(documents, config, tokens)
    token_counts = materialize(
        rows.groupBy(*LEVELS, "identity").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    leaves = materialize(
        _compute_budgets(token_counts, config)
        .filter("budget > 0")
        .selectExpr(
            *LEVELS, "int(budget DIV tokens) AS full_epochs", "budget % tokens AS rest"
        )
    )
    sort_key = F.xxhash64(F.lit(config.seed), "full_epochs", "identity")
    partial_epoch = lookup_join(
        token_counts, leaves.filter("rest > 0"), LEVELS
    ).withColumn("draw", sort_key)
    cutoffs = (
        with_running_aggregates(
            partial_epoch, LEVELS, ["draw"], earlier=("sum", "n_tokens")
        )
        .filter("2 * earlier + n_tokens <= 2 * rest")
        .groupBy(*LEVELS)
        .agg(F.max("draw").alias("last_draw"))
    )
    in_prefix = F.when(sort_key <= F.col("last_draw"), 1).otherwise(0)
    sampled = (
        lookup_join(rows, materialize(leaves.join(cutoffs, LEVELS, "left")), LEVELS)
        .withColumn("uses", F.col("full_epochs") + in_prefix)
        .withColumn("epoch", F.expr("explode(slice(sequence(0, uses), 1, uses))"))
    )
    return unpack_rows(sampled, "domain", "epoch", "n_tokens")


def leaf_budgets(
    documents: DataFrame, config: MixtureConfig, tokens: str = WORD_COUNT_SQL
) -> DataFrame:
    """Return ``tokens`` and ``budget`` per ``domain``, ``lang`` and ``source`` with non-zero weight."""
    return _compute_budgets(_with_hierarchy_columns(documents, config, tokens), config)


def _with_hierarchy_columns(
    documents: DataFrame, config: MixtureConfig, tokens: str
) -> DataFrame:
    lang, source = (
        F.expr(f"coalesce(string({name}), '{UNKNOWN}')") for name in LEVELS[1:]
    )
    return documents.select(
        F.struct("*").alias("row"),
        F.coalesce(
            _map_lookup(config.domains, source), F.lit(config.default_domain)
        ).alias("domain"),
        lang.alias("lang"),
        source.alias("source"),
        F.xxhash64("doc_id", "text").alias("identity"),
        F.expr(f"greatest(bigint({tokens}), 0) AS n_tokens"),
    )


def _compute_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    leaves, metrics = materialize_measured(
        token_counts.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")),
        tokens=F.sum("tokens"),
    )
    total_budget = (
        metrics["tokens"] if config.total_tokens is None else config.total_tokens
    )
    paths = [LEVELS[: depth + 1] for depth in range(len(LEVELS))]
    leaves = leaves.filter(F.least(*(_node_weight(config, path) for path in paths)) > 0)

    budgets = None
    for path in paths:
        capacity = F.sum("tokens") * config.max_epochs
        nodes = leaves.groupBy(*path).agg(capacity.alias("capacity"))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(total_budget).cast("long"))
        else:
            nodes = lookup_join(nodes, budgets, path[:-1])
        budgets = _allocate_budget(
            nodes.withColumn("weight", _node_weight(config, path)), path
        )
    return leaves.join(budgets, LEVELS)


def _allocate_budget(nodes: DataFrame, path: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children, rounding so that the total is preserved.

    Uses water-filling: all siblings get the same ``rate`` per unit of weight, up to their capacity.
    Assuming that the first k siblings are saturated gives a lower bound on the rate, and the
    maximum over k is the true rate. Each window partition holds only one node's pre-aggregated
    children.
    """
    sibling_window = Window.partitionBy(*path[:-1])
    asc_window = sibling_window.orderBy(F.expr("capacity / weight"), path[-1])
    running_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = sibling_window.orderBy(
        F.expr("capacity / weight").desc(), F.desc(path[-1])
    )
    preceding_capacity = F.sum("capacity").over(running_window) - F.col("capacity")
    return (
        nodes.withColumn(
            "rate",
            (F.col("budget") - preceding_capacity) / F.sum("weight").over(desc_window),
        )
        .withColumn(
            "share",
            F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight")),
        )
        .withColumn("mark", F.round(F.sum("share").over(running_window)).cast("long"))
        .withColumn("step", F.col("mark") - F.lag("mark", default=0).over(asc_window))
        .select(*path, F.least("step", "capacity").alias("budget"))
    )


def _node_weight(config: MixtureConfig, path: list[str]) -> Column:
    weights_by_path = {
        "\0".join(key): float(weight) for key, weight in config.weights.items()
    }
    wildcard_path = [*(F.lit("*") for _ in path[:-1]), path[-1]]
    lookups = (
        _map_lookup(weights_by_path, F.concat_ws("\0", *key))
        for key in (path, wildcard_path)
    )
    return F.coalesce(*lookups, F.lit(float(config.default_weight)))


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), key) if entries else F.lit(None)
