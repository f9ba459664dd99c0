"""Mix a corpus to target weights over a hierarchy of domains, languages and sources, using only Spark SQL.

The token budget is allocated top-down by weight. When a node's share exceeds its capacity, the excess is redistributed
to its siblings, and moves up the hierarchy only once all siblings are at capacity. Each leaf then orders its documents
with a seeded shuffle per epoch and selects the longest prefix that fits its budget.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.lookup import join_lookup
from barhouse.workspace import stored

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture. Tokens are runs of non-whitespace characters.

    ``domains`` maps sources to domains; unmapped sources use ``default_domain``. Weights are relative among siblings,
    and unlisted values, including null, use ``default_weight``. The budget is ``total_tokens`` if set, and otherwise
    ``corpus_share`` times the corpus token count. No document is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "other"
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [weight for level in self.weights for weight in level.values()]
        if (
            self.max_epochs < 1
            or min(
                *weights, self.default_weight, self.corpus_share, self.total_tokens or 0
            )
            < 0
        ):
            raise ValueError(
                "weights and budgets must not be negative, and max_epochs must be at least 1"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weight mappings, in ``LEVELS`` order."""
        return self.domain_weights, self.lang_weights, self.source_weights


def _lookup_or_default(key: Column, mapping: Mapping, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _annotate_docs(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Wrap each row in ``original`` and add its ``leaf`` key, a hash used for ordering, and its token count.

    ``leaf`` is a struct so that joins on it are null-safe.
    """
    text, lang, source = (
        F.col(name).cast("string") for name in ("text", "lang", "source")
    )
    domain = _lookup_or_default(source, config.domains, config.default_domain)
    return docs.select(
        F.struct("*").alias("original"),
        F.struct(
            domain.alias("domain"), lang.alias("lang"), source.alias("source")
        ).alias("leaf"),
        F.xxhash64("doc_id", text).alias("identity"),
        F.zeroifnull(F.regexp_count(text, F.lit(r"\S+")))
        .cast("long")
        .alias("n_tokens"),
    )


def _compute_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    leaves = token_counts.groupBy("leaf").agg(
        F.expr("count(*) AS n_docs"), F.expr("sum(n_tokens) AS available")
    )
    leaves = stored(leaves.filter("available > 0"), "mixture-leaves")
    weights = [
        _lookup_or_default(
            F.col("leaf")[level], level_weights, config.default_weight
        ).cast("double")
        for level, level_weights in zip(LEVELS, config.weights)
    ]
    capacity = F.when(F.least(*weights) > 0, F.col("available") * config.max_epochs)
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = int(
            config.corpus_share * (leaves.select(F.sum("available")).first()[0] or 0)
        )

    def build_path(depth: int) -> Column:
        return F.array(
            F.lit("all"), *(F.col("leaf")[level] for level in LEVELS[:depth])
        )

    allocations = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(
            build_path(depth).alias("parent"),
            build_path(depth + 1).alias("node"),
            weight.alias("weight"),
        )
        nodes = nodes.agg(F.sum(capacity).alias("capacity")).filter("capacity > 0")
        if allocations is None:
            with_parent_budget = nodes.withColumn("funds", F.lit(total_budget))
        else:
            with_parent_budget = nodes.join(
                allocations.toDF("parent", "funds"), "parent"
            )
        allocations = _allocate_budget(with_parent_budget)
    # The epsilon stops floating-point error from rounding a whole-number budget down.
    budget = F.zeroifnull(
        F.least(F.floor(F.zeroifnull("budget") * (1 + 1e-14) + 1e-6), capacity)
    )
    leaves = leaves.join(allocations, build_path(len(LEVELS)) == F.col("node"), "left")
    return leaves.select("leaf", "n_docs", "available", budget.alias("budget"))


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (``funds``) by weight, capping each child at its capacity (weighted water-filling).

    Children saturate in order of capacity per unit weight. For each child, assuming all earlier ones are saturated
    gives a candidate rate per unit weight for the rest. The maximum candidate rate uses up the budget exactly.
    """
    siblings = Window.partitionBy("parent")
    preceding = siblings.orderBy(
        F.col("capacity") / F.col("weight"), "node"
    ).rowsBetween(Window.unboundedPreceding, -1)
    allocated = F.zeroifnull(F.sum("capacity").over(preceding))
    remaining_weight = F.sum("weight").over(siblings) - F.zeroifnull(
        F.sum("weight").over(preceding)
    )
    rates = nodes.withColumn(
        "rate", (F.col("funds") - allocated) / F.greatest(remaining_weight, "weight")
    )
    return rates.select(
        "node",
        F.least("capacity", F.col("weight") * F.max("rate").over(siblings)).alias(
            "budget"
        ),
    )


def compute_leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return n_docs, tokens ``available`` per epoch and ``budget`` for each (domain, lang, source) with tokens."""
    return _compute_budgets(_annotate_docs(docs, config), config).select(
        "leaf.*", "n_docs", "available", "budget"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Sample a mixture from ``docs`` (doc_id, text, lang, source), with one row per selected document and epoch.

    Adds or replaces ``domain``, ``epoch`` (zero-based) and ``n_tokens``. Documents are never truncated, so a leaf falls
    short of its budget by less than one document. Rows without tokens are dropped. A null lang or source forms its own
    group. Duplicates on (doc_id, text) each count towards the budget and are selected or dropped together. Other
    columns pass through, and empty input returns no rows.

    Texts are never sorted. A leaf of n documents is split by sort key into sqrt(n) buckets, and only the bucket
    containing the cutoff needs a per-document running total.
    """
    rows = _annotate_docs(docs, config)
    token_counts = stored(rows.drop("original"), "mixture-sizes").filter("n_tokens > 0")
    plans = _compute_budgets(token_counts, config).selectExpr(
        "leaf",
        "int(budget div available) AS epochs",
        "budget % available AS rest",
        "ceil(sqrt(n_docs)) AS slices",
    )
    plans = stored(plans, "mixture-plans")
    sort_key = F.xxhash64(F.lit(config.seed), "epochs", "identity")
    cutoffs = _find_partial_epoch_cutoffs(
        join_lookup(token_counts, plans, ["leaf"], is_stored=True).withColumn(
            "turn", sort_key
        )
    )

    rows = rows.filter(F.col("original.text").cast("string").rlike(r"\S"))
    rows = join_lookup(rows, plans.join(cutoffs, "leaf", "left"), ["leaf"])
    n_repeats = F.col("epochs") + F.when(sort_key <= F.col("last_turn"), 1).otherwise(0)
    sampled = rows.select(
        "original",
        "leaf",
        "n_tokens",
        F.posexplode(F.array_repeat(F.lit(0), n_repeats)),
    )
    added_cols = {
        "domain": F.col("leaf.domain"),
        "epoch": F.col("pos"),
        "n_tokens": F.col("n_tokens"),
    }
    passthrough_cols = {
        name: F.col("original")[name]
        for name in docs.columns
        if name.lower() not in added_cols
    }
    return sampled.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        )
    )


def _find_partial_epoch_cutoffs(docs: DataFrame) -> DataFrame:
    """Return each leaf's ``last_turn``: the highest partial-epoch sort key within its remaining budget (``rest``)."""
    docs = docs.filter("rest > 0").selectExpr(
        "*", "shiftright(shiftright(turn, 32) * slices, 32) AS slice"
    )
    buckets = docs.groupBy("leaf", "slice", "rest").agg(
        F.sum("n_tokens").alias("tokens")
    )
    buckets = buckets.selectExpr(
        "*",
        "rest + tokens - sum(tokens) OVER (PARTITION BY leaf ORDER BY slice) AS left_over",
    )
    # The budget runs out in exactly one bucket of each leaf.
    cutoff_buckets = buckets.filter("left_over >= 0 AND left_over < tokens").select(
        "leaf", "slice", "left_over"
    )
    key_totals = join_lookup(docs, cutoff_buckets, ["leaf", "slice"]).groupBy(
        "leaf", "left_over", "turn"
    )
    key_totals = key_totals.agg(F.sum("n_tokens").alias("tokens"))
    key_totals = key_totals.selectExpr(
        "*", "sum(tokens) OVER (PARTITION BY leaf ORDER BY turn) AS spent"
    )
    return (
        key_totals.filter("spent > left_over")
        .groupBy("leaf")
        .agg(F.expr("try_subtract(min(turn), 1) AS last_turn"))
    )
