"""Detection of redundant rules within a rule version.

A rule accepts a range for each metric and alerts outside it. Either metric can be missing, so each is evaluated
independently: other rules cover a rule if the intersection of their ranges is empty or contained in its range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from dewline.operators.rules import normalize_rules
from dewline.scaling.joins import join_lookup
from dewline.scaling.ranks import get_top_n_per_group
from dewline.schemas import BOUNDS, METRICS
from dewline.sources.workspace import materialize

RULES_PER_BLOCK = 1_000

_VERSION_KEYS = ["site", "saved_at", "job"]
_UNBOUNDED = float("-inf")


def find_redundant_rules(
    rule_history: DataFrame, rules_per_block: int = RULES_PER_BLOCK
) -> DataFrame:
    """Find, per ``job``, the rules that alert only when another rule in the same version also alerts.

    ``covered_by`` is the lowest-numbered other rule that covers the rule by itself, and ``never_alerts`` flags rules
    with no effective bound. The intersection of all other rules' ranges is derived from the two tightest values of
    each bound, so that step needs no pairwise comparison.
    """
    rules = materialize(_compute_effective_bounds(rule_history))
    bound_values = rules.unpivot(_VERSION_KEYS, list(BOUNDS), "bound", "tightness")
    tightest_bounds = get_top_n_per_group(
        bound_values, [*_VERSION_KEYS, "bound"], [desc("tightness")], 2
    )

    def get_bound_at_rank(bound: str, rank: int) -> Column:
        tightness = when(
            (col("bound") == bound) & (col("place") == rank), col("tightness")
        )
        return F.max(tightness.otherwise(_UNBOUNDED)).alias(f"{bound}_{rank}")

    def get_tightest_other_bound(bound: str) -> Column:
        first = col(f"{bound}_1")
        second = col(f"{bound}_2")
        return when(col(bound) == first, second).otherwise(first).alias(bound)

    limits = tightest_bounds.groupBy(_VERSION_KEYS).agg(
        *(get_bound_at_rank(bound, rank) for bound in BOUNDS for rank in (1, 2))
    )
    redundant = join_lookup(rules, limits, _VERSION_KEYS).filter(
        _is_covered_by(struct(*map(get_tightest_other_bound, BOUNDS)))
    )
    covering_rules = F.filter(
        "rivals",
        lambda other: (other["rule_no"] != col("rule_no")) & _is_covered_by(other),
    )
    never_alerts = greatest(*BOUNDS) == _UNBOUNDED
    return (
        redundant.join(_build_candidate_blocks(rules, rules_per_block), _VERSION_KEYS)
        .groupBy(
            "site", "saved_at", "rule_no", "job", never_alerts.alias("never_alerts")
        )
        .agg(
            F.min(when(~never_alerts, array_min(covering_rules["rule_no"]))).alias(
                "covered_by"
            )
        )
    )


def _compute_effective_bounds(rule_history: DataFrame) -> DataFrame:
    """Return the effective bounds per rule and job. Upper bounds are negated so that greater always means tighter."""
    rules = normalize_rules(rule_history).withColumn(
        "job", explode(lit(["window", "reading"]))
    )
    bounds = []
    for metric in METRICS:
        low = col(f"{metric}_min")
        high = col(f"{metric}_max")
        is_effective = (col("job") == "window") | (low.isNotNull() & high.isNotNull())
        for suffix, tightness in (("min", low), ("max", -high)):
            bounds.append(
                coalesce(when(is_effective, tightness), lit(_UNBOUNDED)).alias(
                    f"{metric}_{suffix}"
                )
            )
    return rules.select(*_VERSION_KEYS, "rule_no", *bounds)


def _is_covered_by(other: Column) -> Column:
    def is_metric_covered(metric: str) -> Column:
        low, high = f"{metric}_min", f"{metric}_max"
        return (other[low] > -other[high]) | (
            (other[low] >= col(low)) & (other[high] >= col(high))
        )

    return is_metric_covered("temperature") & is_metric_covered("humidity")


def _build_candidate_blocks(rules: DataFrame, rules_per_block: int) -> DataFrame:
    """Hash each version's rules into arrays of roughly ``rules_per_block`` entries or fewer.

    Among rules with identical bounds, only the two lowest-numbered are kept, as no other can be ``covered_by``.
    """
    candidates = get_top_n_per_group(
        rules, [*_VERSION_KEYS, *BOUNDS], [asc("rule_no")], 2
    )
    block_counts = candidates.groupBy(_VERSION_KEYS).agg(
        ceil(count("*") / rules_per_block).alias("blocks")
    )
    blocks = join_lookup(candidates, block_counts, _VERSION_KEYS).groupBy(
        *_VERSION_KEYS, pmod(xxhash64("rule_no"), "blocks")
    )
    return blocks.agg(collect_list(struct("rule_no", *BOUNDS)).alias("rivals")).select(
        *_VERSION_KEYS, "rivals"
    )
