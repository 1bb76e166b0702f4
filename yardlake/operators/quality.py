"""Named data-quality rules that either drop failing rows or only count them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHECKED = "_checked"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. A null result counts as a failure."""

    name: str
    condition: str
    action: Literal["drop", "monitor"] = "drop"

    def __post_init__(self):
        if self.action not in ("drop", "monitor"):
            raise ValueError(f"rule {self.name}: unknown action {self.action!r}")

    def holds(self) -> Column:
        return F.expr(f"({self.condition}) IS TRUE")


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every drop rule."""
    return reduce(
        and_, (rule.holds() for rule in rules if rule.action == "drop"), F.lit(True)
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.filter(passes_drop_rules(rules))


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``enforce_rules`` drops, listing violated rules in ``failed_rules``."""
    failed_rules = [F.when(~rule.holds(), rule.name) for rule in rules]
    return df.filter(~passes_drop_rules(rules)).withColumn(
        "failed_rules", F.concat_ws(",", *failed_rules)
    )


def build_rule_counters(
    rules: Sequence[Rule], among: Column | None = None
) -> list[Column]:
    """Build ``agg`` or ``observe`` expressions that count checked rows and failures per rule."""
    among = F.lit(True) if among is None else among
    failure_counts = [
        F.count_if(among & ~rule.holds()).alias(rule.name) for rule in rules
    ]
    return [F.count_if(among).alias(_CHECKED), *failure_counts]


def counts_to_outcomes(counts: Mapping[str, int], rules: Sequence[Rule]) -> list[dict]:
    """Convert the counts from ``build_rule_counters`` to one record per rule."""
    return [
        {
            "rule_name": rule.name,
            "action": rule.action,
            "passed": counts[_CHECKED] - counts[rule.name],
            "failed": counts[rule.name],
        }
        for rule in rules
    ]


def count_outcomes(df: DataFrame, rules: Sequence[Rule]) -> list[dict]:
    return counts_to_outcomes(
        df.agg(*build_rule_counters(rules)).first().asDict(), rules
    )


def rule_metrics(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``passed`` and ``failed`` counts per group and rule in a single pass."""
    metric_structs = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action).alias("action"),
            (F.col(_CHECKED) - F.col(rule.name)).alias("passed"),
            F.col(rule.name).alias("failed"),
        )
        for rule in rules
    ]
    return (
        df.groupBy(*by)
        .agg(*build_rule_counters(rules))
        .select(*by, F.inline(F.array(*metric_structs)))
    )
