from __future__ import annotations

import pytest

from tests.rows import make_df
from tests.support import to_sorted_tuples
from yardlake.operators import quality
from yardlake.operators.quality import Rule

RULES = (
    Rule("speed", "mph BETWEEN 0 AND 30"),
    Rule("down", "down BETWEEN 1 AND 4", "monitor"),
)


@pytest.fixture
def checked(spark):
    values = [(-0.1, 0), (0.0, 5), (30.0, 4), (30.1, 1), (None, None)]
    return make_df(spark, values, "mph double, down int")


def test_only_drop_rules_filter_rows_and_null_counts_as_failure(checked):
    assert to_sorted_tuples(quality.enforce_rules(checked, RULES)) == [
        (0.0, 5),
        (30.0, 4),
    ]


def test_quarantine_returns_dropped_rows_with_failed_rules(checked):
    assert to_sorted_tuples(
        quality.quarantine(checked, RULES), "mph", "failed_rules"
    ) == [
        (None, "speed,down"),
        (-0.1, "speed,down"),
        (30.1, "speed"),
    ]


def test_rule_metrics_evaluates_every_rule_on_every_row(checked):
    expected = [("down", "monitor", 2, 3), ("speed", "drop", 2, 3)]
    assert to_sorted_tuples(quality.rule_metrics(checked, RULES)) == expected


def test_unknown_action_raises():
    with pytest.raises(ValueError, match="action"):
        Rule("speed", "true", "ignore")
