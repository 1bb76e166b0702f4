"""Compare sliced operators with plain Python loops, using tiny slices to exercise boundaries."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df
from tests.support import assert_rows_equal, to_sorted_tuples
from yardlake.operators import ranks, sequences

parametrize_slice_lengths = pytest.mark.parametrize("slice_length", [1, 7, 10_000])


def generate_sequences() -> dict[str | None, list[tuple[int, int]]]:
    rng = random.Random(3)
    return {
        key: [
            (time, rng.choice([1, 1, 1, 1, 2, 3]))
            for time in accumulate(rng.choices([1, 1, 1, 2, 3, 4, 40], k=size))
        ]
        for key, size in {"hot": 400, "short": 9, "single": 1, None: 30}.items()
    }


SEQUENCES = generate_sequences()


@pytest.fixture
def steps(spark):
    rows = [(key, *event) for key, sequence in SEQUENCES.items() for event in sequence]
    return make_df(
        spark, random.Random(0).sample(rows, len(rows)), "k string, t bigint, v int"
    )


@parametrize_slice_lengths
def test_lookback_includes_all_rows_in_range(steps, slice_length):
    def build_rolling_sum(window):
        return {"total": F.sum("v").over(window.rangeBetween(-5, 0))}

    expected = [
        (
            key,
            t,
            v,
            sum(other_v for other_t, other_v in sequence if t - 5 <= other_t <= t),
        )
        for key, sequence in SEQUENCES.items()
        for t, v in sequence
    ]
    actual_df = sequences.with_lookback(
        steps, ["k"], "t", 5, build_rolling_sum, slice_length
    )
    assert_rows_equal(to_sorted_tuples(actual_df), expected)


@parametrize_slice_lengths
def test_filter_with_previous_finds_previous_row_across_any_gap(steps, slice_length):
    value_changed = F.expr("NOT v <=> previous.v")
    actual_df = sequences.filter_with_previous(
        steps, ["k"], "t", value_changed, ["v"], slice_length
    )
    expected = [
        (key, t, prev_t)
        for key, sequence in SEQUENCES.items()
        for (prev_t, prev_v), (t, v) in pairwise([(None, None), *sequence])
        if v != prev_v
    ]
    assert_rows_equal(
        to_sorted_tuples(actual_df.selectExpr("k", "t", "previous.t AS before")),
        expected,
    )


@parametrize_slice_lengths
def test_row_numbers_are_consecutive_across_slices(steps, slice_length):
    expected = [
        (key, t, v, row_number, len(sequence), next_t)
        for key, sequence in SEQUENCES.items()
        for row_number, ((t, v), (next_t, _)) in enumerate(
            pairwise([*sequence, (None, None)]), 1
        )
    ]
    assert_rows_equal(
        to_sorted_tuples(sequences.with_row_numbers(steps, ["k"], "t", slice_length)),
        expected,
    )


@parametrize_slice_lengths
def test_as_of_join_finds_latest_state_at_or_before_each_row(
    spark, steps, slice_length
):
    left_rows = [
        (key, t)
        for key in [*SEQUENCES, "unknown"]
        for t in [*range(0, 300, 2), 2, 99_999]
    ]
    expected = [
        (
            key,
            t,
            *max(
                (s for s in SEQUENCES.get(key, []) if s[0] <= t), default=(None, None)
            ),
        )
        for key, t in left_rows
    ]
    left_df = make_df(spark, left_rows, "k string, t bigint")
    actual_df = sequences.as_of_join(left_df, steps, ["k"], "t", slice_length)
    assert_rows_equal(
        to_sorted_tuples(actual_df.selectExpr("k", "t", "state.t AS since", "state.v")),
        expected,
    )


@parametrize_slice_lengths
@pytest.mark.parametrize("max_gap", [3, None])
def test_runs_are_merged_across_slice_boundaries(steps, slice_length, max_gap):
    expected = []
    for key, sequence in SEQUENCES.items():
        runs = [[sequence[0]]]
        for (prev_t, prev_v), (t, v) in pairwise(sequence):
            if (v < 3) != (prev_v < 3) or (max_gap and t - prev_t > max_gap):
                runs.append([])
            runs[-1].append((t, v))
        for times, values in (
            zip(*run) for run in runs if len(run) >= 3 and run[0][1] < 3
        ):
            expected.append(
                (key, times[0], times[-1], len(times), sum(values), max(values))
            )
    run_finder = sequences.Runs(
        ["k"],
        state="v < 3",
        max_gap=max_gap,
        keep="state AND samples >= 3",
        sums={"total": "v"},
        maxima={"top": "v"},
        order="t",
        slice_length=slice_length,
    )
    columns = ("k", "start_ms", "end_ms", "samples", "total", "top")
    assert_rows_equal(to_sorted_tuples(run_finder.find(steps), *columns), expected)


@parametrize_slice_lengths
def test_missing_ranges_span_bitmap_words_and_slices(spark, slice_length):
    rng = random.Random(5)
    numbers_by_key = {
        0: [n for n in range(-200, 900) if rng.random() < 0.9] + [2**40, 2**40 + 1],
        1: [*range(64), *range(65, 127), *range(128, 256), *range(320, 400)],
        2: [5],
    }
    rows = [(key, n) for key, numbers in numbers_by_key.items() for n in numbers * 2]
    df = make_df(spark, rows, "k int, n bigint")
    assert to_sorted_tuples(
        sequences.find_missing_ranges(df, ["k"], "n", slice_length)
    ) == [
        (key, a + 1, b - 1)
        for key, numbers in numbers_by_key.items()
        for a, b in pairwise(numbers)
        if b > a + 1
    ]


@pytest.fixture
def measures():
    rng = random.Random(6)
    values = [
        rng.choice([0.0, -1e9, 5 + rng.random() / 1e3, rng.gauss(0, 9)])
        for _ in range(300)
    ]
    return {"spread": values, "equal": [2.0] * 50, None: [3.0, 1.0]}


def make_measures_df(spark, measures):
    return make_df(
        spark, [(k, v) for k in measures for v in measures[k]], "k string, v double"
    )


def test_values_at_ranks_match_sorted_order(spark, measures):
    histogram_df = ranks.histogram(make_measures_df(spark, measures), ["k"], "v")
    rank_exprs = {"lowest": "1", "middle": "total div 2 + 1", "highest": "total"}
    expected = [
        (k, min(v), sorted(v)[len(v) // 2], max(v)) for k, v in measures.items()
    ]
    assert_rows_equal(
        to_sorted_tuples(ranks.values_at_ranks(histogram_df, ["k"], "v", rank_exprs)),
        expected,
    )


def test_rank_is_one_plus_count_of_lower_values(spark, measures):
    ranked_df = ranks.with_rank(make_measures_df(spark, measures), ["k"], "v", "place")
    expected = [
        (k, v, 1 + sum(w < v for w in measures[k]))
        for k in measures
        for v in measures[k]
    ]
    assert_rows_equal(to_sorted_tuples(ranked_df), expected)
