import random
from datetime import timedelta
from itertools import groupby, product

from pyspark.sql.functions import col, expr, lit

from plumbline.operators.skew import detect_hot_keys
from plumbline.operators.timeline import (
    as_of_join,
    join_within,
    position,
    validity_periods,
    apply_window_scans,
)
from tests.support import (
    SKEW_JOIN_CONF,
    assert_rows,
    configured,
    group_by_first_column,
    get_max_partition_fraction,
    make_timestamp,
    nulls_first,
    table,
)

EVENT_SCHEMA = "k int, t timestamp_ntz, v string"


def generate_random_events(seed, num_events=300):
    """Generate events over 30 minutes, skewed towards key 0, with a few rows per other key."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, 0, rng.choice([None, *range(1, 50)])]),
            rng.choice(
                [None, *[make_timestamp(seconds) for seconds in range(0, 1800, 15)]]
            ),
            rng.choice([None, "a", "a", "a", "b"]),
        )
        for _ in range(num_events)
    ]


def build_expected_timelines(events):
    """Return sorted events per key, keeping the smallest for each non-null key and timestamp."""
    valid_events = sorted(
        (event for event in events if None not in event[:2]), key=nulls_first
    )
    return group_by_first_column(
        next(ties) for _, ties in groupby(valid_events, lambda event: event[:2])
    )


def test_as_of_join_returns_latest_state_at_or_before_probe_time(spark, any_skew):
    probes = generate_random_events(1)
    states = generate_random_events(2, 60)
    timelines = build_expected_timelines(states)
    expected = []
    for key, timestamp in {probe[:2] for probe in probes if None not in probe[:2]}:
        prior_states = [
            state[1:] for state in timelines.get(key, []) if state[1] <= timestamp
        ]
        expected.append((key, timestamp, prior_states[-1] if prior_states else None))
    joined_df = as_of_join(
        table(spark, EVENT_SCHEMA, probes),
        table(spark, EVENT_SCHEMA, states),
        ["k"],
        "t",
    )
    assert_rows(joined_df, expected)


def test_join_within_matches_each_pair_once_with_inclusive_bounds(spark):
    left = generate_random_events(4)
    right = generate_random_events(5)
    tolerance = timedelta(seconds=45)
    expected = [
        (*a, *b[1:])
        for a, b in product(left, right)
        if None not in (*a[:2], b[1]) and a[0] == b[0] and abs(a[1] - b[1]) <= tolerance
    ]
    right_df = table(spark, EVENT_SCHEMA, right).toDF("k", "u", "w")
    assert_rows(
        join_within(
            table(spark, EVENT_SCHEMA, left), right_df, ["k"], ("t", "u"), tolerance
        ),
        expected,
    )


def test_validity_periods_start_on_value_changes_and_are_contiguous(spark, any_skew):
    events, expected = generate_random_events(3), []
    for timeline in build_expected_timelines(events).values():
        starts = [next(run) for _, run in groupby(timeline, lambda event: event[2])]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [(*start, i + 1, ends[i]) for i, start in enumerate(starts)]
    assert_rows(
        validity_periods(table(spark, EVENT_SCHEMA, events), ["k"], "t", ["v"]),
        expected,
    )


def test_window_scans_spread_hot_key_across_partitions(spark):
    timestamp = expr("TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * id").alias("t")
    df = spark.range(40_000).select("id", lit(1).alias("k"), timestamp)
    with configured(spark, SKEW_JOIN_CONF):
        numbered_df = apply_window_scans(
            df, ["k"], "t", {"n": position()}, detect_hot_keys(df, ["k"])
        )
        correct_df = numbered_df.filter(col("n") == col("id") + 1)
        assert correct_df.count() == 40_000
        assert get_max_partition_fraction(correct_df) < 0.25
