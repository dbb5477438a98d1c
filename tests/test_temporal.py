"""Compare temporal joins with brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.temporal import asof_balance, asof_join, time_range_join
from shelfwatch.sources.scratch import stored
from tests.support import assert_same_rows, collect_rows

PROBE_SCHEMA = "key string, probe int, asked int"
EVENT_SCHEMA = "key string, event int, time int, value int, entity int"


@pytest.fixture(scope="module")
def rows():
    """Generate probe and event rows with a hot key, many ties, and null keys, times and values."""
    choice = random.Random(3).choice
    keys = ["hot"] * 12 + ["a", "b", "c", None]
    times = [*range(25), None]
    probes = [
        (choice([*keys, "no events"]), probe_id, choice(times))
        for probe_id in range(120)
    ]
    events = [
        (
            choice(keys),
            event_id,
            choice(times),
            choice([None, -2, 0, 7]),
            choice(range(5)),
        )
        for event_id in range(90)
    ]
    return probes + probes[:5], events


@pytest.fixture(scope="module")
def frames(spark, rows):
    return [
        stored(spark.createDataFrame(data, schema))
        for data, schema in zip(rows, (PROBE_SCHEMA, EVENT_SCHEMA))
    ]


def find_matching_events(probe, events, predicate):
    key, _, probe_time = probe
    return [
        e
        for e in events
        if None not in (key, probe_time, e[2])
        and e[0] == key
        and predicate(e[2], probe_time)
    ]


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(rows, frames, either_size, forward, strict):
    sign, expected = -1 if forward else 1, []
    for probe in rows[0]:
        candidates = find_matching_events(
            probe,
            rows[1],
            lambda event_time, probe_time: sign * (probe_time - event_time) >= strict,
        )
        ranked = sorted(
            candidates, key=lambda event: (sign * event[2], event[1]), reverse=True
        )
        non_null_values = [event[3] for event in ranked if event[3] is not None]
        expected.append(
            (
                *probe,
                ranked[0][1] if ranked else None,
                non_null_values[0] if non_null_values else None,
            )
        )
    values = {"match": "event", "known": "value"}
    joined_df = asof_join(
        *frames,
        ["key"],
        at="asked",
        event_time="time",
        values=values,
        ties=["event"],
        forward=forward,
        strict=strict,
    )
    assert_same_rows(collect_rows(joined_df), expected)


def test_asof_join_at_multiple_times_matches_separate_joins(frames, either_size):
    probes_df, events_df = frames
    earlier_time = F.col("asked") - 3
    join_kwargs = {"event_time": "time", "ties": ["event"]}
    combined_df = asof_join(
        probes_df,
        events_df,
        ["key"],
        at={"a_": "asked", "b_": earlier_time},
        values={"match": "event"},
        **join_kwargs,
    )
    first_join_df = asof_join(
        probes_df,
        events_df,
        ["key"],
        at="asked",
        values={"a_match": "event"},
        **join_kwargs,
    )
    second_join_df = asof_join(
        first_join_df,
        events_df,
        ["key"],
        at=earlier_time,
        values={"b_match": "event"},
        **join_kwargs,
    )
    assert combined_df.columns == second_join_df.columns
    assert_same_rows(collect_rows(combined_df), collect_rows(second_join_df))


def test_asof_balance(rows, frames, either_size):
    expected = []
    for probe in rows[0]:
        history = sorted(
            find_matching_events(
                probe, rows[1], lambda event_time, probe_time: event_time <= probe_time
            ),
            key=lambda e: (e[2], e[1]),
        )
        latest_by_entity = {entity: value for *_, value, entity in history}
        non_null_values = [
            value for value in latest_by_entity.values() if value is not None
        ]
        expected.append(
            (*probe, sum(non_null_values), len(latest_by_entity), len(non_null_values))
        )
    balances_df = asof_balance(
        *frames,
        ["key"],
        at="asked",
        entity="entity",
        event_time="time",
        value="value",
        ties=["event"],
    )
    assert_same_rows(collect_rows(balances_df), expected)


def test_time_range_join_excludes_both_bounds_in_every_time_bucket(spark):
    times = [
        datetime(2025, 3, 9, 1, 59, 55) + timedelta(milliseconds=250 * step + step % 2)
        for step in range(40)
    ]
    left_df = spark.createDataFrame(
        [(1, time) for time in times], "key int, a timestamp_ntz"
    )
    pairs_df = time_range_join(
        left_df,
        left_df.toDF("key", "b"),
        ["key"],
        left_time="a",
        right_time="b",
        within_seconds=2,
    )
    assert_same_rows(
        collect_rows(pairs_df),
        [(1, a, b) for a in times for b in times if abs(a - b) < timedelta(seconds=2)],
    )
