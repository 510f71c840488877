"""Test record deduplication, journeys, sessions and identity clusters against brute-force implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from funnelwright import jobs
from funnelwright.operators.components import find_linked_groups
from funnelwright.operators.journeys import count_journey_transitions
from funnelwright.operators.markov import compute_removal_effects
from funnelwright.operators.records import get_latest_rows
from funnelwright.operators.salting import with_group_aggregates
from funnelwright.operators.sessions import sessionize_enquiries
from tests.support.results import assert_same_rows, rows
from tests.support.tables import make_df, lead, make_table_df, write_tables

TRANSITIONS_SCHEMA = (
    "previous string, channel string, steps long, successes long, journeys long"
)

START, WON, LOST = "start", "won", "lost"


def generate_random_records(seed, channels):
    """Generate (person, day, lead_id, channel, converted) tuples, skewed towards two shared addresses."""
    rng = random.Random(seed)
    records = []
    for lead_id in rng.sample(range(10_000), 600):
        person = rng.choice(["desk", "never", f"p{rng.randrange(60)}"])
        day = date(2025, 1, 1) + timedelta(rng.randrange(12))
        conversion_prob = {"desk": 0.1 * (day.day > 8), "never": 0}.get(person, 0.3)
        records.append(
            (
                person,
                day,
                lead_id,
                rng.choice(channels),
                rng.random() < conversion_prob or rng.choice([False, None]),
            )
        )
    return records


def journeys(records):
    """Return each person's channel path, up to and including their first conversion, and whether they converted."""
    paths, converted_people = defaultdict(list), set()
    for person, _, _, channel, converted in sorted(
        records, key=lambda record: record[:3]
    ):
        if person not in converted_people:
            paths[person].append(channel)
        if converted:
            converted_people.add(person)
    return {
        person: (path, person in converted_people) for person, path in paths.items()
    }


def test_get_latest_rows_deduplicates_before_filtering(spark):
    reloaded_at = datetime(2026, 9, 1)
    leads = [lead(lead_id=1), lead(lead_id=1, junk="true", loaded_at=reloaded_at)]
    leads += [lead(lead_id=2), *[lead(None, lead_id=2, loaded_at=reloaded_at)] * 2]
    latest_df = get_latest_rows(
        make_table_df(spark, "leads", leads), ["email"], where=F.col("junk") == "false"
    )
    assert rows(latest_df) == [(2, None)]


@pytest.mark.parametrize("stretches", [1, 23])
def test_journey_transitions_are_independent_of_partitioning(
    spark, configure, stretches
):
    configure(
        {
            "spark.sql.shuffle.partitions": stretches,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    records = generate_random_records(1, ["a", "b", "", None])
    schema = "person string, created_date date, lead_id long, channel string, converted boolean"
    actual = rows(count_journey_transitions(make_df(spark, schema, records)))

    transition_counts = Counter()
    for person, previous, channel, count, is_start, _, converted in actual:
        transition_counts[
            person, START if is_start else previous, channel, converted
        ] += count
    expected = journeys(records)
    assert transition_counts == Counter(
        (person, *transition, converted)
        for person, (path, converted) in expected.items()
        for transition in zip([START, *path], path)
    )
    assert [(row[0], row[2]) for row in actual if row[5]] == [
        (person, path[-1]) for person, (path, _) in expected.items()
    ]


def test_markov_removal_effects_match_iterative_solution(spark, tmp_path):
    records = generate_random_records(2, ["Direct", "Email", "Paid", ""])
    leads = [
        lead(
            person,
            day,
            1 if converted else None,
            lead_id=lead_id,
            traffic_group=channel,
        )
        for person, day, lead_id, channel, converted in records
    ]
    excluded_leads = [
        lead(None, lag=1),
        lead("", lag=1),
        lead("x", lag=1, traffic_group=None),
        lead("x", lag=1, junk="true"),
    ]
    paths = [
        [START, *path, WON if converted else LOST]
        for path, converted in journeys(records).values()
    ]
    transition_counts = defaultdict(Counter)
    for path in paths:
        for state, next_state in zip(path, path[1:]):
            transition_counts[state][next_state] += 1

    def compute_conversion_prob(removed_channel=None):
        probs = defaultdict(float, {WON: 1.0})
        for _ in range(2000):
            for state, counts in transition_counts.items():
                if state != removed_channel:
                    probs[state] = (
                        sum(
                            probs[next_state] * count
                            for next_state, count in counts.items()
                        )
                        / counts.total()
                    )
        return probs[START]

    expected = [
        (
            channel,
            sum(channel in path for path in paths),
            compute_conversion_prob(),
            compute_conversion_prob(channel),
        )
        for channel in sorted(set(transition_counts) - {START})
    ]
    data_dir = write_tables(tmp_path, leads=leads + leads[:50] + excluded_leads)
    assert_same_rows(rows(jobs.markov_channel_attribution(spark, data_dir)), expected)


def test_markov_attribution_handles_high_cardinality_channels(spark, tmp_path):
    num_channels = 2001
    leads = [
        lead(
            f"p{i}",
            f"2026-07-0{step + 1}",
            lag,
            traffic_group=f"g{(i + step) % num_channels}",
        )
        for i in range(num_channels)
        for step, lag in enumerate([None, 1])
    ]
    effects_df = jobs.markov_channel_attribution(
        spark, write_tables(tmp_path, leads=leads)
    )
    # A random walk converts unless it visits the removed channel, and it visits two channels on average.
    actual = rows(effects_df, "journeys", "base_probability", "probability_without")
    assert_same_rows(actual, [(2, 1.0, 1 - 2 / num_channels)] * num_channels)


def test_removing_any_channel_from_single_long_journey_prevents_conversion(spark):
    transitions = [
        (f"g{step - 1}" if step else None, f"g{step}", 1, int(step == 1999), 1)
        for step in range(2000)
    ]
    effects_df = compute_removal_effects(
        make_df(spark, TRANSITIONS_SCHEMA, transitions)
    )
    assert_same_rows(
        rows(effects_df, "base_probability", "probability_without"), [(1.0, 0.0)] * 2000
    )


def test_removal_effects_handle_cycle_with_low_exit_probability(spark):
    transitions = [
        (None, "a", 1, 0, 1),
        ("a", "b", 10**6, 1, 1),
        ("b", "a", 10**6 - 1, 0, 0),
        (None, "c", 3, 1, 3),
    ]
    effects = rows(
        compute_removal_effects(make_df(spark, TRANSITIONS_SCHEMA, transitions))
    )
    assert_same_rows(
        effects, [("a", 1, 0.5, 0.25), ("b", 1, 0.5, 0.25), ("c", 3, 0.5, 0.25)]
    )


def test_sessions_split_after_inactivity_gap_and_count_distinct_leads(spark):
    def make_date(offset):
        return date(2025, 1, 1) + timedelta(offset)

    enquiries = [
        (1, 0, None),
        (1, 0, False),
        (1, 30, False),
        (2, 30, False),
        (1, 61, False),
        (3, 61, True),
        (3, 61, False),
    ]
    schema = "clean_email string, lead_id long, created_date date, converted boolean"
    sessions_df = sessionize_enquiries(
        make_df(
            spark,
            schema,
            [
                ("a", lead_id, make_date(offset), converted)
                for lead_id, offset, converted in enquiries
            ],
        ),
        30,
    )
    assert rows(sessions_df) == [
        ("a", make_date(0), make_date(30), 2, False),
        ("a", make_date(61), make_date(61), 2, True),
    ]


def test_group_aggregates_match_window_semantics(spark):
    input_df = spark.range(3000).withColumn("key", F.least(F.col("id") % 7, F.lit(2)))
    result_df = with_group_aggregates(
        input_df,
        ["key"],
        "id",
        low=("min", "id"),
        size=("count", "id"),
        total=("sum", "id"),
    )
    groups = [
        [row_id for row_id in range(3000) if min(row_id % 7, 2) == key]
        for key in range(3)
    ]
    assert rows(result_df) == sorted(
        (row_id, key, *aggregates)
        for key, group in enumerate(groups)
        for aggregates in [(min(group), len(group), sum(group))]
        for row_id in group
    )


def test_linked_groups_match_brute_force_connected_components(spark):
    rng = random.Random(3)
    chain_edges = [
        (member + offset, f"chain {member}")
        for member in range(100, 200)
        for offset in (0, 1)
    ]
    star_edges = [(member, "shared name") for member in range(300, 400)]
    random_edges = [
        (rng.randrange(80), rng.choice([None, f"name {rng.randrange(70)}"]))
        for _ in range(160)
    ]
    edges = chain_edges + star_edges + random_edges * 2

    components = []
    for member, link in edges:
        overlapping = [
            component
            for component in components
            if member in component or link in component
        ]
        components = [
            component for component in components if component not in overlapping
        ] + [{member, link}.union(*overlapping) - {None}]
    expected = []
    for component in components:
        members = [node for node in component if isinstance(node, int)]
        cost = sum(member for member in members if member % 2)
        expected += [
            (member, min(members), len(members), len(component) - len(members), cost)
            for member in members
        ]

    costs_df = make_df(
        spark,
        "member long, cost long",
        [(member, member) for member in range(1, 500, 2)],
    )
    result_df = find_linked_groups(
        make_df(spark, "member long, link string", edges), "member", "link", costs_df
    )
    assert rows(result_df) == sorted(expected)
