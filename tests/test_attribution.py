"""Test rule-based attribution against hand-computed rows and Markov attribution against NumPy."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from footfall.analytics import attribution, queries
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.samples import (
    CLUSTER_LIKE_SETTINGS,
    MILLION,
    flat,
    session,
    make_spark_session,
    values,
    write_input,
)


def test_attribution_rules_allocate_same_total_revenue(spark):
    purchase_totals = {"transactions": 1, "revenue_micros": 90 * MILLION}
    rows = [
        session("1", 1, "2025-01-01", second=9, source="too early"),
        session("1", 2, "2025-01-01", second=10, source="first"),
        session("1", 3, "2025-01-20", source="ad"),
        session("1", 3, "2025-01-20", source="ad"),
        session("1", 4, "2025-01-31", second=10, source="(direct)", **purchase_totals),
        session("1", 5, "2025-01-31", second=10, source="too late"),
        session("2", 1, "2024-01-01", source="expired"),
        session(
            "2",
            2,
            "2025-01-01",
            source="(direct)",
            transactions=1,
            revenue_micros=MILLION,
        ),
    ]
    assert_same_rows(
        attribution.channel_attribution(flat(spark, rows)).drop("medium").collect(),
        [
            ("first", 90.0, 0.0, 30.0, 1 / 3),
            ("ad", 0.0, 90.0, 30.0, 1 / 3),
            ("(direct)", 1.0, 1.0, 31.0, 4 / 3),
        ],
    )


def conversion_probability(transition_counts, media, removed_media=()):
    state_index = {state: i for i, state in enumerate(["start", *media])}
    outgoing_counts = Counter()
    for (state, _), count in transition_counts.items():
        outgoing_counts[state] += count
    coefficients = np.eye(len(state_index))
    conversion_probs = np.zeros(len(state_index))
    for (state, next_state), count in transition_counts.items():
        if next_state == "converted":
            conversion_probs[state_index[state]] = count / outgoing_counts[state]
        elif next_state != "lost" and next_state not in removed_media:
            coefficients[state_index[state], state_index[next_state]] -= (
                count / outgoing_counts[state]
            )
    return np.linalg.solve(coefficients, conversion_probs)[0]


def expected_removal_effects(touchpoints):
    """Compute the expected rows by solving the Markov chain with each medium removed in turn.

    Touchpoints must be sorted by visitor, then by position in the journey.
    """
    transition_counts = Counter()
    for _, visits in groupby(touchpoints, key=lambda touchpoint: touchpoint[0]):
        state = "start"
        for _, medium, converted in visits:
            transition_counts[state, medium] += 1
            transition_counts[medium, "converted"] += converted
            state = "start" if converted else medium
        transition_counts[state, "lost"] += state != "start"

    media = Counter(medium for _, medium, _ in touchpoints)
    baseline = conversion_probability(transition_counts, media)
    effects = {
        medium: 1
        - conversion_probability(transition_counts, media, [medium]) / baseline
        for medium in media
    }
    scale = sum(converted for *_, converted in touchpoints) / sum(effects.values())
    return [
        (medium, media[medium], effect, effect * scale)
        for medium, effect in effects.items()
    ]


@pytest.fixture(scope="module")
def long_tail_dir(spark, tmp_path_factory):
    """Write sessions with three common media and about 250 rare ones, a few of them consecutive."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("long_tail")

    def make_touchpoint(user_id, visit_id):
        medium = (
            f"rare{rng.randrange(900)}"
            if rng.random() < 0.1
            else rng.choice(["a", "b", None])
        )
        transactions = int(rng.random() < 0.1)
        return session(
            str(user_id),
            visit_id,
            "2025-01-01",
            medium=medium,
            transactions=transactions,
        )

    rows = [
        make_touchpoint(user_id, visit_id)
        for user_id in range(1000)
        for visit_id in range(1 + user_id % 5)
    ]
    write_input(data_dir, "web_sessions", rows)
    return str(data_dir)


@pytest.mark.parametrize("data", ["small", "odd", "long_tail"])
def test_removal_effects_match_reference_implementation(
    spark, side_by_side, small_dir, odd_dir, long_tail_dir, data
):
    def check_dataset(data):
        data_dir = {"small": small_dir, "odd": odd_dir, "long_tail": long_tail_dir}[
            data
        ]
        touchpoints_sql = "SELECT user_id, medium, converted FROM journey_rows ORDER BY user_id, place"
        assert_same_rows(
            queries.markov_attribution(
                make_spark_session(spark, CLUSTER_LIKE_SETTINGS), data_dir
            ).collect(),
            expected_removal_effects(
                fetch_sql_rows(data_dir, "journey_rows", touchpoints_sql)
            ),
        )

    side_by_side(check_dataset)


def test_markov_attribution_is_null_without_conversions(spark):
    sessions_df = flat(
        spark,
        [session("1", visit_id, "2025-01-01", medium="cpc") for visit_id in (1, 2)],
    )
    assert values(attribution.markov_attribution(sessions_df)) == [
        ("cpc", 2, None, None)
    ]
