"""Test frequent navigation patterns against hand-computed results and a brute-force search."""

from collections import defaultdict
from itertools import groupby

import pytest

from footfall.analytics import queries, routes
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.samples import CLUSTER_LIKE_SETTINGS, flat, page, session, make_spark_session


def contains_subsequence(sequence, pattern):
    remaining = iter(sequence)
    return all(section in remaining for section in pattern)


def mine_frequent_routes(sessions, total_sessions, prefix=()):
    for section in {section for route, _ in sessions for section in route}:
        candidate = (*prefix, section)
        matches = [
            (route, converted)
            for route, converted in sessions
            if contains_subsequence(route, candidate)
        ]
        count = len(matches)
        conversions = sum(converted for _, converted in matches)
        if count >= 10 and 100 * count >= total_sessions:
            if prefix:
                yield "/" + ">/".join(candidate), len(
                    candidate
                ), count, count / total_sessions, conversions, conversions / count
            yield from mine_frequent_routes(matches, total_sessions, candidate)


def test_route_can_span_midnight_and_revisit_a_section(spark):
    evening = session(
        "1", 1, "2025-05-01", page("/"), page("nowhere"), page("/?q"), page("/a/1")
    )
    night = session("1", 1, "2025-05-02", page("/a/2"), page("/"), transactions=1)
    rows = [
        evening,
        evening,
        night,
        session("2", 1, "2025-05-01", page("/"), page("/a")),
    ]
    assert_same_rows(
        routes.navigation_patterns(flat(spark, rows), min_sessions=1).collect(),
        [
            ("/>/a", 2, 2, 1.0, 1, 0.5),
            ("/>/", 2, 1, 0.5, 1, 1.0),
            ("/a>/", 2, 1, 0.5, 1, 1.0),
            ("/>/a>/", 3, 1, 0.5, 1, 1.0),
        ],
    )


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
def test_routes_match_brute_force_search(spark, small_dir, odd_dir, empty_dir, data):
    data_dir = {"small": small_dir, "odd": odd_dir, "empty": empty_dir}[data]
    pageviews_sql = """
        SELECT session_id, regexp_extract(path, '^/([^/?]*)', 1) FROM hit_rows
        WHERE hit.type = 'PAGE' AND path LIKE '/%' AND copy_number = 1 ORDER BY date, hit_index
    """
    conversions_sql = (
        "SELECT session_id, bool_or(converted) FROM session_rows GROUP BY ALL"
    )
    converted = dict(fetch_sql_rows(data_dir, "session_rows", conversions_sql))
    session_routes = defaultdict(list)
    for session_id, section in fetch_sql_rows(data_dir, "hit_rows", pageviews_sql):
        session_routes[session_id].append(section)
    sessions = [
        ([x for x, _ in groupby(route)], converted[session_id])
        for session_id, route in session_routes.items()
    ]
    patterns_df = queries.navigation_patterns(
        make_spark_session(spark, CLUSTER_LIKE_SETTINGS), data_dir
    )
    assert_same_rows(
        patterns_df.collect(), mine_frequent_routes(sessions, len(sessions))
    )
