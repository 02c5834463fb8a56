"""Test that models beat simple baselines on held-out data, avoid leakage and handle edge cases."""

from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from footfall.models import queries
from footfall.registry import discover_queries
from footfall.sources.inputs import input_path
from tests.comparing import connect, fetch_sql_df
from tests.samples import (
    CLUSTER_LIKE_SETTINGS,
    action,
    session,
    make_spark_session,
    write_input,
)
from tests.scoring import auc, log_loss

MODEL_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def run(spark, pool, large_dir, odd_dir, empty_dir):
    """Return a function that runs a query on a data directory and caches the result.

    For the shared data directories, all models are submitted at once so they run concurrently.
    """

    @cache
    def submit_query(query, data_dir):
        spark_session = make_spark_session(
            spark, CLUSTER_LIKE_SETTINGS if data_dir == odd_dir else {}
        )
        return pool.submit(lambda: query(spark_session, data_dir).toArrow().to_pandas())

    def get_result(query, data_dir):
        if data_dir in (large_dir, odd_dir, empty_dir):
            for model_query in MODEL_QUERIES:
                submit_query(model_query, data_dir)
        return submit_query(query, data_dir).result()

    return get_result


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_distinct_sessions(data_dir):
    columns = "user_id, visitId, date, year_month, converted, totals.transactionRevenue AS micros"
    query = f"SELECT {columns} FROM session_rows WHERE copy_number = 1"
    return fetch_sql_df(data_dir, "session_rows", query)


def test_churn_is_predicted_for_every_monthly_active_visitor(run, data_dir):
    predictions = run(queries.churn_prediction, data_dir)
    sessions = read_distinct_sessions(data_dir)
    march_users, april_users = (
        set(sessions.user_id[sessions.year_month == m]) for m in ("2025-03", "2025-04")
    )
    assert sorted(predictions.user_id) == sorted(march_users)
    assert set(predictions.user_id[predictions.churned]) == march_users - april_users
    assert predictions.churn_probability.between(0, 1, inclusive="neither").all()


def test_churn_prediction_beats_visit_count_baseline(run, large_dir):
    predictions = run(queries.churn_prediction, large_dir)
    sessions = read_distinct_sessions(large_dir)
    visit_counts = (
        sessions[sessions.year_month == "2025-03"].groupby("user_id").visitId.nunique()
    )
    churned = predictions.churned
    probabilities = predictions.churn_probability
    assert auc(churned, probabilities) > auc(
        churned, -visit_counts[predictions.user_id]
    )
    assert log_loss(churned, probabilities) < log_loss(churned, churned.mean())


def test_conversion_is_predicted_for_every_session(run, data_dir):
    predictions = run(queries.session_conversion_model, data_dir)
    sessions = read_distinct_sessions(data_dir)
    holdout = sessions[sessions.date >= "20250401"]
    assert (len(predictions), predictions.converted.sum()) == (
        len(holdout),
        holdout.converted.sum(),
    )
    assert predictions.conversion_probability.between(0, 1, inclusive="neither").all()


def test_conversion_prediction_beats_base_rate(run, large_dir):
    predictions = run(queries.session_conversion_model, large_dir)
    converted = predictions.converted
    probabilities = predictions.conversion_probability
    assert auc(converted, probabilities) >= 0.65
    assert log_loss(converted, probabilities) < log_loss(converted, converted.mean())


def test_customer_value_is_predicted_for_every_recent_visitor(run, data_dir):
    predictions = run(queries.customer_value_model, data_dir)
    sessions = read_distinct_sessions(data_dir)
    recent_users = set(sessions.user_id[sessions.date.between("20241120", "20250218")])
    revenue_micros = (
        sessions[sessions.date.between("20250219", "20250520")]
        .groupby("user_id")
        .micros.sum()
    )
    assert sorted(predictions.user_id) == sorted(recent_users)
    expected_revenue = [
        revenue_micros.get(user_id, 0) / 1e6 for user_id in predictions.user_id
    ]
    assert list(predictions.actual_revenue) == expected_revenue
    assert predictions.predicted_revenue.between(0, np.inf, inclusive="left").all()


def test_customer_value_model_ranks_buyers_and_approximates_total_revenue(
    run, large_dir
):
    predictions = run(queries.customer_value_model, large_dir)
    assert auc(predictions.actual_revenue > 0, predictions.predicted_revenue) >= 0.8
    assert (
        0.5 < predictions.predicted_revenue.sum() / predictions.actual_revenue.sum() < 2
    )


def test_demand_is_forecast_for_every_recently_sold_product(run, data_dir):
    forecast = run(queries.product_demand_forecast, data_dir).sort_values("product_id")
    units_sold_sql = """
        SELECT product_id,
               coalesce(sum(entry.productQuantity) FILTER (year_month = '2025-03'), 0),
               coalesce(sum(entry.productQuantity) FILTER (year_month = '2025-04'), 0)
        FROM purchase_lines WHERE copy_number = 1
        GROUP BY ALL HAVING bool_or(date BETWEEN '20241001' AND '20250331') ORDER BY ALL
    """
    expected = (
        fetch_sql_df(data_dir, "purchase_lines", units_sold_sql).to_numpy().tolist()
    )
    assert forecast.drop(columns="forecast_units").to_numpy().tolist() == expected
    assert forecast.forecast_units.between(0, np.inf, inclusive="left").all()


def test_demand_forecast_beats_last_month_and_zero_baselines(run, large_dir):
    forecast = run(queries.product_demand_forecast, large_dir)
    error = forecast.forecast_units - forecast.actual_units
    assert (
        error.abs().sum()
        < (forecast.last_month_units - forecast.actual_units).abs().sum()
    )
    assert (error**2).sum() < (forecast.actual_units**2).sum()


def split_product_interactions(data_dir):
    """Split each visitor's products by first interaction into train (pre-March) and holdout sets."""
    query = (
        "SELECT user_id, product_id, min(date) AS date FROM product_rows GROUP BY ALL"
    )
    interactions = fetch_sql_df(data_dir, "product_rows", query)
    is_train = interactions.date < "20250301"
    return [
        interactions[mask].groupby("user_id").product_id.agg(set)
        for mask in (is_train, ~is_train)
    ]


def test_recommends_up_to_ten_unseen_products_per_visitor(run, data_dir):
    recommendations = run(queries.product_recommendations, data_dir).sort_values(
        "rec_rank"
    )
    recs_by_user = recommendations.groupby("user_id").agg(list)
    seen_skus, _ = split_product_interactions(data_dir)
    known_skus = set().union(*seen_skus)
    assert set(recs_by_user.index) == {
        user_id for user_id, skus in seen_skus.items() if skus != known_skus
    }
    for user_id, ranks, skus, scores in recs_by_user.itertuples():
        assert ranks == list(
            range(1, min(10, len(known_skus) - len(seen_skus[user_id])) + 1)
        )
        assert len(set(skus) & known_skus) == len(skus) and not seen_skus[
            user_id
        ] & set(skus)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(run, large_dir):
    recommendations = run(queries.product_recommendations, large_dir)
    recs_by_user = recommendations.groupby("user_id").product_id.agg(set)
    seen_skus, holdout_skus = split_product_interactions(large_dir)
    popular_skus = list(seen_skus.explode().value_counts().index)
    eval_users = seen_skus.index.intersection(holdout_skus.index)

    def recommend_popular(user_id):
        return set([sku for sku in popular_skus if sku not in seen_skus[user_id]][:10])

    hits = sum(
        bool(recs_by_user[user_id] & holdout_skus[user_id]) for user_id in eval_users
    )
    assert hits > sum(
        bool(recommend_popular(user_id) & holdout_skus[user_id])
        for user_id in eval_users
    )


def test_anomaly_scores_flag_bot_and_shared_terminal_but_not_frequent_buyer(
    run, tmp_path
):
    typical_totals = {"total_hits": 4, "time_on_site": 120}
    rows = [
        session(str(n), v, f"2025-05-0{v}", **typical_totals)
        for n in range(600)
        for v in (1, 2)
    ]
    rows += [
        session("keen", v, f"2025-05-0{v}", transactions=5, **typical_totals)
        for v in range(1, 8)
    ]
    rows += [
        session("terminal", v, "2025-05-01", city=str(v % 3), **typical_totals)
        for v in range(90)
    ]
    rows += [session("robot", 1, "2025-05-01", total_hits=900, time_on_site=60)]
    write_input(tmp_path, "web_sessions", rows)
    scores = run(queries.visitor_anomaly_scores, str(tmp_path))
    assert set(scores.user_id[scores.is_anomalous]) == {"robot", "terminal"}


def test_every_visitor_gets_an_anomaly_score(run, data_dir):
    scores = run(queries.visitor_anomaly_scores, data_dir)
    assert sorted(scores.user_id) == sorted(
        set(read_distinct_sessions(data_dir).user_id)
    )
    assert scores.anomaly_score.between(0, np.inf, inclusive="left").all()


def test_new_and_uncategorized_products_get_a_known_category(run, data_dir):
    predictions = run(queries.catalog_category_model, data_dir)
    query = """
        SELECT id, last(category ORDER BY snapshot_at) AS latest,
               latest IS NULL OR min(snapshot_at) >= '2024-07-01' AS is_open
        FROM listings GROUP BY id
    """
    products = fetch_sql_df(data_dir, "listings", query)
    assert sorted(predictions.id) == sorted(products.id[products.is_open])
    assert set(predictions.predicted_category) <= set(
        products.latest[~products.is_open]
    )


def test_category_model_meets_accuracy_threshold(run, large_dir):
    labeled = run(queries.catalog_category_model, large_dir).dropna(
        subset="listed_category"
    )
    assert (labeled.predicted_category == labeled.listed_category).mean() >= 0.8


@pytest.mark.parametrize(
    ("query", "last_known_day", "outcome"),
    [
        (queries.churn_prediction, "20250331", ["churned"]),
        (queries.customer_value_model, "20250218", ["actual_revenue"]),
        (queries.product_demand_forecast, "20250331", ["actual_units"]),
        (queries.product_recommendations, "20250228", []),
    ],
)
def test_predictions_do_not_depend_on_data_after_cutoff(
    run, odd_dir, tmp_path, query, last_known_day, outcome
):
    truncated_dir = rewrite_input(
        odd_dir, tmp_path, f"FROM web_sessions WHERE date <= '{last_known_day}'"
    )
    assert_same_predictions(run(query, odd_dir), run(query, truncated_dir), outcome)


def test_conversion_model_has_no_target_leakage(run, odd_dir, tmp_path):
    cutoff_date = "20250401"
    masking_sql = f"""
        SELECT * REPLACE (if(date < '{cutoff_date}', totals, NULL) AS totals,
                          if(date < '{cutoff_date}', hits, NULL) AS hits)
        FROM web_sessions WHERE date <= '{cutoff_date}'
    """
    full_preds = run(queries.session_conversion_model, odd_dir)
    masked_preds = run(
        queries.session_conversion_model, rewrite_input(odd_dir, tmp_path, masking_sql)
    )
    assert_same_predictions(
        full_preds[full_preds.date_id.isin(masked_preds.date_id)],
        masked_preds,
        ["converted"],
    )


def test_models_handle_single_visitor_input(run, tmp_path):
    write_input(
        tmp_path, "web_sessions", [session("1", 1, "2025-03-01", action("6", "A"))]
    )
    assert list(run(queries.churn_prediction, str(tmp_path)).churn_probability) == [0.5]
    assert list(run(queries.product_demand_forecast, str(tmp_path)).forecast_units) == [
        0.0
    ]


def rewrite_input(data_dir: str, output_dir: Path, query: str) -> str:
    with connect(data_dir) as connection:
        connection.sql(query).write_parquet(input_path(output_dir, "web_sessions"))
    return str(output_dir)


def assert_same_predictions(left, right, label_columns):
    def drop_labels_and_sort(predictions):
        return predictions.drop(columns=label_columns).sort_values(
            list(left.columns[:2]), ignore_index=True
        )

    assert len(left) > 0
    pd.testing.assert_frame_equal(
        drop_labels_and_sort(left), drop_labels_and_sort(right), rtol=1e-9
    )
