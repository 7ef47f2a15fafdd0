"""Test the models against holdout data and brute-force references, and on edge-case data."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.building import make_df, sales
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tillhouse.learning import queries, recommendations
from tillhouse.learning.forecast import forecast_category_sales
from tillhouse.learning.lapse import evaluate_lapse_scores, score_lapse_risk
from tillhouse.learning.queries import CUT_OFF, MODEL_QUALITY
from tillhouse.learning.value_clusters import RFM_FEATURES, cluster_customers
from tillhouse.on_demand import OnDemandTables

RFM_FEATURES_SQL = """
    SELECT cust_key, DATE '2024-10-01' - max(order_date), count(DISTINCT order_id), sum(sales)
    FROM valued_lines WHERE cust_key IS NOT NULL AND order_date IS NOT NULL GROUP BY cust_key"""
OUTCOMES_SQL = """
    SELECT cust_key, DATE '2024-01-01' - max(order_date) FILTER (order_year < 2024),
           NOT bool_or(order_date BETWEEN '2024-01-01' AND '2024-06-30')
    FROM valued_lines WHERE cust_key IS NOT NULL GROUP BY cust_key HAVING min(order_year) < 2024"""
MONTHS_SQL = """
    SELECT category, make_date(2024, ahead, 1),
           coalesce(sum(sales) FILTER (order_year = 2024 AND month_number = ahead), 0),
           coalesce(sum(sales) FILTER (order_year = 2023), 0) / 12
    FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM valued_lines WHERE category IS NOT NULL)
    GROUP BY category, ahead HAVING min(order_year) < 2024"""
PURCHASES_SQL = """
    SELECT DISTINCT cust_key, prd_key FROM valued_lines
    WHERE cust_key IS NOT NULL AND prd_key IS NOT NULL"""


def read_model_metrics(warehouse):
    return dict(
        collect_sorted(warehouse.ops.read(MODEL_QUALITY).select("metric", "value"))
    )


def area_under_roc(scores, labels):
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def eligible_products(data_dir):
    """Map each pre-cutoff customer to active products not yet purchased, most popular first."""
    purchases = run_sql(data_dir, f"{PURCHASES_SQL} AND order_year < 2024")
    buyer_counts = Counter(product for _, product in purchases)
    purchased = defaultdict(set)
    for customer, product in purchases:
        purchased[customer].add(product)
    active = run_sql(data_dir, "SELECT prd_key FROM silver_dim_product WHERE is_active")
    ranked = sorted(
        (key for (key,) in active), key=lambda key: (-buyer_counts[key], key)
    )
    return {
        customer: [key for key in ranked if key not in history]
        for customer, history in purchased.items()
    }


def test_value_clusters_are_compact(spark, medium_dir):
    result = queries.customer_value_clusters(spark, medium_dir)
    assert_same_rows(result.drop("cluster_id"), run_sql(medium_dir, RFM_FEATURES_SQL))
    customers = result.toPandas()
    log_rfm = np.log1p(customers[list(RFM_FEATURES)].to_numpy(float).clip(0))
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    labels = customers.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_clustering_assigns_one_cluster_per_distinct_feature_vector(spark, kinds):
    prices = [*range(kinds), *[0] * 30]
    order = {"order_id": 1, "order_date": "2023-01-01"}
    rows = [
        {**order, "cust_key": str(i), "unit_price": price}
        for i, price in enumerate(prices)
    ]
    result = cluster_customers(sales(spark, rows), CUT_OFF).select(
        "total_sales", "cluster_id"
    )
    pairs = set(collect_sorted(result))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == kinds


def test_lapse_model_beats_constant_baseline_and_is_comparable_to_recency(
    spark, medium_dir, warehouse
):
    result = queries.customer_lapse_model(spark, medium_dir, warehouse.path)
    assert_same_rows(
        result.drop("lapse_probability"), run_sql(medium_dir, OUTCOMES_SQL)
    )
    scores = result.toPandas()
    mse = ((scores.lapse_probability - scores.lapsed) ** 2).mean()
    baseline_mse = scores.lapsed.var(ddof=0)
    auc = area_under_roc(scores.lapse_probability, scores.lapsed)
    assert mse < baseline_mse
    assert auc >= area_under_roc(scores.recency_days, scores.lapsed) - 0.02
    assert read_model_metrics(warehouse) == {
        "mean_squared_error": pytest.approx(mse),
        "constant_mean_squared_error": pytest.approx(baseline_mse),
        "area_under_roc": pytest.approx(auc, abs=1e-3),
    }


def test_lapse_model_beats_constant_baseline_with_two_months_of_history(
    spark, medium_dir
):
    lines = (
        OnDemandTables(spark, medium_dir).sales().where("order_date >= '2023-11-01'")
    )
    mse, baseline_mse, _ = evaluate_lapse_scores(
        score_lapse_risk(lines, CUT_OFF)
    ).first()
    assert mse < baseline_mse


def test_forecast_captures_category_seasonal_peak_and_ignores_outlier(spark):
    def get_price(category, year, month):
        is_peak = (category, month) == ("Fans", 2)
        is_outlier = (category, year, month) == ("TV", 2023, 3)
        return 600 if is_peak else 1_000_000 if is_outlier else 100

    rows = [
        {
            "category": c,
            "order_date": date(year, month, 9),
            "unit_price": get_price(c, year, month),
        }
        for c in ("Fans", "TV")
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    forecast = [
        row[-1]
        for row in collect_sorted(
            forecast_category_sales(sales(spark, rows), CUT_OFF, 3)
        )
    ]
    assert forecast == pytest.approx([100, 600, 100, 100, 100, 100], rel=0.01)


def test_forecast_beats_prior_year_mean(spark, medium_dir, warehouse):
    result = queries.category_sales_forecast(spark, medium_dir, warehouse.path)
    assert_same_rows(result.drop("forecast_sales"), run_sql(medium_dir, MONTHS_SQL))
    months = result.toPandas()
    errors = {
        f"{name}_error": (months[f"{name}_sales"] - months.actual_sales.astype(float))
        .abs()
        .sum()
        for name in ("forecast", "baseline")
    }
    assert errors["forecast_error"] < errors["baseline_error"]
    assert read_model_metrics(warehouse) == pytest.approx(errors)


def test_forecast_reproduces_stable_seasonality(spark):
    rows = [
        {
            "category": "Home",
            "order_date": date(year, month, 9),
            "unit_price": 100 + 10 * month,
        }
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    forecast = forecast_category_sales(sales(spark, rows), CUT_OFF, 3).select(
        "forecast_sales"
    )
    assert_same_rows(forecast, [(110.0,), (120.0,), (130.0,)])


def test_holdout_data_does_not_leak_into_predictions(spark, small_dir):
    all_lines = OnDemandTables(spark, small_dir).sales()
    train_lines = all_lines.where(col("order_date") < CUT_OFF)
    assert_same_rows(
        *(
            score_lapse_risk(df, CUT_OFF).drop("lapsed")
            for df in (all_lines, train_lines)
        )
    )
    forecasts = (
        forecast_category_sales(lines, CUT_OFF, 7) for lines in (all_lines, train_lines)
    )
    assert_same_rows(*(forecast.drop("actual_sales") for forecast in forecasts))


def test_predictions_on_edge_case_data_are_complete_and_in_range(spark, awkward_dir):
    lines = OnDemandTables(spark, awkward_dir).sales()
    scores = score_lapse_risk(lines, CUT_OFF)
    forecast = forecast_category_sales(lines, CUT_OFF, 7)
    valid_scores = scores.where("lapse_probability BETWEEN 0 AND 1").drop(
        "lapse_probability"
    )
    assert_same_rows(valid_scores, run_sql(awkward_dir, OUTCOMES_SQL))
    valid_months = forecast.where("forecast_sales BETWEEN 0 AND 1e300").drop(
        "forecast_sales"
    )
    assert_same_rows(valid_months, run_sql(awkward_dir, MONTHS_SQL))


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(
    spark, medium_dir
):
    result = queries.product_recommendations(spark, medium_dir).select(
        "cust_key", "prd_key"
    )
    recommended = set(collect_sorted(result))
    eligible = eligible_products(medium_dir)
    assert Counter(customer for customer, _ in recommended) == dict.fromkeys(
        eligible, 5
    )
    assert all(product in eligible[customer] for customer, product in recommended)
    best_sellers = {
        (customer, key) for customer, keys in eligible.items() for key in keys[:5]
    }
    holdout_purchases = set(
        run_sql(medium_dir, f"{PURCHASES_SQL} AND order_year >= 2024")
    )
    assert len(recommended & holdout_purchases) >= 0.85 * len(
        best_sellers & holdout_purchases
    )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    prior = 3.0
    monkeypatch.setattr(recommendations, "PRIOR_WEIGHT_RANGE", (prior, prior))
    rng = Random(13)
    category = {f"P{i}": rng.choice(["Home", "Toys", None]) for i in range(30)}
    keys = list(category)
    active = keys[5:]
    purchased = {f"C{i}": rng.sample(keys, rng.randint(1, 8)) for i in range(40)}
    purchased |= {"nearly all": keys[:-2], "unknown product": ["P99"]}

    weight = {
        key: 1 + sum(key in history for history in purchased.values()) for key in keys
    }
    category_weight = {
        key: sum(weight[k] for k in keys if category[k] == category[key])
        for key in keys
    }
    expected = []
    for customer, history in purchased.items():
        purchased_categories = [category[key] for key in history if key in category]
        scores = [
            (
                purchased_categories.count(category[key]) / category_weight[key]
                + prior / sum(weight.values())
            )
            * weight[key]
            / (len(purchased_categories) + prior)
            for key in active
            if key not in history
        ]
        top_scores = sorted(scores, reverse=True)[:5]
        expected += [
            (customer, rank, score) for rank, score in enumerate(top_scores, 1)
        ]

    rows = [
        {"cust_key": customer, "prd_key": key, "order_date": "2023-12-31"}
        for customer, history in purchased.items()
        for key in history
    ]
    rows += [*rows[:9], {"cust_key": "C0", "prd_key": "P29", "order_date": CUT_OFF}]
    catalogue = [(key, category[key], key in active) for key in keys]
    products = make_df(
        spark, "prd_key string, category string, is_active boolean", catalogue
    )
    result = recommendations.recommend(sales(spark, rows), products, CUT_OFF)
    assert_same_rows(result.drop("prd_key"), expected)
