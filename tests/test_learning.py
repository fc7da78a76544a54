"""Tests for ML models: independently computed holdout metrics and checks for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.samples import make_account, make_order
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_dataframe,
    collect_records,
    run_sql,
    values,
)
from tillroll import plain_sql
from tillroll.concurrency import map_concurrently
from tillroll.learning import jobs, recommendations
from tillroll.learning.model_store import ModelStore
from tillroll.learning.revenue_forecast import forecast_revenue
from tillroll.operators import skew

CUT_OFF = datetime(2018, 7, 1)


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.1")


def table(df):
    return pd.DataFrame(collect_records(df))


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def split_purchases_at_cut_off(input_dir):
    """Return the products each customer bought before the cutoff, and those bought on or after it."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    sql = f"""
        SELECT customer_unique_id AS person, product_id, order_purchased_at
        FROM ({plain_sql.load_query("attributable_orders")}) JOIN raw_order_items USING (order_id)
        WHERE product_id IS NOT NULL
    """
    for row in run_sql(sql, input_dir):
        (train if row["order_purchased_at"] < CUT_OFF else holdout)[row["person"]].add(
            row["product_id"]
        )
    return train, holdout


@pytest.mark.parametrize(
    ("name", "outcome", "probability", "least_area", "most_bias"),
    [
        ("late_delivery", "is_late", "late_probability", 0.70, 0.05),
        ("approval_breach", "is_breached", "breach_probability", 0.70, 0.03),
        ("repeat_payer", "came_back", "return_probability", 0.60, 0.06),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, sample, warehouse, name, outcome, probability, least_area, most_bias
):
    scored_pdf = table(getattr(jobs, f"{name}_model")(spark, sample, warehouse.folder))
    auc = area_under_roc(scored_pdf[outcome], scored_pdf[probability])
    assert auc >= least_area
    assert abs(scored_pdf[probability].mean() - scored_pdf[outcome].mean()) <= most_bias
    assert ModelStore(warehouse, name).latest_quality()[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_freight_model_outperforms_flat_rate_baseline(spark, sample, warehouse):
    scored_pdf = table(jobs.freight_cost_model(spark, sample, warehouse.folder))
    train_orders_sql = (
        f"SELECT order_id FROM raw_orders WHERE order_purchase_timestamp < '{CUT_OFF}'"
    )
    (baseline,) = run_sql(
        f"SELECT avg(freight_value) AS rate FROM raw_order_items WHERE order_id IN ({train_orders_sql})",
        sample,
    )
    actual = scored_pdf["freight_brl"].astype(float)
    mae = (scored_pdf["predicted_freight_brl"] - actual).abs().mean()
    assert (
        mae <= 0.7 * (scored_pdf["item_rows"] * baseline["rate"] - actual).abs().mean()
    )
    assert ModelStore(warehouse, "freight_cost").latest_quality()[
        "mean_absolute_error"
    ] == pytest.approx(mae)


def test_clv_forecast_top_decile_captures_future_spend(spark, sample):
    scored_pdf = table(jobs.clv_forecast(spark, sample))
    ranked_pdf = scored_pdf.sort_values(
        ["predicted_usd", "customer_unique_id"], ascending=[False, True]
    )
    actual = ranked_pdf["actual_usd"].astype(float)
    assert actual.head(len(actual) // 10).sum() >= 0.35 * actual.sum()
    assert 0.5 <= scored_pdf["predicted_usd"].sum() / actual.sum() <= 2


def test_revenue_forecast_outperforms_historical_mean(spark, sample):
    scored_pdf = table(jobs.daily_revenue_forecast(spark, sample)).astype(
        {"actual_usd": float}
    )
    daily_pdf = scored_pdf.groupby("order_date")[
        ["actual_usd", "baseline_usd", "forecast_usd"]
    ].sum()
    mae = daily_pdf.sub(daily_pdf["actual_usd"], axis=0).abs().mean()
    assert mae["forecast_usd"] <= 0.85 * mae["baseline_usd"]


def test_revenue_forecast_captures_weekly_seasonality_despite_outlier(spark, warehouse):
    def seasonal_revenue(day):
        return 50 if day.weekday() == 6 else 100

    forecast_start = date(2018, 10, 1)
    history = {
        day: seasonal_revenue(day)
        for day in (
            forecast_start - timedelta(days=days_ago) for days_ago in range(1, 400)
        )
    }
    history[date(2018, 9, 3)] = 1_000_000
    rows = [("AA", *observation) for observation in history.items()]
    revenue_df = make_dataframe(
        spark,
        "customer_state string, order_date date, gross_revenue_usd decimal(18,2)",
        rows,
    )
    forecast_df = forecast_revenue(
        revenue_df, forecast_start, 7, ModelStore(warehouse, "daily_revenue")
    )
    forecast_dates = [forecast_start + timedelta(days=offset) for offset in range(7)]
    assert collect_by_key(forecast_df, "order_date", "forecast_usd") == pytest.approx(
        {day: seasonal_revenue(day) for day in forecast_dates}, rel=0.1
    )


def test_revenue_forecast_uses_full_sales_history(spark, warehouse):
    forecast_start = date(2018, 10, 1)
    rows = [
        (
            "AA" if days_ago < 500 else "BB",
            forecast_start - timedelta(days=days_ago),
            100,
        )
        for days_ago in range(1, 800)
    ]
    revenue_df = make_dataframe(
        spark,
        "customer_state string, order_date date, gross_revenue_usd decimal(18,2)",
        rows,
    )
    forecast_df = forecast_revenue(
        revenue_df, forecast_start, 1, ModelStore(warehouse, "daily_revenue")
    )
    by_state = collect_by_key(forecast_df, "customer_state", "forecast_usd")
    assert 0 < by_state["BB"] < by_state["AA"] == pytest.approx(100 - by_state["BB"])


@pytest.mark.parametrize("marketplace", ["sample", "messy_input"])
def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, request, warehouse, marketplace
):
    input_dir = request.getfixturevalue(marketplace)
    clustered_df = jobs.customer_clusters(spark, input_dir, warehouse.folder)
    assert_matches_sql(
        clustered_df.drop("cluster_id"), "recency_frequency_value", input_dir
    )

    customers_pdf = table(clustered_df)
    clv = customers_pdf["clv_usd"].astype(float).clip(lower=0)
    features = np.column_stack(
        [
            customers_pdf["recency_days"],
            np.log1p(customers_pdf["total_transactions"]),
            np.log1p(clv),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers_pdf["cluster_id"].to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    unexplained_share = ((features - centroids[labels]) ** 2).sum() / (
        features**2
    ).sum()
    assert unexplained_share <= 0.42
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    metrics = ModelStore(warehouse, "customer_clusters").latest_quality()
    assert metrics["unexplained_share"] == pytest.approx(unexplained_share)


@pytest.mark.parametrize("days", [[10], [10, 10], [10, 10, 20, 30]])
def test_fewer_than_k_distinct_feature_vectors_get_one_cluster_each(
    spark, make_input, days
):
    purchase_days = {f"u{i}": day for i, day in enumerate(days)}
    input_dir = make_input(
        raw_orders=[
            make_order(customer, f"2018-03-{day}", customer)
            for customer, day in purchase_days.items()
        ],
        raw_customers=[make_account(customer, customer) for customer in purchase_days],
    )
    assignments = values(
        jobs.customer_clusters(spark, input_dir), "recency_days", "cluster_id"
    )
    assert len(assignments) == len(days)
    assert (
        len(set(assignments))
        == len({cluster for _, cluster in assignments})
        == len(set(days))
    )


def test_recommendations_outperform_best_seller_baseline(spark, sample, warehouse):
    train, holdout = split_purchases_at_cut_off(sample)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_seller_hits = sum(
        len(
            holdout[customer].intersection(
                islice(
                    (product for product in best_sellers if product not in purchased),
                    10,
                )
            )
        )
        for customer, purchased in train.items()
    )
    recommendation_rows = collect_records(
        jobs.product_recommendations(spark, sample, warehouse.folder)
    )
    hits = sum(
        row["product_id"] in holdout[row["customer_unique_id"]]
        for row in recommendation_rows
    )
    assert hits > best_seller_hits
    metrics = ModelStore(warehouse, "recommendations").latest_quality()
    assert metrics == {"hits": hits, "best_seller_hits": best_seller_hits}


def test_recommendations_are_complete_sorted_and_exclude_purchased_products(
    spark, messy_input
):
    train, _ = split_purchases_at_cut_off(messy_input)
    candidates = set().union(*train.values())
    recommendations_pdf = table(
        jobs.product_recommendations(spark, messy_input)
    ).sort_values("list_position")
    for customer, purchased in train.items():
        customer_pdf = recommendations_pdf[
            recommendations_pdf["customer_unique_id"] == customer
        ]
        assert list(customer_pdf["list_position"]) == list(
            range(1, min(10, len(candidates - purchased)) + 1)
        )
        assert (
            customer_pdf["product_id"].is_unique
            and set(customer_pdf["product_id"]) <= candidates - purchased
        )
        assert customer_pdf["score"].is_monotonic_decreasing


@pytest.mark.parametrize(
    "heavy_from", [10_000, 20], ids=["ordinary", "with a heavy buyer"]
)
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, heavy_from):
    monkeypatch.setattr(skew, "HEAVY_FROM_ROWS", heavy_from)
    monkeypatch.setattr(recommendations, "_READERS_PER_COPY", 10)
    rng = random.Random(5)
    seller_by_product = {
        f"p{i}": rng.choice(["s1", "s1", "s2", "s3", None]) for i in range(70)
    }
    purchases = {
        f"u{i}": set(rng.sample(list(seller_by_product), rng.randint(1, 6)))
        for i in range(40)
    }
    purchases["reseller"] = set(list(seller_by_product)[:66])
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    seller_purchase_counts = Counter(
        seller_by_product[product] for product in buyer_counts.elements()
    )

    def score(customer, product):
        seller_affinity = (
            sum(
                seller_by_product[item] == seller_by_product[product]
                for item in purchases[customer]
            )
            if seller_by_product[product]
            else 0
        )
        popularity_score = recommendations.CATALOGUE_WEIGHT * (
            buyer_counts[product] / buyer_counts.total()
        )
        return (
            seller_affinity
            * (
                buyer_counts[product]
                / seller_purchase_counts[seller_by_product[product]]
            )
            + popularity_score
        )

    expected = []
    for customer in sorted(purchases):
        top_products = sorted(
            (-score(customer, product), product)
            for product in buyer_counts.keys() - purchases[customer]
        )[:10]
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(top_products, start=1)
        ]

    rows = [
        (customer, product, seller_by_product[product])
        for customer, products in purchases.items()
        for product in products
    ]
    purchases_df = make_dataframe(
        spark, "customer_unique_id string, product_id string, seller_id string", rows
    )
    recommendations_df = recommendations.recommend_products(
        purchases_df, recommendations.rank_products(purchases_df), 10
    )
    assert (
        values(recommendations_df, "customer_unique_id", "list_position", "product_id")
        == expected
    )


def is_purchased_since(row, since):
    return (row["order_purchase_timestamp"] or datetime.min) >= since


def with_other_outcomes(tables, since):
    """Return the tables with orders placed on or after ``since`` canceled, delayed and charged double freight."""
    affected_order_ids = {
        row["order_id"]
        for row in tables["raw_orders"]
        if is_purchased_since(row, since)
    }

    def delay_and_cancel(row):
        milestones = (
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        )
        shifted_timestamps = {
            column: row[column] + timedelta(days=9)
            for column in milestones
            if row[column]
        }
        return row | shifted_timestamps | {"order_status": "canceled"}

    def double_freight(row):
        return row | {
            "freight_value": row["freight_value"] and 2 * row["freight_value"]
        }

    return tables | {
        name: [
            transform(row) if row["order_id"] in affected_order_ids else row
            for row in tables[name]
        ]
        for name, transform in (
            ("raw_orders", delay_and_cancel),
            ("raw_order_items", double_freight),
        )
    }


def without_later_orders(tables, since):
    earlier_orders = [
        row for row in tables["raw_orders"] if not is_purchased_since(row, since)
    ]
    return tables | {"raw_orders": earlier_orders}


# Job name -> (reference query for non-prediction columns, future-data change that must not affect predictions, cutoff).
LEAKAGE_CASES = {
    "late_delivery_model": ("late_delivery_outcomes", with_other_outcomes, CUT_OFF),
    "approval_breach_model": ("approval_outcomes", with_other_outcomes, CUT_OFF),
    "freight_cost_model": ("charged_freight", with_other_outcomes, CUT_OFF),
    "repeat_payer_model": (
        "first_order_outcomes",
        without_later_orders,
        datetime(2018, 6, 1),
    ),
    "clv_forecast": (
        "past_and_later_payments",
        without_later_orders,
        datetime(2018, 6, 1),
    ),
    "daily_revenue_forecast": (
        "actual_and_mean_state_revenue",
        without_later_orders,
        datetime(2018, 10, 1),
    ),
}


@pytest.mark.parametrize("name", LEAKAGE_CASES)
def test_models_score_all_messy_rows_without_data_leakage(
    spark, messy_tables, messy_input, make_input, name
):
    query_name, perturb, since = LEAKAGE_CASES[name]
    input_dirs = [messy_input, make_input(**perturb(messy_tables, since))]
    original_df, perturbed_df = map_concurrently(
        spark, lambda input_dir: getattr(jobs, name)(spark, input_dir), input_dirs
    )
    *reference_columns, prediction_column = original_df.columns
    assert_matches_sql(original_df.select(*reference_columns), query_name, messy_input)

    def collect_predictions(scored_df):
        key_columns = [
            column for column, dtype in scored_df.dtypes if dtype in ("string", "date")
        ]
        return {
            row[:-1]: row[-1]
            for row in values(scored_df, *key_columns, prediction_column)
        }

    expected = collect_predictions(original_df)
    assert expected and all(
        math.isfinite(value) and value >= 0 for value in expected.values()
    )
    assert collect_predictions(perturbed_df) == pytest.approx(expected, rel=1e-4)
