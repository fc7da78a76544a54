"""Sketch estimates must be within their stated error bounds of exact, brute-force results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.samples import make_item
from tests.support import collect_records, run_sql, values
from tillroll import plain_sql
from tillroll.functions import rules
from tillroll.sketches import jobs, quantiles


@pytest.fixture(scope="module", params=["messy", "sample"])
def folder(request, messy_input, data_dir):
    return messy_input if request.param == "messy" else str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def orders(folder):
    return run_sql(plain_sql.load_query("fct_orders"), folder)


@pytest.fixture(scope="module")
def visits(orders):
    """Return (state, date, customer) for each non-failed order with a known customer and date."""
    complete_orders = (
        row for row in orders if row["customer_unique_id"] and row["order_date"]
    )
    valid_orders = (row for row in complete_orders if not row["is_failed_transaction"])
    return [
        (row["customer_state"], row["order_date"], row["customer_unique_id"])
        for row in valid_orders
    ]


def approx_count(distinct_count):
    return pytest.approx(distinct_count, rel=0.05, abs=2 if distinct_count else 0)


def assert_near_quantile(estimate, sorted_values, probability, error):
    count = len(sorted_values)
    min_rank = max(math.floor((probability - error) * count), 1)
    max_rank = min(math.ceil((probability + error) * count) + 1, count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_unique_customers_are_estimated_from_stored_sketches_only(
    spark, folder, visits, warehouse
):
    first_day = min(day for _, day, _ in visits)
    customers_by_period = defaultdict(list)
    for _, day, customer in visits:
        periods = {
            "day": day,
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
            "all": first_day,
        }
        for period in periods.items():
            customers_by_period[period].append(customer)

    estimates = jobs.unique_customers_approx(spark, folder, warehouse.folder)
    rows = values(
        estimates, "grain", "period_start", "total_orders", "unique_customers"
    )
    actual = {row[:2]: row[2:] for row in rows}
    assert actual == {
        period: (len(ids), approx_count(len(set(ids))))
        for period, ids in customers_by_period.items()
    }
    assert all("daily_customer_sketches" in path for path in estimates.inputFiles())


def test_rolling_active_payers(spark, folder, visits):
    customers_by_state = defaultdict(lambda: defaultdict(set))
    for state, day, customer in visits:
        customers_by_state[state][day.toordinal()].add(customer)
    days = [day.toordinal() for _, day, _ in visits]

    rows = collect_records(jobs.rolling_active_payers_approx(spark, folder))
    row_counts = Counter(
        (row["customer_state"], row["activity_date"].toordinal()) for row in rows
    )
    assert row_counts == {
        (state, day): 1
        for state in customers_by_state
        for day in range(min(days), max(days) + 1)
    }
    for row in rows:
        customers_by_day, activity_day = (
            customers_by_state[row["customer_state"]],
            row["activity_date"].toordinal(),
        )
        for window_days in (7, 30, 90):
            active_payers = set().union(
                *(
                    customers_by_day.get(activity_day - lag, ())
                    for lag in range(window_days)
                )
            )
            assert row[f"active_{window_days}d"] == approx_count(len(active_payers))


def test_approximate_value_tiers(spark, folder):
    history = run_sql(plain_sql.load_query("customer_payment_history"), folder)
    clv_by_customer = {
        row["customer_unique_id"]: row["total_payment_volume_usd"] for row in history
    }
    rows = collect_records(jobs.clv_tiers_approx(spark, folder))
    assert len(rows) == len(clv_by_customer)
    for name, probability in rules.CLV_PERCENTILES.items():
        (cut_point,) = {row[name] for row in rows}
        assert_near_quantile(
            cut_point,
            sorted(map(float, clv_by_customer.values())),
            float(probability),
            error=0.001,
        )
    for row in rows:
        assert row["clv_usd"] == clv_by_customer[row["customer_unique_id"]]
        cut_points_above = sum(
            float(row["clv_usd"]) < row[name] for name in rules.CLV_PERCENTILES
        )
        assert row["clv_percentile_tier"] == list(rules.CLV_TIERS)[cut_points_above]


def test_lead_time_quantiles(spark, folder, orders):
    lead_hours = defaultdict(list)
    for row in orders:
        for stage, column in quantiles.LEAD_TIME_STAGES.items():
            purchased_at = row["order_purchased_at"]
            reached_at = row[column]
            if purchased_at and reached_at and reached_at >= purchased_at:
                lead_hours[row["customer_state"], stage].append(
                    (reached_at - purchased_at) / timedelta(hours=1)
                )

    estimates = jobs.lead_time_quantiles_approx(spark, folder)
    rows = {
        (row["customer_state"], row["stage"]): row for row in collect_records(estimates)
    }
    assert {key: row["measured"] for key, row in rows.items()} == {
        key: len(hours) for key, hours in lead_hours.items()
    }
    for key, row in rows.items():
        for name, probability in quantiles.LEAD_TIME_QUANTILES.items():
            assert_near_quantile(
                row[name], sorted(lead_hours[key]), probability, error=0.002
            )


def assert_best_sellers_found(spark, folder):
    items = run_sql(
        "SELECT product_id AS product, seller_id AS seller FROM raw_order_items", folder
    )
    rows = collect_records(jobs.best_sellers_approx(spark, folder))
    for kind in ("product", "seller"):
        exact_units = Counter(item[kind] for item in items if item[kind] is not None)
        total, reported = exact_units.total(), {
            row["entity_id"]: row for row in rows if row["kind"] == kind
        }
        assert {
            entity_id
            for entity_id, count in exact_units.items()
            if count >= 0.002 * total
        } <= reported.keys()
        for entity_id, row in reported.items():
            assert exact_units[entity_id] >= 0.0015 * total
            assert row["estimated_units"] == pytest.approx(
                exact_units[entity_id], abs=0.0005 * total
            )
            assert row["total_units"] == total


def test_best_sellers(spark, folder):
    assert_best_sellers_found(spark, folder)


def test_best_sellers_when_product_cardinality_exceeds_sketch_capacity(
    spark, make_input
):
    frequent_items = [
        make_item("o1", f"popular{units}")
        for units in range(100, 300, 5)
        for _ in range(units)
    ]
    rare_items = [
        make_item("o1", f"rare{index}", seller=None) for index in range(100_000)
    ]
    assert_best_sellers_found(
        spark, make_input(raw_order_items=frequent_items + rare_items)
    )
