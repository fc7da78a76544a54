"""Tests for staging models, shared order and customer models, and marts against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.samples import (
    make_account,
    make_item,
    make_order,
    make_payment,
    make_product,
    make_rate,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_dataframe,
    collect_records,
    values,
)
from tillroll.models import jobs
from tillroll.models.marketplace import Marketplace
from tillroll.models.staging import STAGING_MODELS


@pytest.mark.parametrize("model", STAGING_MODELS, ids=lambda model: model.name)
def test_staging_view_contains_staged_rows_with_audit_timestamp(
    spark, messy_input, model
):
    staged_df = getattr(jobs, model.name)(spark, messy_input)
    view_rows = collect_records(spark.table(f"staging.{model.name}"))
    assert all(row.pop("transformed_at") for row in view_rows)
    assert_same_rows(view_rows, collect_records(staged_df))


def test_external_raw_tables_are_cast_to_declared_types(spark):
    schema = "order_id int, order_item_id string, product_id int, seller_id int, shipping_limit_date string"
    row = (7, "1", 8, 9, "2018-03-10", 0.29, "1.005")
    items_df = make_dataframe(
        spark, f"{schema}, price double, freight_value string", [row]
    )
    staged_df = Marketplace({"raw_order_items": items_df}.get).items
    expected = ("7", datetime(2018, 3, 10), Decimal("1.30"))
    assert values(staged_df, "order_id", "shipping_limit_at", "item_total") == [
        expected
    ]


def test_deduplicates_orders_accounts_and_rates_but_not_items_or_payments(
    spark, make_input
):
    input_dir = make_input(
        raw_orders=[make_order("o1")] * 2,
        raw_customers=[make_account("a1", "u1")] * 3,
        raw_order_items=[make_item("o1", price="10.01", freight="2.00")] * 2
        + [make_item("o1", price="5.00", freight=None)],
        raw_payments=[make_payment("o1", "12.00")] * 2,
        raw_brl_usd_exchange_rate=[
            make_rate(value="0.25"),
            make_rate(value="0.5", currency=" brl"),
            make_rate(currency="EUR"),
        ],
    )
    columns = (
        "total_items",
        "total_item_price_brl",
        "order_total_brl",
        "order_total_usd",
        "total_paid_usd",
    )
    assert collect_by_key(
        jobs.orders_enriched(spark, input_dir), "order_id", *columns
    ) == {"o1": (3, Decimal("25.02"), Decimal("24.02"), Decimal("12.01"), 12)}


def test_order_without_details_or_rate_gets_defaults(spark, make_input):
    input_dir = make_input(
        raw_orders=[make_order("bare"), make_order("paid")],
        raw_payments=[make_payment("paid", installments=None)],
    )
    columns = (
        "total_items",
        "total_paid_brl",
        "total_paid_usd",
        "has_fx_rate",
        "max_installments",
        "customer_state",
    )
    assert collect_by_key(
        jobs.orders_enriched(spark, input_dir), "order_id", *columns
    ) == {
        "bare": (0, 0, 0, False, 1, None),
        "paid": (0, 10, 0, False, 0, None),
    }


def test_primary_payment_type_uses_largest_then_earliest_payment(spark, make_input):
    payments = [
        make_payment("largest", "5", "boleto"),
        make_payment("largest", "6", "voucher", position=2),
        make_payment("earliest", "5", "boleto", position=None),
        make_payment("earliest", "5", "voucher", position=9),
        make_payment("lowest", "5", "voucher"),
        make_payment("lowest", "5", None),
        make_payment("lowest", "5", " Boleto"),
        make_payment("valued", None, "boleto"),
        make_payment("valued", "-1", "voucher", position=2),
    ]
    totals_df = jobs.order_payment_rollup(spark, make_input(raw_payments=payments))
    assert collect_by_key(
        totals_df, "order_id", "primary_payment_type", "payment_method_used"
    ) == {
        "largest": ("VOUCHER", 2),
        "earliest": ("VOUCHER", 2),
        "lowest": ("BOLETO", 2),
        "valued": ("VOUCHER", 2),
    }


def test_payment_history_spans_accounts_and_groups_unknown_customers(spark, make_input):
    input_dir = make_input(
        raw_orders=[
            make_order("o1", "2018-03-10 23:00", "a1"),
            make_order("o2", "2018-03-12 01:00", "a2", "canceled"),
            make_order("o3", None, "a2"),
            make_order("o4", account="unknown"),
            make_order("o5", account=None),
        ],
        raw_customers=[make_account("a1", "u1"), make_account("a2", "u1")],
        raw_payments=[
            make_payment("o1", "9"),
            *(make_payment(order_id, "5", "boleto") for order_id in ("o2", "o3", "o4")),
        ],
    )
    columns = (
        "total_transactions",
        "dominant_payment_type",
        "transaction_success_rate_pct",
        "customer_tenure_days",
    )
    assert collect_by_key(
        jobs.customer_payment_history(spark, input_dir), "customer_unique_id", *columns
    ) == {
        "u1": (3, "BOLETO", Decimal("66.67"), 2),
        None: (2, None, 100, 0),
    }


def test_dim_customers_uses_lowest_account_id_and_as_of_date_for_tenure(
    spark, make_input
):
    input_dir = make_input(
        raw_orders=[make_order("o1", account="a2"), make_order("o2", account="a4")],
        raw_customers=[
            make_account("a2", "u1"),
            make_account("a1", "u1", city=None),
            make_account("a3", "u2"),
            make_account("a4", None),
        ],
    )
    customers_df = jobs.dim_customers(spark, input_dir, as_of=date(2018, 3, 31))
    assert collect_by_key(
        customers_df,
        "customer_unique_id",
        "customer_city",
        "customer_tenure_days",
        "customer_segment",
    ) == {
        "u1": (None, 21, "ACTIVE"),
        "u2": ("PORTO", None, "PROSPECT"),
        None: ("PORTO", None, "PROSPECT"),
    }


def test_clv_tiers_use_interpolated_percentiles_and_ties_share_a_tier(
    spark, make_input
):
    paid_by_customer = {"u1": 10, "u2": 20, "u3": 30, "u4": 30, "u5": 50, "u6": 60}
    input_dir = make_input(
        raw_orders=[
            make_order(customer, account=customer) for customer in paid_by_customer
        ],
        raw_customers=[
            make_account(customer, customer) for customer in paid_by_customer
        ],
        raw_payments=[
            make_payment(customer, amount)
            for customer, amount in paid_by_customer.items()
        ],
        raw_brl_usd_exchange_rate=[make_rate()],
    )
    kpis = values(
        jobs.fct_customer_kpis(spark, input_dir),
        "customer_unique_id",
        "clv_percentile_tier",
        "cohort_size",
    )
    tiers = [
        "Bottom 25%",
        "Bottom 25%",
        "Above Median",
        "Above Median",
        "Top 25%",
        "Top 10%",
    ]
    assert kpis == [
        (customer, tier, 6)
        for customer, tier in zip(paid_by_customer, tiers, strict=True)
    ]


def test_failed_orders_count_in_monthly_metrics_but_not_in_daily_revenue(
    spark, make_input
):
    input_dir = make_input(
        raw_orders=[
            make_order("good"),
            make_order("failed", status="canceled"),
            make_order("undated", None),
        ],
        raw_order_items=[
            make_item("good", price="8", freight="2"),
            make_item("failed", price="20"),
        ],
        raw_payments=[make_payment("good", "10"), make_payment("failed", "20")],
        raw_brl_usd_exchange_rate=[make_rate()],
    )
    columns = ("processing_fee_pct", "pct_of_monthly_tpv", "monthly_success_rate_pct")
    assert collect_by_key(
        jobs.fct_payment_operations(spark, input_dir), "order_id", *columns
    ) == {
        "good": (20, Decimal("33.33"), 50),
        "failed": (0, Decimal("66.67"), 50),
        "undated": (None, None, None),
    }
    daily_revenue = collect_by_key(
        jobs.fct_daily_revenue(spark, input_dir),
        "order_date",
        "total_orders",
        "gross_revenue_usd",
    )
    assert daily_revenue == {date(2018, 3, 10): (1, 10), None: (1, 0)}


def test_mart_rebuild_overwrites_table_and_sets_updated_at(
    spark, make_input, warehouse
):
    jobs.dim_products(
        spark, make_input(raw_products=[make_product("withdrawn")]), warehouse.folder
    )
    input_dir = make_input(
        raw_products=[make_product("sold", size=(0.5, 0.5, 0.5))] * 2
        + [make_product("unsold", None, size=(None, 1.0, 1.0))],
        raw_order_items=[
            make_item("o1", "sold"),
            make_item("o1", "sold"),
            make_item(None, "sold"),
            make_item("o1", "unlisted"),
        ],
    )
    jobs.dim_products(spark, input_dir, warehouse.folder)
    stored_df = spark.table("core.dim_products").where("updated_at IS NOT NULL")
    columns = (
        "product_category_name",
        "product_volume_cm3",
        "times_ordered",
        "total_revenue",
    )
    assert collect_by_key(stored_df, "product_id", *columns) == {
        "sold": ("TOYS", 0.13, 1, 30),
        "unsold": ("UNKNOWN", 0.0, 0, 0),
    }
