"""Reports with complex business rules, checked against hand-calculated results."""

from datetime import date
from decimal import Decimal

from tests.samples import (
    make_account,
    make_item,
    make_order,
    make_payment,
    make_product,
    make_rate,
)
from tests.support import collect_by_key, values
from tillroll.reports import jobs


def month(number):
    return date(2018, number, 1)


def test_allocation_assigns_leftover_cents_by_largest_remainder_then_lowest_seller_id(
    spark, make_input
):
    charges = {
        "tied": {"s2": "1", None: "1", "s1": "1"},
        "uneven": {"s1": "1", "s2": "2", "s3": "-4"},
        "free": {"s1": "0", "s2": "-1"},
        "unknown": {"s1": "1"},
    }
    payment_amounts = {
        "tied": "0.05",
        "uneven": "-1.00",
        "free": "0.03",
        "empty": "7",
        "unknown": "1",
    }
    folder = make_input(
        raw_orders=[
            make_order(order_id)
            for order_id in ("tied", "tied", "uneven", "free", "empty")
        ],
        raw_order_items=[
            make_item(order_id, price=price, seller=seller)
            for order_id in charges
            for seller, price in charges[order_id].items()
        ],
        raw_payments=[
            make_payment(order_id, amount)
            for order_id, amount in payment_amounts.items()
        ],
    )
    allocations = values(
        jobs.seller_payment_allocation(spark, folder),
        "order_id",
        "seller_id",
        "allocated_brl",
    )
    assert [
        (order_id, seller, str(amount)) for order_id, seller, amount in allocations
    ] == [
        ("empty", None, "7.00"),
        ("free", "s1", "0.02"),
        ("free", "s2", "0.01"),
        ("tied", "s1", "0.02"),
        ("tied", "s2", "0.02"),
        ("tied", None, "0.01"),
        ("uneven", "s1", "-0.33"),
        ("uneven", "s2", "-0.67"),
        ("uneven", "s3", "0.00"),
    ]


def test_first_installment_includes_rounding_remainder(spark, make_input):
    folder = make_input(
        raw_orders=[make_order("o1"), make_order("failed", status="unavailable")],
        raw_payments=[
            make_payment("o1", "100", installments=3),
            make_payment("o1", "-0.05", installments=2),
            make_payment("failed"),
        ],
    )
    assert collect_by_key(
        jobs.installment_cash_schedule(spark, folder),
        "due_month",
        "installments_due",
        "amount_due_brl",
    ) == {
        month(3): (2, Decimal("33.31")),
        month(4): (2, Decimal("33.31")),
        month(5): (1, Decimal("33.33")),
    }


def test_cohorts_and_segments_include_months_without_orders(spark, make_input):
    folder = make_input(
        raw_orders=[
            make_order("o1", "2018-01-31", "a1"),
            make_order("o2", "2018-01-31", "a2"),
            make_order("o3", "2018-03-01", "a1"),
        ],
        raw_customers=[make_account("a1", "u1"), make_account("a2", "u2")],
        raw_payments=[make_payment("o1", "500"), make_payment("o3", "-1")],
        raw_brl_usd_exchange_rate=[make_rate("2018-01-31"), make_rate("2018-03-01")],
    )
    assert collect_by_key(
        jobs.cohort_retention(spark, folder), "months_since", "retention_pct"
    ) == {0: 100, 1: 0, 2: 50}
    transitions = jobs.value_segment_migration(spark, folder)
    assert values(
        transitions,
        "snapshot_month",
        "from_segment",
        "to_segment",
        "customers",
        "month_tpv_usd",
    ) == [
        (month(1), "New", "High Value", 1, 500),
        (month(1), "New", "Low Value", 1, 0),
        (month(2), "High Value", "High Value", 1, 0),
        (month(2), "Low Value", "Low Value", 1, 0),
        (month(3), "High Value", "Mid Value", 1, -1),
        (month(3), "Low Value", "Low Value", 1, 0),
    ]


def test_prior_order_count_excludes_same_day_and_reverted_address_creates_new_version(
    spark, make_input
):
    purchases = [
        ("2018-01-01", "home"),
        ("2018-01-01", "same"),
        ("2018-04-01", "away"),
        ("2018-04-02", "home"),
    ]
    folder = make_input(
        raw_orders=[
            make_order(f"o{number}", *purchase)
            for number, purchase in enumerate(purchases, start=1)
        ],
        raw_customers=[
            make_account("home", "u1", "porto"),
            make_account("same", "u1", " Porto"),
            make_account("away", "u1", None),
        ],
    )
    sequence = jobs.customer_order_sequence(spark, folder)
    assert collect_by_key(
        sequence, "order_id", "order_number", "days_since_previous", "orders_prior_90d"
    ) == {
        "o1": (1, None, 0),
        "o2": (2, 0, 0),
        "o3": (3, 90, 2),
        "o4": (4, 1, 1),
    }
    addresses = jobs.customer_address_history(spark, folder)
    assert collect_by_key(
        addresses, "version", "customer_city", "order_count", "is_current"
    ) == {
        1: ("PORTO", 2, False),
        2: (None, 1, False),
        3: ("PORTO", 1, True),
    }


def test_backlog_includes_order_until_delivery_date(spark, make_input):
    folder = make_input(
        raw_orders=[
            make_order(
                "late",
                "2018-03-01",
                promised="2018-03-02",
                delivered="2018-03-04 23:00",
            ),
            make_order(
                "never open",
                "2018-03-05",
                promised="2018-02-01",
                delivered="2018-02-20",
            ),
            make_order("failed", "2018-03-09", status="canceled"),
        ],
        raw_payments=[make_payment("late")],
    )
    backlog = jobs.open_order_backlog(spark, folder)
    daily_rows = values(
        backlog, "backlog_date", "open_orders", "overdue_orders", "open_paid_brl"
    )
    assert [row[1:] for row in daily_rows] == [
        (1, 0, 10),
        (1, 0, 10),
        (1, 1, 10),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_growth_is_measured_against_calendar_months(spark, make_input):
    amount_by_date = {"2017-03-10": "10", "2018-01-10": "5", "2018-03-10": "30"}
    folder = make_input(
        raw_orders=[make_order(day, day) for day in amount_by_date],
        raw_payments=[
            make_payment(day, amount) for day, amount in amount_by_date.items()
        ],
        raw_brl_usd_exchange_rate=[make_rate(day) for day in amount_by_date],
    )
    trend = jobs.monthly_payment_trend(spark, folder)
    metrics_by_month = collect_by_key(
        trend, "transaction_month", "mom_growth_pct", "yoy_growth_pct", "ytd_tpv_usd"
    )
    assert len(metrics_by_month) == 13
    assert (metrics_by_month[month(2)], metrics_by_month[month(3)]) == (
        (-100, None, 5),
        (None, 200, 35),
    )


def test_duplicate_translations_and_products_do_not_fan_out_sales(spark, make_input):
    folder = make_input(
        raw_products=[make_product("p1", "livros")] * 2,
        raw_order_items=[
            make_item("o1"),
            make_item("o1", "unlisted"),
            make_item("o2", None),
        ],
        product_category_name_translation=[
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in [
                ("livros", "novels"),
                (" Livros", "books"),
                ("livros", None),
            ]
        ],
    )
    sales = jobs.category_revenue_translated(spark, folder)
    assert collect_by_key(
        sales,
        "product_category_name",
        "category_english",
        "revenue_brl",
        "products_sold",
    ) == {
        "LIVROS": ("books", 10, 1),
        "UNKNOWN": (None, 20, 1),
    }
