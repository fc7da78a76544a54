"""Data quality checks must fail on invalid rows and pass on valid ones."""

from datetime import date, datetime, timedelta

import pytest

from tests.samples import (
    make_account,
    make_item,
    make_order,
    make_payment,
    make_valid_marketplace,
)
from tests.support import collect_by_key, make_dataframe, values
from tillroll.models.marts import MARTS
from tillroll.quality import (
    anomalies,
    column_tests,
    freshness,
    gate,
    jobs,
    quarantine,
    suites,
)

FIRST_DAY = date(2018, 1, 1)


def date_at_offset(offset):
    return FIRST_DAY + timedelta(days=offset)


def make_daily_revenue(spark, revenues):
    rows = [
        (None, date_at_offset(offset), revenue)
        for offset, revenue in enumerate(revenues)
        if revenue is not None
    ]
    return make_dataframe(
        spark,
        "customer_state string, order_date date, gross_revenue_usd decimal(18,2)",
        rows,
    )


def test_column_tests_count_failures_by_test_type(spark):
    tables = {
        "bad": make_dataframe(
            spark, "id string", [("a",)] * 3 + [("x",)] * 2 + [("",)] + [(None,)] * 4
        ),
        "good": make_dataframe(spark, "id string", [("a",), ("b",)]),
    }
    tests = [
        test
        for table in tables
        for test in (
            *column_tests.primary_key(table, "id"),
            column_tests.accepted_values(table, "id", ["a", "b", ""]),
            column_tests.relationship(table, "id", "good", "id"),
        )
    ]
    results = column_tests.run_suite(tests, tables.get)
    failure_counts = {
        "unique": 2,
        "not_null": 4,
        "accepted_values": 1,
        "relationships": 3,
    }
    expected = {test: (count, "fail") for test, count in failure_counts.items()}
    assert (
        collect_by_key(
            results.where("table_name = 'bad'"), "test", "failures", "status"
        )
        == expected
    )
    assert (
        values(results.where("table_name = 'good'"), "failures", "status")
        == [(0, "pass")] * 4
    )


def test_suite_stores_one_result_per_test(spark, make_input, warehouse):
    jobs.dq_staging_tests(
        spark,
        make_input(raw_orders=[make_order("o1", status="lost")] * 2),
        warehouse.folder,
    )
    results = warehouse.read(suites.STAGING_RESULTS)
    assert results.count() == len(suites.STAGING_TESTS)
    assert values(results.where("status = 'fail'"), "column_name", "test") == [
        ("order_id", "unique"),
        ("order_status", "accepted_values"),
    ]


def test_business_rules_return_exactly_the_violating_rows(spark, make_input):
    folder = make_input(
        raw_orders=[
            make_order("full"),
            make_order("empty", status=" Delivered "),
            make_order("waiting", status="created"),
        ],
        raw_order_items=[make_item("full", None, None), make_item(None)],
        raw_payments=[
            make_payment("full", "0", "voucher"),
            make_payment("full", "0", "Not_Defined"),
            make_payment("full", "0", None),
            make_payment("full", "0", "boleto"),
            make_payment("FULL", "0.01"),
            make_payment(None, "-1", ""),
            make_payment(None, None),
        ],
    )
    orphans = jobs.dq_orphan_payments(spark, folder)
    assert collect_by_key(orphans, "order_id", "orphaned_payment_records") == {
        "FULL": 1,
        None: 2,
    }
    assert values(jobs.dq_delivered_without_items(spark, folder), "order_id") == [
        "empty"
    ]
    assert values(jobs.dq_nonpositive_payments(spark, folder), "payment_type") == [
        "",
        "BOLETO",
    ]


def test_reconciliation_reports_first_matching_finding(spark, make_input):
    payment_amounts = {
        "balanced": "10",
        "overpaid": "10.01",
        "underpaid": "9.99",
        "no_order": "1",
        "no_items": "1",
    }
    folder = make_input(
        raw_orders=[
            make_order(order_id)
            for order_id in (
                "balanced",
                "overpaid",
                "underpaid",
                "no_items",
                "no_payment",
            )
        ]
        * 2,
        raw_order_items=[
            make_item(order_id)
            for order_id in ("balanced", "overpaid", "underpaid", "no_payment")
        ],
        raw_payments=[
            make_payment(order_id, amount)
            for order_id, amount in payment_amounts.items()
        ],
    )
    findings = collect_by_key(
        jobs.payment_reconciliation(spark, folder), "order_id", "finding"
    )
    assert findings == {
        finding: finding
        for finding in ("overpaid", "underpaid", "no_order", "no_items", "no_payment")
    }


def test_quarantine_splits_orders_into_accepted_and_quarantined(
    spark, make_input, warehouse
):
    folder = make_input(
        raw_orders=[
            make_order("good"),
            make_order("odd", status="lost"),
            *[make_order("bad", None, "anonymous")] * 2,
        ],
        raw_customers=[make_account("a1", "u1"), make_account("anonymous", None)],
        raw_order_items=[make_item("good")],
        raw_payments=[make_payment("bad", "0")] * 2,
    )
    non_status_reasons = "delivered_without_items,missing_purchase_time,nonpositive_payment,repeated_order,unknown_customer"
    results = jobs.dq_order_quarantine(spark, folder, warehouse.folder)
    expected = {"odd": ("bad_status", 1), "bad": (non_status_reasons, 2)}
    assert collect_by_key(results, "order_id", "reasons", "source_rows") == expected
    assert values(warehouse.read(quarantine.ACCEPTED_ORDERS), "order_id") == ["good"]
    assert values(warehouse.read(quarantine.QUARANTINED_ORDERS), "order_id") == [
        "bad",
        "bad",
        "odd",
    ]


def test_freshness_thresholds_are_exclusive_and_alerts_are_idempotent(
    spark, make_input, warehouse
):
    purchased_at = datetime(2018, 3, 10, 12)
    as_of_times = [
        purchased_at + timedelta(hours=hours) for hours in (-1, 24, 24.001, 48, 48.001)
    ]
    folder = make_input(
        raw_orders=[make_order("o1", purchased_at), make_order("o2", None)]
    )
    for _ in range(2):
        results = collect_by_key(
            jobs.source_freshness(spark, folder, warehouse.folder, as_of_times),
            "as_of",
            "status",
        )
    assert [results[as_of] for as_of in as_of_times] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]
    assert (
        values(warehouse.read(freshness.FRESHNESS_ALERTS), "as_of") == as_of_times[2:]
    )


def test_anomaly_detection_flags_drops_and_spikes_but_not_constant_series(spark):
    assert values(
        anomalies.detect_revenue_anomalies(
            make_daily_revenue(spark, [0, 200] + [100] * 40)
        ),
        "order_date",
    ) == [date_at_offset(0), date_at_offset(1)]
    assert anomalies.detect_revenue_anomalies(
        make_daily_revenue(spark, ["0.10"] * 40)
    ).isEmpty()
    assert anomalies.detect_revenue_anomalies(
        make_daily_revenue(spark, [100])
    ).isEmpty()


def test_rolling_anomalies_use_30_calendar_day_window_and_suppress_known_events(spark):
    revenues = [100, 110] * 5 + [900] + [None] * 30 + [100, 110] * 5 + [900]
    events = [
        (date_at_offset(49), date_at_offset(51)),
        (date_at_offset(51), date_at_offset(60)),
        (date_at_offset(5), None),
        (date_at_offset(12), date_at_offset(8)),
    ]
    calendar = make_dataframe(spark, "start_date date, end_date date", events)
    scored = anomalies.detect_rolling_anomalies(
        make_daily_revenue(spark, revenues), calendar
    )
    flags = collect_by_key(
        scored, "order_date", "baseline_days", "is_known_event", "is_alert"
    )
    assert [flags[date_at_offset(offset)] for offset in (10, 41, 51)] == [
        (10, False, True),
        (0, False, False),
        (10, True, False),
    ]


def test_iterative_detection_finds_outlier_masked_by_larger_one(spark):
    outliers = anomalies.detect_anomalies_iteratively(
        make_daily_revenue(spark, [100_000, 500] + [100, 110] * 20)
    )
    assert collect_by_key(outliers, "order_date", "found_in_round") == {
        date_at_offset(0): 1,
        date_at_offset(1): 2,
    }


def test_quality_gate_publishes_on_alert_and_preserves_marts_when_blocked(
    spark, make_input, warehouse
):
    report = jobs.quality_gate(
        spark, make_input(**make_valid_marketplace("o1")), warehouse.folder
    )
    assert collect_by_key(
        report.where("status != 'pass'"), "check_name", "status", "run_blocked"
    ) == {"orders_fresh": ("alert", False)}
    assert all(mart.table(warehouse).exists() for mart in MARTS)

    invalid_input = make_input(
        **make_valid_marketplace("o2") | {"raw_payments": [make_payment("stray")]}
    )
    jobs.quality_gate(
        spark, invalid_input, warehouse.folder, as_of=datetime(2018, 3, 11)
    )
    stored_report = warehouse.read(gate.GATE_REPORT)
    assert values(stored_report, "run_blocked") == [True] * 7
    assert collect_by_key(
        stored_report.where("status != 'pass'"), "check_name", "status"
    ) == {"payment_has_order": "block"}
    assert values(warehouse.read("quality.failed_payment_has_order"), "order_id") == [
        "stray"
    ]
    assert values(spark.table("core.fct_orders"), "order_id") == ["o1"]
