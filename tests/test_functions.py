"""Tests for column expressions, covering boundary values, ties and nulls."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit, struct

from tests.support import make_dataframe, collect_records
from tillroll.functions import dates, money, ratios, rules, text
from tillroll.functions.columns import all_matches, first_by, first_match


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression evaluates to the expected value for each input."""

    def assert_expression(expression, schema, expected):
        inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
        results = collect_records(
            make_dataframe(spark, schema, inputs).select(expression.alias("result"))
        )
        assert (
            dict(zip(expected, (row["result"] for row in results), strict=True))
            == expected
        )

    return assert_expression


def test_standard_code_uppercases_and_trims_only_spaces(check):
    cases = {
        " são  joão ": "SÃO  JOÃO",
        "delivered\t": "DELIVERED\t",
        "   ": "",
        None: None,
    }
    check(text.standard_code("code"), "code string", cases)


def test_surrogate_key_is_md5_of_concatenated_columns(check):
    def md5(value):
        return hashlib.md5(value.encode()).hexdigest()

    cases = {
        ("ação", 7): md5("ação-7"),
        (None, 7): md5("_null_-7"),
        ("", None): md5("-_null_"),
    }
    check(text.surrogate_key("name", "number"), "name string, number int", cases)


def test_days_between_counts_calendar_days(check):
    cases = {
        ("2018-03-10 23:30", "2018-03-11 00:30"): 1,
        ("2018-03-10 00:00", "2018-03-10 23:59"): 0,
        ("2018-03-11 00:30", "2018-03-10 23:30"): -1,
        ("2018-03-10 12:00", None): None,
    }
    check(dates.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


def test_elapsed_time_and_period_starts_ignore_dst(check):
    # In the session time zone, daylight saving time skipped 00:00 to 01:00 on 2017-10-15.
    cases = {
        ("2017-10-14 12:00", "2017-10-15 12:00"): 24.0,
        ("2017-10-15 00:15", "2017-10-15 01:00"): 0.75,
    }
    check(dates.hours_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)
    check(
        dates.month_start("a"),
        "a timestamp_ntz",
        {"2017-10-15 00:30": date(2017, 10, 1), None: None},
    )
    check(
        dates.year_start("a"), "a timestamp_ntz", {"2017-12-31 23:59": date(2017, 1, 1)}
    )


def test_to_usd_rounds_half_away_from_zero(check):
    cases = {
        ("2.01", "0.5"): Decimal("1.01"),
        ("-2.01", "0.5"): Decimal("-1.01"),
        ("9999999999999999.99", "0.30555"): Decimal("3055500000000000.00"),
        ("2.01", None): None,
    }
    check(
        money.to_usd("amount", "rate"), "amount decimal(18,2), rate decimal(9,5)", cases
    )


def test_money_sum_is_exact_beyond_double_precision(spark):
    amounts_df = make_dataframe(
        spark,
        "amount decimal(18,2)",
        [("9000000000000000.01",), ("0.01",), ("-0.05",), (None,)],
    )
    assert amounts_df.agg(money.money_sum("amount")).first()[0] == Decimal(
        "8999999999999999.97"
    )
    null_agg_df = amounts_df.where("amount IS NULL").agg(
        money.money_sum("amount"), money.money_mean("amount")
    )
    assert tuple(null_agg_df.first()) == (0, None)


def test_rounded_ratio_distinguishes_exact_ties_from_near_ties(check):
    cases = {
        (87, 40): Decimal("2.18"),
        (-87, 40): Decimal("-2.18"),
        (2_174_999_999_999, 10**12): Decimal("2.17"),
        (1, 0): None,
    }
    check(ratios.rounded_ratio("a", "b"), "a bigint, b bigint", cases)


def test_division_by_zero_returns_null(check):
    check(ratios.percent("a", "b"), "a int, b int", {(1, 4): 25.0, (1, 0): None})
    check(ratios.integer_divide("a", "b"), "a int, b int", {(-7, 2): -3, (1, 0): None})


def test_first_match_and_all_matches_return_matching_labels(check):
    conditions = [("a", col("a")), ("b", col("b"))]
    expected_first = {(True, True): "a", (None, True): "b", (None, False): "none"}
    check(first_match(conditions, "none"), "a boolean, b boolean", expected_first)
    check(
        all_matches(conditions),
        "a boolean, b boolean",
        {(True, True): "a,b", (None, True): "b", (None, False): ""},
    )


@pytest.mark.parametrize(
    ("rows", "first"),
    [
        ([("a", None), ("b", 9)], "b"),
        ([("b", 1), (None, 1), ("a", 1)], "a"),
        ([(None, 1), ("a", 2)], None),
    ],
)
def test_first_by_sorts_nulls_last_and_breaks_ties_by_value(spark, rows, first):
    assert (
        make_dataframe(spark, "name string, place int", rows)
        .agg(first_by("name", "place"))
        .first()[0]
        == first
    )


def test_status_flags_are_never_null(check):
    flags = array(
        rules.is_delivered("status"),
        rules.is_failed("status"),
        rules.is_unknown_status("status"),
    )
    cases = {
        "DELIVERED": [True, False, False],
        "CANCELED": [False, True, False],
        "UNAVAILABLE": [False, True, False],
        "LOST": [False, False, True],
        None: [False, False, False],
    }
    check(flags, "status string", cases)


def test_is_late_compares_calendar_dates(check):
    cases = {
        ("2018-03-01", "2018-03-10 23:59", "2018-03-10"): False,
        ("2018-03-01", "2018-03-11 00:00", "2018-03-10"): True,
        (None, "2018-03-11", "2018-03-10"): False,
        ("2018-03-01", None, "2018-03-10"): False,
    }
    check(
        rules.is_late("a", "b", "c"),
        "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz",
        cases,
    )


def test_count_thresholds(check):
    check(rules.breaches_approval_sla("n"), "n int", {2: False, 3: True, None: False})
    check(rules.is_installment_plan("n"), "n int", {1: False, 2: True, None: False})
    check(rules.is_repeat_payer("n"), "n int", {1: False, 2: True})


def test_tier_lower_bounds_are_inclusive(check):
    segments = {
        "500": "High Value",
        "499.99": "Mid Value",
        "100": "Mid Value",
        "99.99": "Low Value",
        "-5": "Low Value",
    }
    check(rules.value_segment("value"), "value decimal(18,2)", segments)
    tiers = {
        "75": "High Risk",
        "74.99": "Medium Risk",
        "40": "Medium Risk",
        "39.99": "Low Risk",
    }
    check(rules.risk_tier("value"), "value decimal(18,2)", tiers)
    thresholds = struct(
        *(
            lit(fraction * 100).alias(name)
            for name, fraction in rules.CLV_PERCENTILES.items()
        )
    )
    tiers = {
        90: "Top 10%",
        89: "Top 25%",
        50: "Above Median",
        25: "Below Median",
        24: "Bottom 25%",
    }
    check(rules.clv_tier("value", thresholds), "value int", tiers)


def test_loyalty_segment_requires_both_order_count_and_value_thresholds(check):
    cases = {
        (10, "1000"): "VIP",
        (10, "999.99"): "LOYAL",
        (9, "5000"): "LOYAL",
        (5, "499.99"): "ACTIVE",
        (1, "-3"): "ACTIVE",
        (0, "0"): "PROSPECT",
        (None, None): "PROSPECT",
    }
    check(
        rules.loyalty_segment("orders", "value"),
        "orders int, value decimal(18,2)",
        cases,
    )
