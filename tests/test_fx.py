"""Tests for exchange rate jobs. All rate API responses, including the malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

from tests.samples import make_order, make_payment, make_rate, make_response
from tests.support import collect_by_key, stopped_before_publishing, values
from tillroll.fx import jobs, store


def march_date(day):
    return date(2018, 3, day)


def test_ingest_forward_fills_then_backfills_latest_fetched_quotes(
    spark, make_input, warehouse
):
    responses = [
        make_response(
            1,
            {"2018-02-28": 0.9, "2018-03-02": 0.1, "2018-03-04": 0.1},
            fetched="2019-01-02",
        ),
        make_response(2, {"2018-03-02": 0.312345}, fetched="2019-01-02"),
        make_response(3, {"2018-03-04": 0.7, "2018-03-06": 0.9}, fetched="2019-01-01"),
        make_response(
            4, {"2018-03-03": None, "2018-03-05": "0.8"}, fetched="2019-01-03"
        ),
        make_response(5, {"2018-03-03": 0.8}, base="brl"),
    ]
    rates_df = jobs.fx_rate_ingest(
        spark,
        make_input(fx_rate_responses=responses),
        warehouse.folder,
        march_date(1),
        march_date(5),
    )

    mar2_quote = (Decimal("0.31235"), march_date(2))
    mar4_quote = (Decimal("0.1"), march_date(4))
    expected = {
        march_date(1): mar2_quote,
        march_date(2): mar2_quote,
        march_date(3): mar2_quote,
        march_date(4): mar4_quote,
        march_date(5): mar4_quote,
    }
    assert (
        collect_by_key(rates_df, "rate_date", "exchange_rate_to_usd", "quote_date")
        == expected
    )
    seed_df = store.rate_seed(warehouse).read()
    assert seed_df.columns == ["rate_date", "currency_code", "exchange_rate_to_usd"]
    assert values(seed_df, *seed_df.columns) == [
        (day, "BRL", rate) for day, (rate, _) in expected.items()
    ]


def test_invalid_responses_are_reported_and_leave_seed_unchanged(
    spark, make_input, warehouse
):
    valid_response = make_response(0, {"2018-03-02": 0.3})
    jobs.fx_rate_ingest(
        spark, make_input(fx_rate_responses=[valid_response]), warehouse.folder
    )
    original_seed_files = store.rate_seed(warehouse).read().inputFiles()

    body = valid_response["body"]
    responses = [
        make_response(1, status=None),
        make_response(2, body=body, status=503),
        make_response(3, body=body.replace('"BRL"', "7")),
        make_response(4, body=body[:-1]),
        make_response(5, body=body + body),
        make_response(6, body=body + ',"more":1'),
        make_response(7, body=f"[{body}]"),
        make_response(8, body=body.replace('"', "'")),
        make_response(9, body=None),
        make_response(10, body='{"base": "BRL"}'),
        make_response(11, body='{"base": "BRL", "rates": "none"}'),
        make_response(12, {}),
        make_response(13, {"2018-03-02": None, "2018-03-05": "0.3", "2018-02-30": 0.3}),
    ]
    assert jobs.fx_rate_ingest(
        spark, make_input(fx_rate_responses=responses), warehouse.folder
    ).isEmpty()
    assert store.rate_seed(warehouse).read().inputFiles() == original_seed_files
    expected = {1: "no_answer", 2: "http_error", 3: "no_base_currency"} | dict.fromkeys(
        range(4, 10), "unreadable_body"
    )
    expected |= dict.fromkeys(range(10, 14), "no_quotes")
    assert (
        collect_by_key(
            warehouse.read(store.UNUSABLE_RESPONSES_TABLE), "response_id", "problem"
        )
        == expected
    )


def test_rate_upsert_is_atomic_and_idempotent(spark, make_input, warehouse):
    input_dir = make_input(
        raw_brl_usd_exchange_rate=[
            make_rate(march_date(1), "0.1"),
            make_rate(march_date(2), "0.2"),
            make_rate(march_date(3), None),
        ],
        fx_rate_responses=[
            make_response(
                1,
                {"2018-03-02": 0.2, "2018-03-03": 0.3, "2018-03-04": 0.4},
                base=" brl",
            )
        ],
    )
    with stopped_before_publishing("core/exchange_rates", after=1):
        jobs.fx_rate_upsert(spark, input_dir, warehouse.folder)
    assert values(store.rate_table(warehouse).read(), "rate_date") == [
        march_date(1),
        march_date(2),
        march_date(3),
    ]

    changes = collect_by_key(
        jobs.fx_rate_upsert(spark, input_dir, warehouse.folder), "rate_date", "change"
    )
    assert changes == {
        march_date(1): "unchanged",
        march_date(2): "unchanged",
        march_date(3): "updated",
        march_date(4): "inserted",
    }
    rerun_df = jobs.fx_rate_upsert(spark, input_dir, warehouse.folder)
    assert values(rerun_df, "exchange_rate_to_usd", "change") == [
        (Decimal(n) / 10, "unchanged") for n in range(1, 5)
    ]


def test_missing_days_do_not_end_a_validity_range(spark, make_input):
    rates = [
        make_rate(march_date(day), value)
        for day, value in {1: "0.3", 2: None, 4: "0.3", 7: "0.4", 8: "0.3"}.items()
    ]
    ranges_df = jobs.fx_rate_validity_ranges(
        spark, make_input(raw_brl_usd_exchange_rate=rates)
    )
    assert collect_by_key(ranges_df, "valid_from", "valid_to", "quoted_days") == {
        march_date(1): (march_date(6), 2),
        march_date(7): (march_date(7), 1),
        march_date(8): (None, 1),
    }


def test_orders_use_last_known_rate_with_fallback_to_earliest(spark, make_input):
    purchase_dates = {
        "before": "2017-01-01",
        "on": "2018-03-05",
        "gap": "2018-03-08",
        "after": "2020-01-01",
    }
    purchase_dates["undated"] = None
    input_dir = make_input(
        raw_orders=[
            make_order(order_id, day) for order_id, day in purchase_dates.items()
        ],
        raw_payments=[make_payment(order_id, "10") for order_id in purchase_dates],
        raw_brl_usd_exchange_rate=[
            make_rate(march_date(5), "0.2"),
            make_rate(march_date(9), "0.4"),
            make_rate(march_date(8), "9", "EUR"),
        ],
    )
    assert collect_by_key(
        jobs.orders_usd_last_known_rate(spark, input_dir),
        "order_id",
        "total_paid_usd",
        "recovered_usd",
    ) == {
        "before": (2, 2),
        "on": (2, 0),
        "gap": (2, 2),
        "after": (4, 4),
        "undated": (None, 0),
    }
