"""Tests for incremental jobs: which rows they load, and consistency across batches, reruns and interruptions."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.samples import (
    make_account,
    write_part_file,
    make_item,
    make_order,
    make_payment,
    make_rate,
    update,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    stopped_before_publishing,
    values,
)
from tillroll.incremental import jobs
from tillroll.models.jobs import fct_daily_revenue
from tillroll.models.marts import DAILY_REVENUE, ORDER_FACT, refresh_marts
from tillroll.streaming.jobs import stream_fct_orders_upsert

EXTRACT = [
    make_order("old", "2018-02-08 12:00"),
    make_order("recent", "2018-02-08 12:01"),
    make_order("newest", "2018-03-10 12:00"),
]
FEED = [
    *(
        update(update_id, "2018-04-01", order | {"order_status": "canceled"})
        for update_id, order in enumerate(EXTRACT)
    ),
    update(3, "2018-04-01", make_order("new", "2018-03-10 12:01")),
    update(4, "2018-04-01", make_order("undated", None)),
]


def test_loads_only_orders_after_watermark_and_audit_reports_drift(
    spark, make_input, warehouse
):
    input_dir = make_input(raw_orders=EXTRACT, raw_order_updates=FEED)
    with stopped_before_publishing("core/fct_orders", after=1):
        jobs.fct_orders_incremental(spark, input_dir, warehouse.folder)
    assert values(ORDER_FACT.read(warehouse), "order_id") == ["newest", "old", "recent"]

    for _ in range(2):
        fact_df = jobs.fct_orders_incremental(spark, input_dir, warehouse.folder)
        assert collect_by_key(fact_df, "order_id", "loaded_in_run") == {
            "old": 1,
            "recent": 1,
            "newest": 1,
            "new": 2,
        }

    (rewritten_partition,) = ORDER_FACT.table(warehouse).superseded_folders()
    assert rewritten_partition.endswith(
        "order_month=2018-03-01"
    ), "February should not have been written again"

    drift_df = jobs.fct_orders_drift_audit(spark, input_dir, warehouse.folder)
    expected_stale = dict.fromkeys(
        ["old", "recent", "newest"], ("stale", "order_status")
    )
    assert collect_by_key(
        drift_df, "order_id", "drift", "changed_columns"
    ) == expected_stale | {"undated": ("missing", None)}

    refreshed_df = jobs.fct_orders_incremental(
        spark, input_dir, warehouse.folder, run=3, full_refresh=True
    )
    assert values(refreshed_df, "loaded_in_run") == [3] * 5
    assert jobs.fct_orders_drift_audit(spark, input_dir, warehouse.folder).isEmpty()


def test_upsert_reloads_orders_strictly_within_lookback_window(spark, make_input):
    fact_df = jobs.fct_orders_lookback_upsert(
        spark, make_input(raw_orders=EXTRACT, raw_order_updates=FEED)
    )
    assert collect_by_key(
        fact_df, "order_id", "is_failed_transaction", "loaded_in_run"
    ) == {
        "old": (False, 1),
        "recent": (True, 2),
        "newest": (True, 2),
        "new": (False, 2),
    }


def test_totals_retract_previous_order_state_and_resume_from_interrupted_batch(
    spark, make_input, warehouse
):
    input_dir = make_input(
        raw_orders=[
            make_order("moves", "2017-01-01", "a1"),
            make_order("redated", "2017-02-01", "a2"),
        ],
        raw_customers=[make_account("a1", "u1"), make_account("a2", "u2")],
        raw_payments=[make_payment("moves", "60"), make_payment("redated", "40")],
        raw_brl_usd_exchange_rate=[make_rate("2017-05-01")],
        raw_order_updates=[
            update(1, "2017-06-01", make_order("redated", "2017-05-01", "a2")),
            update(
                2, "2018-06-01", make_order("moves", "2017-05-01", "a2", "canceled")
            ),
            update(
                3,
                "2018-05-01",
                make_order("moves", "2017-01-01", "a1"),
                received="2019-01-05",
            ),
        ],
    )
    with stopped_before_publishing("state/customer_totals_ledger", after=2):
        jobs.customer_totals_incremental(spark, input_dir, warehouse.folder)
    totals_df = jobs.customer_totals_incremental(spark, input_dir, warehouse.folder)

    columns = (
        "total_transactions",
        "failed_transactions",
        "clv_usd",
        "first_transaction_date",
        "customer_segment",
    )
    assert collect_by_key(totals_df, "customer_unique_id", *columns) == {
        "u2": (2, 1, 100, datetime(2017, 5, 1), "Mid Value")
    }
    ledger = warehouse.table("state.customer_totals_ledger")
    assert (ledger.current.number, ledger.notes["applied_until"]) == (
        4,
        "2019-01-05T00:00:00",
    )


def test_restatement_corrects_mart_overwritten_by_another_job(
    spark, make_input, warehouse
):
    input_dir = make_input(
        raw_orders=[make_order("kept"), make_order("canceled")],
        raw_order_updates=[
            update(1, "2018-04-01", make_order("canceled", status="canceled"))
        ],
        raw_order_items=[
            make_item(order_id) for order_id in ("kept", "canceled", "added")
        ],
        raw_brl_usd_exchange_rate=[make_rate()],
    )

    def run_restatement():
        changes_df = jobs.daily_revenue_restatement(spark, input_dir, warehouse.folder)
        return values(changes_df, "revenue_change_usd"), values(
            DAILY_REVENUE.read(warehouse), "gross_revenue_usd"
        )

    assert run_restatement() == ([-10], [10])
    fct_daily_revenue(spark, input_dir, warehouse.folder)
    assert run_restatement() == ([-10], [10])
    write_part_file(input_dir, "raw_orders", [make_order("added")])
    assert run_restatement() == ([10], [20])


@pytest.mark.parametrize(
    "job",
    [
        jobs.order_updates_merge,
        jobs.customer_totals_incremental,
        stream_fct_orders_upsert,
    ],
)
def test_rerun_loads_rows_appended_to_extract(spark, make_input, warehouse, job):
    input_dir = make_input(
        raw_orders=EXTRACT,
        raw_order_updates=FEED[2:],
        raw_customers=[make_account("a1", "u1")],
    )
    job(spark, input_dir, warehouse.folder)
    write_part_file(
        input_dir,
        "raw_orders",
        [make_order("added", "2017-01-01"), make_order("new", status="created")],
    )
    assert_matches_sql(job(spark, input_dir, warehouse.folder), job.__name__, input_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.order_updates_merge,
        jobs.customer_totals_incremental,
        stream_fct_orders_upsert,
    ],
)
def test_extract_corrections_apply_to_orders_without_updates(
    spark, make_input, warehouse, job
):
    accounts = [
        make_account("a1", "u1"),
        make_account("a2", "u2"),
        make_account("a3", "u3"),
    ]
    original_orders = [*EXTRACT, make_order("moved", "2017-01-01", "a2")]
    input_dir = make_input(
        raw_orders=original_orders, raw_order_updates=FEED[2:], raw_customers=accounts
    )
    job(spark, input_dir, warehouse.folder)

    corrected_orders = [
        EXTRACT[0],
        make_order("recent", None),
        make_order("newest", "2016-12-01"),
        make_order("moved", "2017-06-01", "a3"),
    ]
    (part_file,) = Path(input_dir, "raw_orders.parquet").glob("*.parquet")
    (corrected_part_file,) = Path(
        make_input(raw_orders=corrected_orders), "raw_orders.parquet"
    ).glob("*.parquet")
    part_file.write_bytes(corrected_part_file.read_bytes())
    assert_matches_sql(job(spark, input_dir, warehouse.folder), job.__name__, input_dir)
