"""Streaming results must not depend on batch boundaries, arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.samples import (
    make_account,
    write_part_file,
    make_csv_lines,
    make_order,
    make_payment,
    update,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_dataframe,
    stopped_before_publishing,
    values,
)
from tillroll.ingest.jobs import seed_load
from tillroll.session import STREAM_DEFAULTS, default_settings
from tillroll.streaming import jobs, payment_matching, status_windows
from tillroll.streaming.sessions import find_adjacent_sessions

# Job name -> (streaming source tables, output table). The job is interrupted just before it commits to that table.
STREAMS = {
    "stream_seed_ingest": (["csv_file_lines"], "raw/raw_payments"),
    "stream_fct_orders_upsert": (["raw_order_updates"], "live/fct_orders"),
    "stream_daily_revenue": (["raw_orders"], "live/daily_revenue"),
    "stream_customer_risk": (["raw_orders"], "live/customer_risk"),
    "stream_purchase_sessions": (["raw_orders"], "live/purchase_sessions"),
    "stream_status_windows": (["raw_order_updates"], "quarantine/late_order_updates"),
    "stream_approval_sla_alerts": (["raw_order_updates"], "live/approval_alerts"),
    "stream_order_payment_match": (
        ["raw_orders", "raw_payments"],
        "quarantine/payments_without_order_id",
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_restart_match_batch_result(
    spark, messy_tables, make_input, warehouse, name
):
    source_tables, interrupted_table = STREAMS[name]
    folder = make_input(
        **messy_tables | {table: messy_tables[table][::3] for table in source_tables}
    )
    for table in source_tables:
        write_part_file(folder, table, messy_tables[table][1::3])
    job = getattr(jobs, name)
    with stopped_before_publishing(interrupted_table, after=1):
        job(spark, folder, warehouse.folder, files_per_batch=1)

    for table in source_tables:
        write_part_file(folder, table, messy_tables[table][2::3])
    assert_matches_sql(job(spark, folder, warehouse.folder), name, folder)


def test_late_order_merges_two_existing_sessions(spark, make_input, warehouse):
    purchase_times = {
        "first": "10:00:00",
        "third": "11:00:00",
        "apart": "11:30:00.000001",
    }
    folder = make_input(
        raw_orders=[
            make_order(order_id, f"2018-03-10 {time_of_day}")
            for order_id, time_of_day in purchase_times.items()
        ],
        raw_customers=[make_account("a1", "u1")],
    )
    assert jobs.stream_purchase_sessions(spark, folder, warehouse.folder).count() == 3

    write_part_file(
        folder,
        "raw_orders",
        [
            make_order("second", "2018-03-10 10:30"),
            make_order("first", "2018-03-10 10:00"),
        ],
    )
    sessions = values(
        jobs.stream_purchase_sessions(spark, folder, warehouse.folder),
        "session_end",
        "order_count",
    )
    assert sessions == [
        (datetime(2018, 3, 10, 11), 3),
        (datetime(2018, 3, 10, 11, 30, 0, 1), 1),
    ]


def test_sla_alerts_fire_as_stream_time_advances_and_resolve_on_later_updates(
    spark, make_input, warehouse
):
    pending_orders = {
        order_id: make_order(order_id, "2018-03-01", status="created")
        for order_id in ("silent", "slow", "canceled", "punctual")
    }
    initial_updates = [
        update(update_id, "2018-03-03", row)
        for update_id, row in enumerate(pending_orders.values())
    ]
    folder = make_input(raw_order_updates=initial_updates)

    def run_and_collect_alerts():
        alerts = jobs.stream_approval_sla_alerts(spark, folder, warehouse.folder)
        return collect_by_key(alerts, "order_id", "alert", "days_waited")

    assert run_and_collect_alerts() == {}
    write_part_file(
        folder,
        "raw_order_updates",
        [update(10, "2018-03-04", make_order("other", None))],
    )
    assert run_and_collect_alerts() == dict.fromkeys(
        pending_orders, ("still_waiting", 3)
    )
    resolving_updates = [
        update(
            11,
            "2018-03-06",
            pending_orders["slow"] | {"order_approved_at": "2018-03-05"},
        ),
        update(
            12, "2018-03-05", pending_orders["canceled"] | {"order_status": " Canceled"}
        ),
        update(
            13,
            "2018-03-03",
            pending_orders["punctual"] | {"order_approved_at": "2018-03-03"},
        ),
    ]
    write_part_file(folder, "raw_order_updates", resolving_updates)
    assert run_and_collect_alerts() == {
        "silent": ("still_waiting", 5),
        "slow": ("approved_late", 4),
    }


def test_orphan_payment_is_matched_when_order_arrives(spark, make_input, warehouse):
    folder = make_input(
        raw_orders=[make_order("order first")],
        raw_payments=[make_payment("payment first"), make_payment(None)],
    )

    def run_and_collect_match_states():
        return collect_by_key(
            jobs.stream_order_payment_match(spark, folder, warehouse.folder),
            "order_id",
            "match_state",
        )

    assert run_and_collect_match_states() == {
        "order first": "unpaid",
        "payment first": "orphan",
    }
    write_part_file(folder, "raw_orders", [make_order("payment first")])
    write_part_file(
        folder, "raw_payments", [make_payment("order first"), make_payment(None)]
    )
    assert run_and_collect_match_states() == {
        "order first": "matched",
        "payment first": "matched",
    }
    assert warehouse.read(payment_matching.PAYMENTS_WITHOUT_ORDER_ID_TABLE).count() == 2


def test_polling_stream_processes_new_files_until_stopped(spark, make_input, warehouse):
    folder = make_input(raw_orders=[make_order("o1")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_order_payment_match,
            spark,
            folder,
            warehouse.folder,
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_part_file(folder, "raw_payments", [make_payment("o1")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_by_key(future.result(), "order_id", "match_state") == {
        "o1": "matched"
    }


def test_update_counts_in_four_sliding_windows_unless_over_three_days_late(
    spark, make_input, warehouse
):
    updates = [
        update(
            1, "2018-03-10 06:00", make_order("o1"), received="2018-03-13 06:00:00.9"
        ),
        update(2, "2018-03-10 06:00", make_order("o1"), received="2018-03-13 06:00:01"),
    ]
    windows = jobs.stream_status_windows(
        spark, make_input(raw_order_updates=updates * 2), warehouse.folder
    )
    window_starts = [
        datetime(2018, 3, 9, 12),
        datetime(2018, 3, 9, 18),
        datetime(2018, 3, 10, 0),
        datetime(2018, 3, 10, 6),
    ]
    assert collect_by_key(
        windows, "window_start", "updates", "max_delay_seconds"
    ) == dict.fromkeys(window_starts, (1, 259_200))
    assert values(warehouse.read(status_windows.LATE_UPDATES_TABLE), "update_id") == [2]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_and_collect_counts():
        file_stats = jobs.stream_seed_ingest(spark, str(landing_dir), warehouse.folder)
        return collect_by_key(
            file_stats, "file_name", "loaded_rows", "rejected_rows", "skipped_lines"
        )

    assert run_and_collect_counts() == {}
    # The truncated line is synthetic test data.
    (landing_dir / "raw_payments_1.csv").write_text(
        "header\no1,1,boleto,1,5\no1,1,boleto,1,5\n\no2,1\n"
    )
    assert run_and_collect_counts() == {"raw_payments_1.csv": (2, 1, 2)}
    (landing_dir / "raw_payments_2.csv").write_text("header\no3,1,boleto,1,5\n")
    (landing_dir / "notes.csv").write_text("header\nnot for any table\n")
    assert (
        run_and_collect_counts()
        == run_and_collect_counts()
        == {"raw_payments_1.csv": (2, 1, 2), "raw_payments_2.csv": (1, 0, 1)}
    )
    assert values(warehouse.read("raw.raw_payments"), "order_id") == ["o1", "o1", "o3"]


@pytest.mark.parametrize("first_loader", [seed_load, jobs.stream_seed_ingest])
def test_skips_files_already_ingested_by_batch_or_streaming_loader(
    spark, make_input, warehouse, first_loader
):
    first_lines, second_lines = (
        make_csv_lines({("raw_payments", name): ["o1,1,boleto,1,5"] * 70})
        for name in ("1.csv", "2.csv")
    )
    folder = make_input(csv_file_lines=first_lines)
    first_loader(spark, folder, warehouse.folder)
    write_part_file(
        folder,
        "csv_file_lines",
        [
            line | {"line_id": n}
            for n, line in enumerate(first_lines + second_lines * 2, 1000)
        ],
    )
    file_stats = jobs.stream_seed_ingest(spark, folder, warehouse.folder)
    assert collect_by_key(file_stats, "file_name", "loaded_rows", "skipped_lines") == {
        "1.csv": (70, 1),
        "2.csv": (70, 1),
    }


def test_deduplication_state_stores_only_keys(spark, make_input, warehouse):
    jobs.stream_daily_revenue(
        spark, make_input(raw_orders=[make_order("o1")] * 50), warehouse.folder
    )
    with default_settings(spark, STREAM_DEFAULTS):
        state = spark.read.format("statestore").load(
            warehouse.path("_checkpoints", "daily_revenue")
        )
        assert values(state, "key.order_id") == ["o1"]
    assert "order_status" not in state.schema.simpleString()


def test_only_sessions_within_gap_of_new_order_are_merge_candidates(spark):
    def make_sessions(*rows):
        schema = "customer_unique_id string, session_start timestamp_ntz, session_end timestamp_ntz"
        return make_dataframe(spark, schema, rows)

    existing_sessions = make_sessions(
        ("u1", "2018-03-07 10:00", "2018-03-09 23:40"),
        ("u1", "2018-03-10 00:40:01", "2018-03-10 01:00"),
        ("u2", "2018-03-10 00:10", "2018-03-10 00:10"),
    )
    adjacent_sessions = find_adjacent_sessions(
        existing_sessions, make_sessions(("u1", "2018-03-10 00:10", "2018-03-10 00:10"))
    )
    assert values(adjacent_sessions, "session_start") == [datetime(2018, 3, 7, 10)]
