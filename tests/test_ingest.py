"""Tests for CSV ingestion. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

from tests.samples import make_csv_lines, make_response
from tests.support import collect_by_key, settings, values
from tillroll.fx.jobs import fx_rate_ingest
from tillroll.ingest.delivery import read_delivery
from tillroll.ingest.jobs import seed_load
from tillroll.ingest.lines import check_lines, loaded_rows
from tillroll.ingest.raw_tables import REJECTED_LINES_TABLE, load_seeds
from tillroll.sources.folder import InputFolder
from tillroll.sources.schemas import SCHEMAS


def check_csv_lines(spark, make_input, table, lines):
    input_dir = make_input(
        csv_file_lines=make_csv_lines({(table, "delivery.csv"): lines})
    )
    return check_lines(read_delivery(InputFolder(spark, input_dir)))


def collect_outcomes(checked_df):
    """Return each line's rejection reason, or its outcome if it has none, in line order and excluding the header."""
    return [
        reason or outcome
        for _, outcome, reason in values(checked_df, "line_no", "outcome", "reason")[1:]
    ]


def test_each_payment_line_is_loaded_skipped_or_rejected_with_a_reason(
    spark, make_input
):
    expected = {
        "o1,1,boleto,1,-12.5\r": "loaded",
        '"o1","1","",,"12"': "loaded",
        "": "skipped",
        "\r": "skipped",
        "o1,1,boleto,1,12,50": "wrong field count",
        "o1,1,boleto,1": "wrong field count",
        'o1,1,"boleto,1,12.50': "broken quoting",
        'o1,1,bo"le"to,1,12.50': "broken quoting",
        'o1,1,"boleto" ,1,12.50': "broken quoting",
        'o1,1,boleto,1,"12,50"': "unfit value in payment_value",
        "o1,1,boleto,1,12.505": "unfit value in payment_value",
        "o1,1,boleto,1,1e3": "unfit value in payment_value",
        "o1,1,boleto,1,12.50\r\r": "unfit value in payment_value",
        "o1, 1,boleto,1,12.50": "unfit value in payment_sequential",
        "o1,1,boleto,1.0,12.50": "unfit value in payment_installments",
        "o1,1,boleto,99999999999,12.50": "unfit value in payment_installments",
    }
    assert collect_outcomes(
        check_csv_lines(spark, make_input, "raw_payments", expected)
    ) == list(expected.values())


def test_rejects_invalid_or_incomplete_timestamps(spark, make_input):
    valid = ["2016-02-29 23:59:59", "2017-10-15 00:30:00"]
    invalid = [
        "2018-02-29 10:00:00",
        "2018-03-01 24:00:00",
        "2018-03-01 10:00:60",
        "2018-03-01",
        "2018-3-1 10:00:00",
    ]
    checked_df = check_csv_lines(
        spark,
        make_input,
        "raw_orders",
        [f"o1,a1,created,{timestamp},,,," for timestamp in valid + invalid],
    )
    assert collect_outcomes(checked_df) == ["loaded"] * len(valid) + [
        "unfit value in order_purchase_timestamp"
    ] * len(invalid)


def test_strings_are_loaded_unchanged_regardless_of_length(spark, make_input):
    long_name = 'x", ' * 20_000
    lines = [
        'a1,u1," vila ""nova"", sul","",00100',
        'a2,,"' + long_name.replace('"', '""') + '",\t,',
    ]
    loaded_df = loaded_rows(
        check_csv_lines(spark, make_input, "raw_customers", lines), "raw_customers"
    )
    assert collect_by_key(
        loaded_df,
        "customer_id",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
    ) == {
        "a1": (' vila "nova", sul', None, "00100"),
        "a2": (long_name, "\t", None),
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    file_names = ["raw_orders_a+b c.csv", "raw_payments.csv"]
    for file_name in file_names:
        (tmp_path / file_name).write_text(
            "".join(f"line {line_no}\n" for line_no in range(1, 301))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = values(
            read_delivery(InputFolder(spark, str(tmp_path))),
            "line_id",
            "file_name",
            "line_no",
            "line_text",
        )
    expected = [
        (file_name, line_no, f"line {line_no}")
        for file_name in file_names
        for line_no in range(1, 301)
    ]
    assert lines == [(line_id, *line) for line_id, line in enumerate(expected)]


def test_header_allows_reordered_and_extra_columns(spark, tmp_path):
    header = '"customer_id",customer_zip_code_prefix,note,customer_unique_id,customer_state,customer_city'
    lines = [header, 'a1,00100,"x, y",u1,aa,porto', "a2,u2,porto,aa,00100", '"a3']
    (tmp_path / "raw_customers.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig"
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "50",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        checked_df = check_lines(read_delivery(InputFolder(spark, str(tmp_path))))
    assert collect_outcomes(checked_df) == [
        "loaded",
        "wrong field count",
        "broken quoting",
    ]
    loaded_df = loaded_rows(checked_df, "raw_customers")
    assert values(loaded_df, *SCHEMAS["raw_customers"].names) == [
        ("a1", "u1", "porto", "aa", "00100")
    ]


def test_rate_file_is_loaded_with_declared_types(spark, warehouse, tmp_path):
    rates_csv = "rate_date,currency_code,exchange_rate_to_usd\n2018-03-10,BRL,0.30555\n"
    (tmp_path / "raw_brl_usd_exchange_rate.csv").write_text(rates_csv)
    load_seeds(InputFolder(spark, str(tmp_path)), warehouse)
    loaded_df = warehouse.read("raw.raw_brl_usd_exchange_rate")
    assert values(loaded_df, *loaded_df.columns) == [
        (date(2018, 3, 10), "BRL", Decimal("0.30555"))
    ]


def test_new_delivery_overwrites_raw_tables_and_loads_seeds(
    spark, make_input, warehouse, tmp_path
):
    previous_input_dir = make_input(
        csv_file_lines=make_csv_lines(
            {("raw_payments", "old.csv"): ["old,1,boleto,1,1", "old"]}
        ),
        fx_rate_responses=[make_response(1, {"2018-03-02": 0.3})],
    )
    fx_rate_ingest(spark, previous_input_dir, warehouse.folder)
    seed_load(spark, previous_input_dir, warehouse.folder)

    (tmp_path / "raw_payments.csv").write_text(
        "header\r\nnew,1,boleto,1,2.50\r\nnew,1\r\n", encoding="utf-8-sig"
    )
    (tmp_path / "promo_calendar.csv").write_text(
        "event_name,start_date,end_date\nsale,2018-01-01,2018-01-02\n"
    )
    profile_df = seed_load(spark, str(tmp_path), warehouse.folder)

    warehouse_source = InputFolder(spark, warehouse.folder)
    assert values(spark.table("raw.raw_payments"), "order_id", "payment_value") == [
        ("new", Decimal("2.50"))
    ]
    assert values(warehouse_source.read("promo_calendar"), "event_name") == ["sale"]
    assert set(
        values(
            warehouse_source.read("raw_brl_usd_exchange_rate"), "exchange_rate_to_usd"
        )
    ) == {Decimal("0.3")}
    quarantined = values(
        warehouse.read(REJECTED_LINES_TABLE),
        "file_name",
        "line_no",
        "line_text",
        "reason",
    )
    assert quarantined == [("raw_payments.csv", 3, "new,1\r", "wrong field count")]
    non_empty_df = profile_df.where("loaded_rows + rejected_rows > 0")
    counts = set(values(non_empty_df, "target_table", "loaded_rows", "rejected_rows"))
    assert counts == {("raw_payments", 1, 1)}


def test_empty_input_directory_loads_no_rows(spark, tmp_path, warehouse):
    assert set(
        values(seed_load(spark, str(tmp_path), warehouse.folder), "loaded_rows")
    ) == {0}
