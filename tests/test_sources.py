"""Input folder reads and schema validation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import values
from tillroll.sources.folder import InputFolder, SchemaMismatchError
from tillroll.sources.schemas import SCHEMAS


def test_sample_data_matches_declared_schemas(spark, data_dir):
    InputFolder(spark, str(data_dir / "sf0.001")).check_schemas(SCHEMAS)


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    accounts = pa.table(
        {"customer_id": ["a1"], "customer_zip_code_prefix": [1000], "note": ["extra"]}
    )
    pq.write_table(accounts, tmp_path / "raw_customers.parquet")
    with pytest.raises(SchemaMismatchError) as exc_info:
        InputFolder(spark, str(tmp_path)).check_schemas(["raw_customers", "raw_orders"])
    message = str(exc_info.value)
    assert "customer_zip_code_prefix should be string but is bigint" in message
    assert "customer_city should be string but is missing" in message
    assert "raw_orders cannot be read" in message
    assert "note" not in message


def test_reads_reference_table_from_csv_with_byte_order_mark(spark, tmp_path):
    csv_content = 'product_category_name,product_category_name_english\r\nlivros,"books, used"\r\n'
    (tmp_path / "product_category_name_translation.csv").write_text(
        csv_content, encoding="utf-8-sig"
    )
    translations = InputFolder(spark, str(tmp_path)).read(
        "product_category_name_translation"
    )
    assert values(
        translations, "product_category_name", "product_category_name_english"
    ) == [("livros", "books, used")]


def test_reading_malformed_reference_table_raises(spark, tmp_path):
    (tmp_path / "promo_calendar.csv").write_text(
        "event_name,start_date,end_date\nsale,soon,2018-01-01\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        InputFolder(spark, str(tmp_path)).read("promo_calendar").collect()


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InputFolder(spark, str(tmp_path)).stream("raw_orders")
