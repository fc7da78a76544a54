"""Explicit schemas for all input tables. Avoiding schema inference preserves leading zeros in zip prefixes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LOCAL_TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_COLUMNS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    "order_purchase_timestamp": LOCAL_TIME,
    "order_approved_at": LOCAL_TIME,
    "order_delivered_carrier_date": LOCAL_TIME,
    "order_delivered_customer_date": LOCAL_TIME,
    "order_estimated_delivery_date": LOCAL_TIME,
}

SCHEMAS = {
    "raw_orders": _build_schema(**_ORDER_COLUMNS),
    "raw_customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
        customer_zip_code_prefix=TEXT,
    ),
    "raw_products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_weight_g=DoubleType(),
        product_length_cm=DoubleType(),
        product_height_cm=DoubleType(),
        product_width_cm=DoubleType(),
    ),
    "raw_payments": _build_schema(
        order_id=TEXT,
        payment_sequential=IntegerType(),
        payment_type=TEXT,
        payment_installments=IntegerType(),
        payment_value=AMOUNT,
    ),
    "raw_order_items": _build_schema(
        order_id=TEXT,
        order_item_id=IntegerType(),
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=LOCAL_TIME,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    "raw_brl_usd_exchange_rate": _build_schema(
        rate_date=DateType(), currency_code=TEXT, exchange_rate_to_usd=DecimalType(9, 5)
    ),
    "raw_order_updates": _build_schema(
        update_id=LongType(),
        changed_at=LOCAL_TIME,
        received_at=LOCAL_TIME,
        **_ORDER_COLUMNS,
    ),
    "csv_file_lines": _build_schema(
        line_id=LongType(),
        target_table=TEXT,
        file_name=TEXT,
        line_no=IntegerType(),
        line_text=TEXT,
    ),
    "fx_rate_responses": _build_schema(
        response_id=LongType(),
        fetched_at=LOCAL_TIME,
        http_status=IntegerType(),
        body=TEXT,
    ),
    "product_category_name_translation": _build_schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
    "promo_calendar": _build_schema(
        event_name=TEXT, start_date=DateType(), end_date=DateType()
    ),
}

ORDER_COLUMNS = tuple(_ORDER_COLUMNS)
RATE_TABLE = "raw_brl_usd_exchange_rate"

# INGESTED_TABLES are loaded from CSV files. RAW_TABLES lists all source tables for the marts.
INGESTED_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_products",
    "raw_payments",
    "raw_order_items",
)
RAW_TABLES = (*INGESTED_TABLES, RATE_TABLE)
SEED_TABLES = ("product_category_name_translation", "promo_calendar")

# ID column of each entity table. Rows that share an ID are duplicates.
ENTITY_ID_COLUMNS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
}


def raw_table_name(table: str) -> str:
    """Return the schema-qualified warehouse name of an input table."""
    return f"raw.{table}"


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to their declared types, e.g. strings to timestamps. Amounts are rounded to cents."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        field
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType
    ]
    if not mismatched_fields:
        return df
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in mismatched_fields}
    )
