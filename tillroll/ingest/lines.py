"""Parse and validate CSV lines, classifying each as loaded, skipped or rejected.

Spark's CSV reader is permissive: it accepts stray quotes, parses the amount 12,50 as 1250 and rounds off a
third decimal place. Malformed payment data must be rejected with a reason instead, so fields are validated
against strict patterns before being cast to their schema types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    count,
    element_at,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StructField,
    TimestampNTZType,
)

from tillroll.functions.columns import first_match
from tillroll.sources.schemas import INGESTED_TABLES, SCHEMAS

LINEAGE_COLUMNS = ("file_name", "line_no", "line_id")

# Extract each field into a column before validation. Validating the array would exceed the JVM's code size limit.
_VALUE_COLUMNS = [
    f"value_{position}"
    for position in range(max(len(SCHEMAS[table]) for table in INGESTED_TABLES))
]

# Matches one field and its trailing comma. Possessive quantifiers prevent backtracking on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Required text format for each data type.
_TYPE_PATTERNS = {
    IntegerType: r"-?\d+",
    DoubleType: r"-?\d+(\.\d+)?",
    DecimalType: r"-?\d+(\.\d\d?)?",
    TimestampNTZType: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_fields(text: Column) -> Column:
    """Split a line into fields, or return null if its quoting is malformed."""
    terminated = concat(text, lit(","))
    unquoted_fields = transform(
        regexp_extract_all(terminated, lit(_FIELD_PATTERN)), _unquote
    )
    return when(~text.contains('"'), split(text, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"), unquoted_fields
    )


def parse_header_layout(header: Column, table: Column) -> Column:
    """Return the header's field count (``width``) and the schema columns' ``positions``, or null if any is missing."""
    header_names = _parse_fields(btrim(header, lit("\N{BYTE ORDER MARK}\r")))
    expected_names = coalesce(
        *(when(table == name, lit(SCHEMAS[name].names)) for name in INGESTED_TABLES)
    )
    positions = transform(
        expected_names, lambda name: array_position(header_names, name).cast("int")
    )
    return when(
        array_min(positions) > 0,
        struct(size(header_names).alias("width"), positions.alias("positions")),
    )


def _reorder_fields(fields: Column, layout: Column) -> Column:
    """Select fields in schema order. A width mismatch yields an empty array, which fails the field count check."""
    selected = transform(
        layout["positions"], lambda position: element_at(fields, position)
    )
    reordered = when(size(fields) == layout["width"], selected).otherwise(array())
    return when(layout.isNull() | fields.isNull(), fields).otherwise(reordered)


def _has_type_mismatch(position: int, column: StructField) -> Column:
    """Check whether a value has an invalid format or cannot be cast. Empty fields are valid for every type."""
    value = col(_VALUE_COLUMNS[position])
    matches_pattern = value.rlike(rf"\A{_TYPE_PATTERNS[type(column.dataType)]}\z")
    return when(
        matches_pattern, value.try_cast(column.dataType.simpleString()).isNull()
    ).otherwise(value.isNotNull())


def _rejection_reason(table: str) -> Column:
    """Return the first validation error for a line of ``table``, or null if the line is valid."""
    schema = SCHEMAS[table]
    return first_match(
        [
            ("broken quoting", isnull("fields")),
            ("wrong field count", size("fields") != len(schema)),
            *(
                (f"unfit value in {column.name}", _has_type_mismatch(position, column))
                for position, column in enumerate(schema)
                if type(column.dataType) in _TYPE_PATTERNS
            ),
        ]
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate each line and set its ``outcome``: loaded, skipped, or rejected with its text and a ``reason``.

    Headers and empty lines are skipped. Lines that do not target one of the five ingested tables are dropped.
    Fields are read in schema order, unless the line has a ``layout`` from its file's header.
    """
    raw_line = col("line_text")
    text = col("text")
    outcome = col("outcome")
    reason = coalesce(
        *(
            when(col("target_table") == table, _rejection_reason(table))
            for table in INGESTED_TABLES
        )
    )
    outcome_rules = [
        ("skipped", (col("line_no") == 1) | (text == "")),
        ("rejected", isnotnull("reason")),
    ]
    parsed_lines = (
        lines.where(col("target_table").isin(*INGESTED_TABLES))
        .withColumn(
            "text",
            when(
                raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
            ).otherwise(raw_line),
        )
        .withColumn("fields", _parse_fields(text))
    )
    if "layout" in lines.columns:
        parsed_lines = parsed_lines.withColumn(
            "fields", _reorder_fields(col("fields"), col("layout"))
        )
    values = {
        name: nullif(get("fields", position), lit(""))
        for position, name in enumerate(_VALUE_COLUMNS)
    }
    return (
        parsed_lines.withColumns(values)
        .withColumn("reason", reason)
        .withColumn("outcome", first_match(outcome_rules, otherwise="loaded"))
        .select(
            "target_table",
            *LINEAGE_COLUMNS,
            "outcome",
            *_VALUE_COLUMNS,
            *(
                when(outcome == "rejected", col(name)).alias(name)
                for name in ("line_text", "reason")
            ),
        )
    )


def loaded_rows(checked_lines: DataFrame, table: str) -> DataFrame:
    """Return the valid rows of ``table``, cast to its schema, with file and line lineage columns."""
    valid_lines = checked_lines.where(
        (col("target_table") == table) & (col("outcome") == "loaded")
    )
    typed_columns = (
        col(_VALUE_COLUMNS[position])
        .try_cast(column.dataType.simpleString())
        .alias(column.name)
        for position, column in enumerate(SCHEMAS[table])
    )
    return valid_lines.select(*typed_columns, *LINEAGE_COLUMNS)


def filter_rejected_lines(checked_lines: DataFrame) -> DataFrame:
    return checked_lines.where(col("outcome") == "rejected").select(
        "target_table", *LINEAGE_COLUMNS, "line_text", "reason"
    )


def count_skipped_lines(checked_lines: DataFrame) -> DataFrame:
    skipped_lines = checked_lines.where(col("outcome") == "skipped")
    return skipped_lines.groupBy("target_table", "file_name").agg(
        count("*").alias("skipped_lines")
    )
