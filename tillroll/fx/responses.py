"""Parse quotes from the rate service's stored JSON responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    map_entries,
    max_by,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from tillroll.functions.columns import first_match
from tillroll.functions.money import RATE
from tillroll.functions.text import standard_code

HTTP_OK = 200

# Variants preserve each value's JSON type, so the string "0.31" is not mistaken for a number.
BODY_SCHEMA = "struct<base: variant, rates: map<string, variant>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMERIC_TYPES = "^(BIGINT|DECIMAL|DOUBLE)"
_ISO_DATE = r"\A\d{4}-\d\d-\d\d\z"


def _parse_json_object(json_col: str) -> Column:
    """Parse the response body, returning null unless it is exactly one JSON object.

    Spark ignores trailing content after the first value. To detect it, the body is wrapped both as a single array
    element and as an object member followed by a sentinel. Only one complete value is valid in both forms.
    """
    array_json = concat(lit("["), json_col, lit("]"))
    object_json = concat(lit('{"body":'), json_col, lit(',"complete":true}'))
    parsed = from_json(
        object_json, f"body {BODY_SCHEMA}, complete boolean", _STRICT_JSON
    )
    return when(
        (json_array_length(array_json) == 1) & parsed["complete"], parsed["body"]
    )


def _extract_valid_quotes(rates: Column) -> Column:
    """Extract ``rate_date`` and ``rate`` from entries with a valid date and numeric USD rate, preserving order."""

    def parse_entry(entry: Column) -> Column:
        date_str = entry["key"]
        usd_rate = try_variant_get(entry["value"], "$.USD", "variant")
        return struct(
            when(date_str.rlike(_ISO_DATE), date_str.try_cast("date")).alias(
                "rate_date"
            ),
            when(
                schema_of_variant(usd_rate).rlike(_NUMERIC_TYPES),
                usd_rate.try_cast(RATE),
            ).alias("rate"),
        )

    quotes = transform(map_entries(rates), parse_entry)
    return F.filter(
        quotes, lambda quote: quote["rate_date"].isNotNull() & quote["rate"].isNotNull()
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``base`` and ``quotes`` from each response and record any failure reason in ``problem``."""
    content = col("content")
    base = when(
        schema_of_variant(content["base"]) == "STRING", content["base"].cast("string")
    )
    failure_reason = first_match(
        [
            ("no_answer", isnull("http_status")),
            ("http_error", col("http_status") != HTTP_OK),
            ("unreadable_body", isnull(content)),
            ("no_base_currency", isnull(base)),
            ("no_quotes", zeroifnull(array_size("quotes")) == 0),
        ]
    )
    parsed = responses.withColumn("content", _parse_json_object("body"))
    return parsed.withColumn("quotes", _extract_valid_quotes(content["rates"])).select(
        *responses.columns,
        base.alias("base"),
        "quotes",
        failure_reason.alias("problem"),
    )


def filter_unusable_responses(parsed: DataFrame) -> DataFrame:
    return parsed.where(isnotnull("problem")).drop("base", "quotes")


def get_latest_quotes(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched USD rate per currency and date, since the service revises quotes."""
    valid_quotes = when(isnull("problem"), col("quotes"))
    quotes = parsed.select(
        "response_id",
        "fetched_at",
        "base",
        posexplode(valid_quotes).alias("position", "quote"),
    )
    return quotes.groupBy(
        "quote.rate_date", standard_code("base").alias("currency_code")
    ).agg(
        max_by("quote.rate", struct("fetched_at", "response_id", "position")).alias(
            "exchange_rate_to_usd"
        )
    )
