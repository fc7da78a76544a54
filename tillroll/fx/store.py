"""Warehouse storage for exchange rates: the daily BRL seed and the multi-currency rate table."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.concurrency import run_concurrently
from tillroll.functions.rules import HOME_CURRENCY
from tillroll.fx.responses import (
    get_latest_quotes,
    parse_responses,
    filter_unusable_responses,
)
from tillroll.fx.series import RATE_COLUMN, RATE_KEY, fill_gaps, merge_quotes
from tillroll.sources.schemas import RATE_TABLE
from tillroll.storage.csv_folder import CsvFolder
from tillroll.storage.scratch import materialize
from tillroll.storage.table import Table
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Default date range of the seed.
SEED_START = date(2016, 9, 1)
SEED_END = date(2018, 12, 31)

UNUSABLE_RESPONSES_TABLE = "quarantine.fx_rate_responses"


def rate_seed(warehouse: Warehouse) -> CsvFolder:
    return CsvFolder(warehouse.spark, warehouse.path("seeds", RATE_TABLE))


def rate_table(warehouse: Warehouse) -> Table:
    return warehouse.table("core.exchange_rates", RATE_KEY)


def write_rate_seed(
    responses: DataFrame,
    warehouse: Warehouse,
    start: date = SEED_START,
    end: date = SEED_END,
) -> DataFrame:
    """Overwrite the seed with the gap-filled BRL series. Keep the existing seed if there are no usable quotes."""
    parsed = parse_responses(responses)
    filled = fill_gaps(
        get_latest_quotes(parsed.where(col("base") == HOME_CURRENCY)), start, end
    )
    daily_rates, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(filled, "rates"),
        lambda: warehouse.table(UNUSABLE_RESPONSES_TABLE).replace(
            filter_unusable_responses(parsed)
        ),
    )
    if daily_rates.isEmpty():
        logger.warning(
            "No usable %s quote from %s to %s; the rate seed is unchanged",
            HOME_CURRENCY,
            start,
            end,
        )
    else:
        rate_seed(warehouse).replace(daily_rates.select(*RATE_KEY, RATE_COLUMN))
    return daily_rates


def upsert_quotes(responses: DataFrame, table: Table) -> DataFrame:
    """Upsert new and revised quotes into the rate table and return all rates with their change type."""
    merged = materialize(
        merge_quotes(table.read(), get_latest_quotes(parse_responses(responses))),
        "rates",
    )
    table.upsert(
        merged.where(col("change") != "unchanged").select(*RATE_KEY, RATE_COLUMN)
    )
    return merged
