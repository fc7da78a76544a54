"""Exchange rate jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.fx import responses, series, store
from tillroll.models.marketplace import Marketplace
from tillroll.sources.folder import InputFolder
from tillroll.storage.warehouse import Warehouse


def fx_rate_ingest(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    start: date = store.SEED_START,
    end: date = store.SEED_END,
) -> DataFrame:
    """Build a gap-filled daily BRL series from the rate service's responses and write it as the CSV seed."""
    raw_responses = InputFolder(spark, input_dir).read("fx_rate_responses")
    return store.write_rate_seed(
        raw_responses, Warehouse(spark, warehouse_dir), start, end
    )


def fx_rate_upsert(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert quotes for all currencies into ``core.exchange_rates``, initializing it from staged rates if missing."""
    market = Marketplace.from_folder(spark, input_dir)
    table = store.rate_table(Warehouse(spark, warehouse_dir))
    if not table.exists():
        table.replace(market.rates)
    return store.upsert_quotes(market.raw("fx_rate_responses"), table)


def fx_unusable_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """List unusable responses with their failure reasons so that the requests can be retried."""
    parsed = responses.parse_responses(
        InputFolder(spark, input_dir).read("fx_rate_responses")
    )
    return responses.filter_unusable_responses(parsed).drop("body")


def fx_gap_filled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill missing dates in each currency's stored rates."""
    return series.fill_gaps(Marketplace.from_folder(spark, input_dir).rates)


def fx_rate_validity_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collapse each currency's daily rates into date ranges with a constant rate."""
    return series.build_validity_ranges(Marketplace.from_folder(spark, input_dir).rates)


def orders_usd_last_known_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert payments at the last known rate and report the volume the marts omit on dates without a rate."""
    market = Marketplace.from_folder(spark, input_dir)
    return series.convert_at_last_known_rate(market.enriched_orders, market.home_rates)
