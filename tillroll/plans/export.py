"""CSV exports of the dashboard marts. Each export is a folder of part files written in parallel."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, length, lit, zeroifnull

from tillroll.functions.money import money_sum
from tillroll.models import marts
from tillroll.operators.rows import union_all
from tillroll.storage.csv_folder import CsvFolder
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

DASHBOARD_MARTS = (
    marts.PAYMENT_OPERATIONS,
    marts.CUSTOMER_KPIS,
    marts.DAILY_REVENUE,
    marts.CUSTOMER_DIMENSION,
)


def get_export_folder(mart: marts.Mart, warehouse: Warehouse) -> CsvFolder:
    return CsvFolder(warehouse.spark, warehouse.path("exports", mart.name))


def export_mart(mart: marts.Mart, warehouse: Warehouse) -> None:
    """Export the stored mart to CSV, overwriting any previous export."""
    folder = get_export_folder(mart, warehouse)
    folder.replace(mart.read(warehouse))
    logger.info("Exported %s to %s", mart.full_name, folder.folder)


def build_export_report(warehouse: Warehouse) -> DataFrame:
    """Read each export back and report its row count and control total.

    The city name metrics show whether text with special characters survived the CSV round trip.
    """

    def summarize_export(mart: marts.Mart) -> DataFrame:
        df = get_export_folder(mart, warehouse).read()
        metrics = [
            count("*").alias("row_count"),
            money_sum(mart.control_amount).alias("control_total"),
        ]
        if "customer_city" in df.columns:
            metrics.append(count_if(isnull("customer_city")).alias("null_cities"))
            metrics.append(
                zeroifnull(F.sum(length("customer_city"))).alias("city_chars")
            )
        return df.agg(lit(mart.name).alias("mart"), *metrics)

    return union_all(map(summarize_export, DASHBOARD_MARTS))
