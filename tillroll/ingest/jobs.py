"""Jobs that load CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.ingest.delivery import read_delivery
from tillroll.ingest.raw_tables import profile_columns, load_delivery, load_seeds
from tillroll.sources.folder import InputFolder
from tillroll.storage.warehouse import Warehouse


def seed_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a CSV delivery into five typed raw tables, quarantine invalid lines, and profile every column."""
    source = InputFolder(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_delivery(read_delivery(source), warehouse)
    load_seeds(source, warehouse)
    return profile_columns(warehouse)
