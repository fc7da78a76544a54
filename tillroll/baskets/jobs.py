"""Basket analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.baskets import analysis
from tillroll.models.marketplace import Marketplace


def product_pair_affinity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs bought together at least twice."""
    return analysis.compute_pair_affinity(
        Marketplace.from_folder(spark, input_dir).items
    )


def copurchase_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find product families as connected components of the repeated co-purchase graph."""
    return analysis.find_product_families(
        Marketplace.from_folder(spark, input_dir).items
    )


def copurchase_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return analysis.compute_product_centrality(
        Marketplace.from_folder(spark, input_dir).items
    )
