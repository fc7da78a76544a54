"""Product affinity, family and centrality metrics derived from co-purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tillroll.baskets.baskets import (
    Baskets,
    build_basket_contents,
    count_baskets_per_product,
    drop_single_basket_products,
)
from tillroll.functions.ratios import ratio
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.pagerank import pagerank
from tillroll.storage.scratch import materialize


def compute_pair_affinity(items: DataFrame) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs that co-occur in at least two baskets."""
    basket_contents = build_basket_contents(items)
    basket_counts = count_baskets_per_product(basket_contents)
    pairs = (
        Baskets(drop_single_basket_products(basket_contents))
        .repeated_pairs()
        .toDF("product_a", "product_b", "orders_together")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            basket_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    total_baskets = basket_contents.agg(count_distinct("group")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        ratio("orders_together", "orders_a").alias("confidence_a_to_b"),
        ratio("orders_together", "orders_b").alias("confidence_b_to_a"),
        (ratio("orders_together", "orders_a") * ratio(total_baskets, "orders_b")).alias(
            "lift"
        ),
    )


def find_product_families(items: DataFrame) -> DataFrame:
    """Group products into families: connected components over pairs that co-occur in at least two baskets.

    The family ID is its lowest product ID. A product with no such pairs forms a singleton family.
    """
    basket_contents = build_basket_contents(items)
    components = connected_components(
        Baskets(drop_single_basket_products(basket_contents)).spanning_links()
    )
    families = components.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    family_members = lookup_join(components, families, ["component"]).withColumnRenamed(
        "node", "product_id"
    )
    return (
        count_baskets_per_product(basket_contents)
        .join(family_members, "product_id", "left")
        .select(
            "product_id",
            coalesce("family_id", "product_id").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )


def compute_product_centrality(items: DataFrame) -> DataFrame:
    """Compute each product's PageRank, normalized to a mean of 1, using shared basket counts as edge weights."""
    order_lines = items.select("order_id", "product_id").dropna()
    # PageRank sorts and shuffles its nodes on every iteration, so use compact numeric surrogate keys for products.
    products = (
        order_lines.select("product_id")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    products = materialize(products, "product-numbers")
    encoded_lines = lookup_join(order_lines, products, ["product_id"]).select(
        "order_id", col("node").alias("product_id")
    )
    basket_contents = build_basket_contents(encoded_lines)

    ranks = pagerank(basket_contents)
    neighbour_counts = (
        Baskets(basket_contents)
        .neighbour_counts()
        .withColumnRenamed("product_id", "node")
    )
    # Products without neighbours are absent from the PageRank output and default to 1 before normalization.
    total_excess_score = ranks.agg(zeroifnull(F.sum(col("score") - 1))).scalar()
    mean_score = 1 + ratio(total_excess_score, products.agg(count("*")).scalar())
    scored_products = products.join(ranks, "node", "left").join(
        neighbour_counts, "node", "left"
    )
    return scored_products.select(
        "product_id",
        zeroifnull("neighbours").alias("neighbours"),
        (coalesce("score", lit(1.0)) / mean_score).alias("rank_score"),
    )
