"""Per-customer product recommendations.

Customers tend to buy from the same sellers again, so the next purchase is modelled as a mixture over ranking
scopes (the ``shelf`` column): each of the customer's sellers, weighted by their purchases from that seller, and
the full catalogue. Within a scope, a product's probability is proportional to its buyer count.

Within a scope, products rank by popularity for every customer. The exact top N can therefore be found among the
top products of a customer's few scopes, without scoring every product or generating product pairs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    negative,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.columns import first_by
from tillroll.learning.model_store import ModelStore
from tillroll.models.orders import PERSON_KEY, filter_attributable_orders
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered_scan import block_scan, group_sum, row_number
from tillroll.operators.rows import union_all
from tillroll.operators.skew import route_by_skew, shuffle_partitions
from tillroll.storage.scratch import materialize, temporary_copies

NUM_RECOMMENDATIONS = 10

# Mixture weight of the full catalogue, equivalent to this many products purchased by the customer.
CATALOGUE_WEIGHT = 20

_CATALOGUE = "catalogue"
_RANKS_PER_PAGE = 16
_READERS_PER_COPY = 10_000


def _explode_ranking_scopes() -> Column:
    """Explode each product into a row for the catalogue scope and a row for its seller, if it has one."""
    return explode(
        array_compact(array(lit(_CATALOGUE), concat(lit("seller "), "seller_id")))
    )


def rank_products(purchases: DataFrame) -> DataFrame:
    """Compute each product's ``rank`` and buyer share within the catalogue and within its main seller."""
    buyer_counts = purchases.groupBy("product_id", "seller_id").agg(
        count("*").alias("buyers")
    )
    products = buyer_counts.groupBy("product_id").agg(
        F.sum("buyers").alias("buyers"),
        first_by("seller_id", negative("buyers")).alias("seller_id"),
    )
    scoped_products = products.withColumn("shelf", _explode_ranking_scopes())
    ranked = block_scan(
        scoped_products,
        [negative("buyers"), "product_id"],
        ["shelf"],
        rank=row_number(),
        shelf_buyers=group_sum("buyers"),
    )
    return ranked.select(
        "shelf",
        "shelf_buyers",
        "rank",
        "product_id",
        (col("buyers") / col("shelf_buyers")).alias("shelf_share"),
        (col("buyers") / purchases.agg(count("*")).scalar()).alias("catalogue_share"),
    )


def _rank_to_page(rank: str) -> Column:
    return ceil(col(rank) / _RANKS_PER_PAGE)


def _generate_candidates(
    purchases: DataFrame, ranking: DataFrame, length: int
) -> DataFrame:
    """For each customer, score the top products of every scope they have purchased from."""
    scoped_purchases = purchases.join(
        ranking.select("product_id", "shelf", "shelf_buyers"), "product_id"
    )
    # Read one extra rank per purchase in the scope so enough candidates remain after excluding purchased products.
    customer_scopes = scoped_purchases.groupBy(PERSON_KEY, "shelf", "shelf_buyers").agg(
        count("*").alias("bought_there"), (count("*") + length).alias("depth")
    )
    # Paginate the rankings to spread a reseller's many candidates across tasks. The first page of a popular
    # scope is a hot join key, so salt each page in proportion to the number of customers that may read it.
    num_salts = ceil(col("shelf_buyers") / col("page") / _READERS_PER_COPY)
    join_keys = ["shelf", "page", "copy"]
    page_requests = (
        customer_scopes.withColumn(
            "page", explode(sequence(lit(1), _rank_to_page("depth")))
        )
        .withColumn("copy", pmod(xxhash64(PERSON_KEY), num_salts))
        .repartition(shuffle_partitions(purchases.sparkSession), *join_keys)
    )
    pages = (
        ranking.groupBy("shelf", "shelf_buyers", _rank_to_page("rank").alias("page"))
        .agg(
            collect_list(
                struct("rank", "product_id", "shelf_share", "catalogue_share")
            ).alias("entries")
        )
        .withColumn("copy", explode(sequence(lit(0), num_salts - 1)))
    )
    entries = page_requests.join(pages, join_keys).select(
        PERSON_KEY, "shelf", "bought_there", "depth", inline("entries")
    )
    seller_score = when(
        col("shelf") != _CATALOGUE, col("bought_there") * col("shelf_share")
    ).otherwise(0.0)
    return entries.where(col("rank") <= col("depth")).select(
        PERSON_KEY,
        "product_id",
        (seller_score + CATALOGUE_WEIGHT * col("catalogue_share")).alias("score"),
    )


def _select_top_unpurchased(candidates: DataFrame, length: int) -> DataFrame:
    products = candidates.groupBy(PERSON_KEY, "product_id").agg(
        F.max("score").alias("score"), bool_or("is_owned").alias("is_owned")
    )
    score_window = Window.partitionBy(PERSON_KEY).orderBy(desc("score"), "product_id")
    ranked = products.where(isnull("is_owned")).withColumn(
        "list_position", F.row_number().over(score_window)
    )
    return ranked.where(col("list_position") <= length).select(
        PERSON_KEY, "list_position", "product_id", "score"
    )


def recommend_products(
    purchases: DataFrame, ranking: DataFrame, length: int
) -> DataFrame:
    """Return the top ``length`` unpurchased products from ``ranking`` for each customer in ``purchases``."""

    def build_candidates(df: DataFrame) -> DataFrame:
        owned = df.select(PERSON_KEY, "product_id", lit(True).alias("is_owned"))
        return union_all([_generate_candidates(df, ranking, length), owned])

    return route_by_skew(
        purchases,
        [PERSON_KEY],
        ordinary=lambda df: _select_top_unpurchased(
            build_candidates(df).repartition(PERSON_KEY), length
        ),
        heavy=lambda df: _select_top_unpurchased(build_candidates(df), length),
    )


@temporary_copies()
def recommend(
    items: DataFrame, fact: DataFrame, cut_off: date, length: int, store: ModelStore
) -> DataFrame:
    """Train on purchases before ``cut_off``, save the recommendations, and count hits against later purchases."""
    orders = filter_attributable_orders(fact).select(
        "order_id", PERSON_KEY, (col("order_date") < cut_off).alias("is_earlier")
    )
    order_lines = lookup_join(
        items.where(isnotnull("product_id")), orders, ["order_id"], "inner"
    )
    purchases = materialize(
        order_lines.groupBy(PERSON_KEY, "product_id", "is_earlier").agg(
            F.min("seller_id").alias("seller_id")
        ),
        "purchases",
    )
    train_df = purchases.where("is_earlier")
    test_df = purchases.where(~col("is_earlier"))
    ranking = materialize(rank_products(train_df), "ranking")

    def count_hits(recommendations: DataFrame) -> int:
        return recommendations.join(
            test_df, [PERSON_KEY, "product_id"], "left_semi"
        ).count()

    def count_best_seller_hits() -> int:
        returning_df = lookup_join(
            train_df, test_df.select(PERSON_KEY).distinct(), [PERSON_KEY], "left_semi"
        )
        return count_hits(
            recommend_products(
                materialize(returning_df, "returning"),
                ranking.where(col("shelf") == _CATALOGUE),
                length,
            )
        )

    recommendations, best_seller_hits = run_concurrently(
        items.sparkSession,
        lambda: store.save_results(recommend_products(train_df, ranking, length)),
        count_best_seller_hits,
    )
    store.report_quality(
        {"hits": count_hits(recommendations), "best_seller_hits": best_seller_hits}
    )
    return recommendations
