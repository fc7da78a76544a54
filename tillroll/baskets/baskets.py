"""Basket co-occurrence analysis that avoids pair explosion on bulk orders. A basket is an order's distinct products.

A wholesale order of 100,000 products yields five billion pairs, so bulk baskets are not expanded directly, however
many there are. Each product instead gets a ``signature``, the list of bulk baskets containing it, and intersecting
two signatures gives the shared bulk baskets. Regular baskets are counted pairwise. Both methods are exact.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    negative,
    posexplode,
    shiftright,
    size,
    sort_array,
    zeroifnull,
)

from tillroll.operators.components import symmetrize_edges
from tillroll.operators.cooccurrence import (
    count_cooccurrences,
    count_small_group_cooccurrences,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered_scan import block_scan, row_number
from tillroll.operators.rows import union_all
from tillroll.storage.scratch import materialize

BULK_FROM_PRODUCTS = 256


def build_basket_contents(items: DataFrame) -> DataFrame:
    """Materialize one row per basket (``group``) and product (``member``)."""
    line_items = items.select(
        col("order_id").alias("group"), col("product_id").alias("member")
    )
    return materialize(line_items.dropna().distinct(), "baskets")


def count_baskets_per_product(contents: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each ``product_id``."""
    return contents.groupBy(col("member").alias("product_id")).agg(
        count("*").alias("baskets")
    )


def drop_single_basket_products(contents: DataFrame) -> DataFrame:
    """Drop products that appear in only one basket, since they cannot be part of a repeated pair."""
    recurring = (
        count_baskets_per_product(contents)
        .where(col("baskets") > 1)
        .select(col("product_id").alias("member"))
    )
    return materialize(
        lookup_join(contents, recurring, ["member"], "left_semi"), "recurring-products"
    )


class Baskets:
    def __init__(self, contents: DataFrame):
        self._contents = contents
        basket_sizes = contents.groupBy("group").agg(count("*").alias("size"))
        self._bulk = materialize(
            basket_sizes.where(col("size") >= BULK_FROM_PRODUCTS), "bulk-baskets"
        )
        self._has_bulk = not self._bulk.isEmpty()

    def ordinary_pairs(self) -> DataFrame:
        """Return product pairs (``low``, ``high``) with their count of ``shared`` non-bulk baskets."""
        return count_small_group_cooccurrences(
            self._contents.join(self._bulk, "group", "left_anti")
        )

    def repeated_pairs(self) -> DataFrame:
        """Return all product pairs (``low``, ``high``) with at least two ``shared`` baskets."""
        if not self._has_bulk:
            return self._repeated(self.ordinary_pairs())
        # Each product's largest basket can be skipped: a pair sharing two bulk baskets still matches on the smaller.
        signature_tail = F.slice("signature", 2, size("signature"))
        candidates = count_cooccurrences(
            self._signatures.select("member", explode(signature_tail).alias("group"))
        )
        pairs = self.ordinary_pairs().union(candidates.withColumn("shared", lit(0)))
        return self._repeated(
            pairs.groupBy("low", "high").agg(F.sum("shared").alias("shared"))
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of the repeated pairs that preserves the connected components.

        Products common to two bulk baskets form a clique, which is replaced with a star graph.
        """
        edges = self._repeated(self.ordinary_pairs()).select("low", "high")
        if not self._has_bulk:
            return edges
        exploded = self._signatures.select(
            "*", posexplode("signature").alias("place", "one")
        )
        overlaps = exploded.select(
            "member",
            "one",
            explode(F.slice("signature", 1, col("place"))).alias("other"),
        )
        centres = overlaps.groupBy("one", "other").agg(F.min("member").alias("centre"))
        return edges.union(
            lookup_join(overlaps, centres, ["one", "other"])
            .select("centre", "member")
            .distinct()
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` of each ``product_id`` that shares a basket with another product."""
        pairs, partial_counts = self.ordinary_pairs(), []
        if self._has_bulk:
            pairs = self._with_bulk_shared(pairs).where(col("bulk_shared") == 0)
            bulk_products = lookup_join(
                self._signatures, self._reach_of_signatures(), ["signature"]
            )
            partial_counts.append(
                bulk_products.select(
                    col("member").alias("node"), (col("reach") - 1).alias("neighbours")
                )
            )
        partial_counts.append(
            symmetrize_edges(pairs).select("node", lit(1).alias("neighbours"))
        )
        return (
            union_all(partial_counts)
            .groupBy(col("node").alias("product_id"))
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    @cached_property
    def _signatures(self) -> DataFrame:
        """The ``signature`` of each ``member`` of a bulk basket. Baskets are numbered by descending size."""
        ranked_baskets = block_scan(
            self._bulk, [negative("size"), "group"], number=row_number()
        )
        by_product = lookup_join(
            self._contents, ranked_baskets, ["group"], "inner"
        ).groupBy("member")
        return materialize(
            by_product.agg(sort_array(collect_list("number")).alias("signature")),
            "signatures",
        )

    def _reach_of_signatures(self) -> DataFrame:
        """Count the distinct products (``reach``) across the baskets of each ``signature``.

        Baskets are encoded as bitmaps with 64 products per word. Numbering products by signature keeps them dense.
        """
        indexed = block_scan(
            self._signatures, ["signature", "member"], number=row_number()
        )
        word_indexed = indexed.withColumns(
            {"word": shiftright("number", 6), "basket": explode("signature")}
        )
        bitmaps = word_indexed.groupBy("basket", "word").agg(
            expr("bit_or(shiftleft(1L, int(number & 63))) AS bits")
        )
        signature_baskets = (
            self._signatures.select("signature")
            .distinct()
            .withColumn("basket", explode("signature"))
        )
        unions = (
            signature_baskets.join(bitmaps, "basket")
            .groupBy("signature", "word")
            .agg(bit_or("bits").alias("bits"))
        )
        return unions.groupBy("signature").agg(F.sum(bit_count("bits")).alias("reach"))

    def _with_bulk_shared(self, pairs: DataFrame) -> DataFrame:
        for side in ("low", "high"):
            pairs = lookup_join(
                pairs, self._signatures.toDF(side, f"{side}_signature"), [side]
            )
        bulk_count = zeroifnull(
            array_size(array_intersect("low_signature", "high_signature"))
        )
        return pairs.select("low", "high", "shared", bulk_count.alias("bulk_shared"))

    def _repeated(self, pairs: DataFrame) -> DataFrame:
        """Add shared bulk baskets to each pair's count and keep pairs with a total of at least two."""
        if self._has_bulk:
            total = col("shared") + col("bulk_shared")
            pairs = self._with_bulk_shared(pairs).select(
                "low", "high", total.alias("shared")
            )
        return pairs.where(col("shared") >= 2)
