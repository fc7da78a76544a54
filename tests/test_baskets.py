"""Compare basket analysis with brute-force results, with and without baskets too large to expand into pairs."""

import random

import pytest

from tests import brute_force
from tests.samples import make_item
from tests.support import assert_matches_sql, collect_by_key
from tillroll.baskets import baskets, jobs
from tillroll.models.marketplace import Marketplace
from tillroll.operators import cooccurrence


@pytest.fixture
def lines():
    """Return order lines for small baskets with a hot product, four overlapping large baskets, a chain and an isolated product."""
    rng = random.Random(3)
    product_pool = [0] * 70 + list(range(200))
    small_basket_lines = [
        (f"o{rng.randrange(150)}", f"p{rng.choice(product_pool)}") for _ in range(450)
    ]
    large_basket_lines = [
        (f"large{size}", f"p{index}")
        for size in (60, 40, 30, 12)
        for index in rng.sample(range(150), size)
    ]
    chain_lines = [
        (f"chain{edge}{suffix}", f"c{edge + offset}")
        for edge in range(12)
        for suffix in "ab"
        for offset in (0, 1)
    ]
    return [*small_basket_lines, *large_basket_lines, *chain_lines, ("single", "alone")]


@pytest.fixture(
    params=[None, 20, 3],
    ids=["expanded", "three kept in bulk", "over seventy kept in bulk"],
)
def folder(request, lines, make_input, monkeypatch):
    if request.param:
        monkeypatch.setattr(cooccurrence, "TILE_SIZE", 8)
        monkeypatch.setattr(baskets, "BULK_FROM_PRODUCTS", request.param)
    return make_input(
        raw_order_items=[
            make_item(*line)
            for line in [*lines, *lines[:20], (None, "stray"), ("o1", None)]
        ]
    )


def test_pair_affinity_matches_reference_sql(spark, folder):
    assert_matches_sql(
        jobs.product_pair_affinity(spark, folder), "product_pair_affinity", folder
    )


def test_connected_components_match_brute_force(spark, folder, lines):
    edges = [
        pair
        for pair, shared_count in brute_force.count_shared_groups(lines).items()
        if shared_count >= 2
    ]
    components = brute_force.components({product for _, product in lines}, edges)
    assert collect_by_key(
        jobs.copurchase_components(spark, folder),
        "product_id",
        "family_id",
        "family_size",
    ) == {
        product: (min(component), len(component))
        for product, component in components.items()
    }


def test_pagerank_matches_brute_force(spark, folder, lines):
    weights = brute_force.count_shared_groups(lines)
    scores = brute_force.pagerank({product for _, product in lines}, weights)
    assert collect_by_key(
        jobs.copurchase_rank(spark, folder), "product_id", "neighbours", "rank_score"
    ) == {
        product: (
            sum(product in pair for pair in weights),
            pytest.approx(score, rel=5e-4),
        )
        for product, score in scores.items()
    }


def test_bulk_order_is_counted_without_pair_expansion(spark, make_input):
    bulk_items = [make_item("wholesale", f"p{index}") for index in range(100_000)]
    input_dir = make_input(
        raw_order_items=[
            *bulk_items,
            make_item("o1", "p1"),
            make_item("o1", "p2"),
            make_item("o1", "other"),
        ]
    )
    order_baskets = baskets.Baskets(
        baskets.build_basket_contents(Marketplace.from_folder(spark, input_dir).items)
    )
    assert order_baskets.ordinary_pairs().count() == 3
    assert collect_by_key(order_baskets.repeated_pairs(), "low", "high", "shared") == {
        "p1": ("p2", 2)
    }
    degree_histogram = collect_by_key(
        order_baskets.neighbour_counts().groupBy("neighbours").count(),
        "neighbours",
        "count",
    )
    assert degree_histogram == {2: 1, 99_999: 99_998, 100_000: 2}


def test_many_bulk_orders_are_not_expanded_into_pairs(spark):
    overlapping_df = spark.range(100 * 2000).selectExpr(
        "id DIV 2000 AS group", "id - id DIV 2000 * 2 AS member"
    )
    order_baskets = baskets.Baskets(overlapping_df)
    assert order_baskets.ordinary_pairs().isEmpty()
    assert order_baskets.repeated_pairs().count() == 99
