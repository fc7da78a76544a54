"""Tests for shared operators against brute-force results, using data with a hot key, nulls and ties."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    collect_by_key,
    make_dataframe,
    collect_records,
    settings,
    values,
)
from tillroll.operators import cooccurrence, joins, ordered_scan, skew
from tillroll.operators.calendar import forward_fill
from tillroll.operators.components import connected_components
from tillroll.operators.pagerank import pagerank
from tillroll.operators.percentiles import exact_percentiles
from tillroll.operators.rows import latest_per_key


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize(
    "heavy_from", [1, 100, 10_000], ids=["all heavy", "two heavy", "none heavy"]
)
def test_ordered_scans_match_brute_force(spark, chance, monkeypatch, heavy_from):
    monkeypatch.setattr(skew, "HEAVY_FROM_ROWS", heavy_from)
    rows = [
        (
            row_id,
            chance.choice(["hot", None, f"g{chance.randrange(40)}"]),
            chance.choice([None, *range(-3, 9)]),
        )
        for row_id in range(600)
    ]
    groups, expected = defaultdict(dict), {}
    for row_id, group, value in rows:
        groups[group][row_id] = value
    for members in groups.values():
        series = list(members.values())
        running_sums = list(
            accumulate(
                series,
                lambda total, value: total if value is None else (total or 0) + value,
            )
        )
        padded = [None, *series, None]
        for i, row_id in enumerate(members):
            expected[row_id] = (
                i + 1,
                running_sums[i],
                running_sums[-1],
                padded[i],
                padded[i + 2],
            )

    scans = {
        "place": ordered_scan.row_number(),
        "so_far": ordered_scan.running_sum("value"),
        "total": ordered_scan.group_sum("value"),
        "before": ordered_scan.lag("value"),
        "after": ordered_scan.lead("value"),
    }
    chance.shuffle(rows)
    with settings(spark, LARGE_DATA_CONF):
        scanned_df = ordered_scan.scan_groups(
            make_dataframe(spark, "number int, group string, value int", rows),
            ["group"],
            lambda df, scan: scan(df, ["number"], **scans),
        )
        assert collect_by_key(scanned_df, "number", *scans) == expected


def test_all_keys_at_or_above_threshold_are_routed_as_skewed(spark, monkeypatch):
    def flag_skewed_rows(df):
        regular_fn, skewed_fn = (
            lambda subset_df, flag=flag: subset_df.withColumn("heavy", lit(flag))
            for flag in (False, True)
        )
        return skew.route_by_skew(df, ["key"], regular_fn, skewed_fn)

    df = make_dataframe(
        spark,
        "key string",
        [(key,) for key in ["a"] * 9 + [None] * 7 + ["b"] * 5 + ["c"] * 4],
    )
    assert values(flag_skewed_rows(df), "heavy") == [False] * 25
    monkeypatch.setattr(skew, "HEAVY_FROM_ROWS", 5)
    assert values(flag_skewed_rows(df).where("NOT heavy"), "key") == ["c"] * 4
    assert (
        flag_skewed_rows(spark.range(60_000).selectExpr("id % 12000 AS key"))
        .where("heavy")
        .count()
        == 60_000
    )


@pytest.mark.parametrize(
    ("words", "most_passing"), [(joins._BLOOM_WORDS, 1_001), (200, 2_000), (1, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(joins, "_BLOOM_WORDS", words)
    df = spark.range(50_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    candidate_ids = values(
        joins.apply_bloom_filter(df, df.where("id < 1000").select("key")), "id"
    )
    assert candidate_ids[:1000] == list(range(1000))
    assert len(candidate_ids) <= most_passing


def test_exact_percentiles_match_linear_interpolation(spark, chance):
    cents = {
        "spread": [
            chance.randrange(-(10**17), 10**17) // 10 ** chance.randrange(17)
            for _ in range(700)
        ],
        "narrow": [chance.randrange(100_000, 100_050) for _ in range(300)],
        "mostly zero": [0] * 200 + [chance.randrange(9999) for _ in range(37)],
        None: [1234],
    }
    amounts = {
        group: sorted(Decimal(value).scaleb(-2) for value in series)
        for group, series in cents.items()
    }
    quantiles = {
        "lowest": Decimal(0),
        "p25": Decimal("0.25"),
        "p90": Decimal("0.9"),
        "highest": Decimal(1),
    }

    def interpolate_percentile(series, quantile):
        position = quantile * (len(series) - 1)
        lower = series[math.floor(position)]
        upper = series[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    rows = [
        (group, amount)
        for group, series in amounts.items()
        for amount in [*series, None]
    ]
    df = make_dataframe(spark, "group string, amount decimal(18,2)", rows)
    percentiles_df = exact_percentiles(df, "amount", quantiles, ["group"])
    assert collect_by_key(percentiles_df, "group", "value_count", *quantiles) == {
        group: (
            len(series),
            *(
                interpolate_percentile(series, quantile)
                for quantile in quantiles.values()
            ),
        )
        for group, series in amounts.items()
    }


def test_forward_fill_fills_each_group_within_bounds(spark):
    rows = [("a", "2018-02-01"), ("a", "2018-04-01"), ("b", "2018-05-01")]
    start = lit(date(2018, 1, 1))
    end = lit(date(2018, 5, 1))
    df = make_dataframe(spark, "group string, month date", rows)
    filled_df = forward_fill(df, "month", "filled", "month", ["group"], start, end)
    months = [
        (group, source_date.month)
        for group, _, source_date in values(filled_df, "group", "filled", "month")
    ]
    assert months == [("a", 2)] * 3 + [("a", 4)] * 2 + [("b", 5)] * 5


def test_latest_per_key_keeps_all_columns_of_latest_row(spark):
    versions = [("old", "a", 1), (None, "a", 2), ("x", None, None)]
    df = make_dataframe(spark, "value string, key string, version int", versions)
    assert values(latest_per_key(df, ["key"], ["version"]), *df.columns) == [
        ("x", None, None),
        (None, "a", 2),
    ]


def test_null_keys_match_only_in_the_null_safe_join(spark):
    fact_df = make_dataframe(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = make_dataframe(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_by_key(
        joins.lookup_join(fact_df, lookup_df, ["key"]), "key", "value"
    ) == {"a": 1, "b": None, None: None}
    assert collect_by_key(
        joins.null_safe_join(fact_df, lookup_df, ["key"]), "key", "value"
    ) == {"a": 1, "b": None, None: 2}


def test_fits_broadcast_measures_bytes_and_not_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(
        make_dataframe(spark, "id string", [("short",), (None,)] * 50)
    )
    assert not joins.fits_broadcast(
        make_dataframe(spark, "id string", [("long" * 5000,)])
    )


def test_cooccurrences_are_counted_once_across_tiles(spark, chance, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_SIZE", 5)
    memberships = {
        (chance.choice([0, chance.randrange(30)]), chance.randrange(60))
        for _ in range(300)
    }
    counts_df = cooccurrence.count_cooccurrences(
        make_dataframe(spark, "group int, member int", memberships)
    )
    expected = brute_force.count_shared_groups(memberships)
    assert values(counts_df, "low", "high", "shared") == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    edges = {(node, node + 1) for node in range(300)} | {
        (1000, leaf) for leaf in range(1001, 1200)
    }
    edges |= {tuple(sorted(chance.sample(range(2000, 2200), 2))) for _ in range(120)}
    nodes_by_component = defaultdict(set)
    for row in collect_records(
        connected_components(make_dataframe(spark, "low int, high int", edges))
    ):
        nodes_by_component[row["component"]].add(row["node"])
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert {
        node: members for members in nodes_by_component.values() for node in members
    } == expected


def test_pagerank_is_within_tolerance_on_hub_chain_and_cliques(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_FROM_ROWS", 30)
    monkeypatch.setattr("tillroll.operators.pagerank._LINKS_PER_TASK", 30)
    edges = Counter({(0, leaf): 1 + leaf % 3 for leaf in range(1, 80)})
    edges.update((node, node + 1) for node in range(79, 110))
    edges[200, 201] = 1000
    cliques = [(0, member) for member in range(60, 100)] + [
        (1, member) for member in range(95, 130)
    ]
    pairs = [pair for pair, weight in edges.items() for _ in range(weight)]
    pair_memberships = [
        (group, member) for group, pair in enumerate(pairs, 2) for member in pair
    ]
    ranks_df = pagerank(
        make_dataframe(
            spark,
            "group int, member bigint",
            [*cliques, *pair_memberships, (-1, 0), (-2, 999)],
        )
    )
    weights = edges + brute_force.count_shared_groups(cliques)
    expected = brute_force.pagerank(
        {node for pair in weights for node in pair}, weights
    )
    scaled_scores = {
        node: score * (1 - 0.85)
        for node, score in collect_by_key(ranks_df, "node", "score").items()
    }
    assert scaled_scores == pytest.approx(expected, rel=5e-4)
