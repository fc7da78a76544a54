"""Physical plan properties that matter at scale but cannot be verified from small result sets."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import LARGE_DATA_CONF, executed_plan, collect_records, settings
from tillroll.models.marketplace import Marketplace
from tillroll.operators import joins, pagerank
from tillroll.operators.ordered_scan import block_scan, row_number
from tillroll.storage.scratch import materialize


@pytest.fixture
def market(spark, data_dir):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield Marketplace.from_folder(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def scanned_tables(plan):
    return sorted(re.findall(r"/raw_(\w+)\.parquet", plan))


@pytest.mark.parametrize(
    "model",
    [
        "order_fact",
        "daily_revenue",
        "customer_dimension",
        "product_dimension",
        "payment_operations",
        "payment_history",
    ],
)
def test_models_avoid_cross_joins_single_partitions_and_python_udfs(
    market, plan_of, model
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas",
        plan_of(getattr(market, model)),
    )


def test_order_enrichment_broadcasts_only_daily_rates(market, plan_of):
    assert re.findall(
        r"BroadcastHashJoin \[([a-z_]+)", plan_of(market.enriched_orders)
    ) == ["rate_date"]


def test_batch_filters_detail_tables_before_shuffle_regardless_of_size(
    market, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert (
        plan_of(market.for_batch(market.raw("raw_orders")).order_fact).count(
            "LeftSemi, BuildRight"
        )
        == 3
    )


def test_order_enrichment_uses_skew_join_for_hot_customer_key(spark, market):
    skewed_key_expr = "string(if(id % 3 = 0, 0, id)) AS customer_id"
    orders = spark.range(60_000).selectExpr(
        "md5(string(id)) AS order_id", skewed_key_expr
    )
    accounts = spark.range(60_000).selectExpr(
        "string(id) AS customer_id", "string(id) AS customer_unique_id"
    )
    skewed_market = market.with_raw(
        raw_orders=orders.to(market.raw("raw_orders").schema),
        raw_customers=accounts.to(market.raw("raw_customers").schema),
    )
    small_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, small_skew_conf):
        assert "skew=true" in executed_plan(
            skewed_market.enriched_orders.select("order_id", "customer_unique_id")
        )


def test_block_scan_distributes_large_group_evenly_across_partitions(spark, market):
    df = spark.range(40_000).withColumn("group", lit("hot"))
    scanned = block_scan(df, ["id"], ["group"], place=row_number()).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(row["task"] for row in collect_records(scanned))
    assert len(rows_per_task) == 8
    assert max(rows_per_task.values()) < 1.5 * 40_000 / 8


def test_pagerank_iteration_shuffles_scores_and_sums_but_not_edges(spark, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        if label == "scores":
            plans.append(executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(pagerank, "materialize", materialize_spy)
    pagerank.pagerank(
        spark.range(100).selectExpr("id DIV 2 AS group", "(id + 1) DIV 2 AS member"),
        tolerance=0.9,
    )
    final_plan = plans[0].partition("\n+- == Initial Plan ==")[0]
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\), ENSURE", re.sub(r"#\d+L?", "", final_plan)
    )
    assert shuffle_keys == [
        "node",
        "group, slice",
        "group, group_slices",
        "node, slice",
    ]
