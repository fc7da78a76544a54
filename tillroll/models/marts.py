"""Definitions of the six marts: storage location, primary key and control total column."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, current_timestamp, lit

from tillroll.concurrency import map_concurrently, run_concurrently
from tillroll.models.marketplace import Marketplace
from tillroll.models.orders import PAID_BY_TYPE, PERSON_KEY
from tillroll.storage.scratch import materialize, temporary_copies
from tillroll.storage.table import StagedVersion, Table
from tillroll.storage.warehouse import Warehouse

UPDATED_AT = "updated_at"
LOADED_IN_RUN = "loaded_in_run"


def with_updated_at(df: DataFrame) -> DataFrame:
    return df.withColumn(UPDATED_AT, current_timestamp())


@dataclass(frozen=True)
class Mart:
    """A mart definition. ``model`` names the ``Marketplace`` property that builds it.

    An ``incremental`` mart also records the run that wrote each row; a full refresh is run 1.
    If ``is_ordered`` is set, the mart is sorted by its key when read or exported.
    """

    schema: str
    name: str
    key: str
    control_amount: str
    model: str
    partition_by: str | None = None
    depends_on: tuple["Mart", ...] = ()
    incremental: bool = False
    is_ordered: bool = False

    @property
    def full_name(self) -> str:
        return f"{self.schema}.{self.name}"

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.full_name, [self.key], self.partition_by)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the published mart without its audit columns."""
        df = self.table(warehouse).read().drop(UPDATED_AT, LOADED_IN_RUN)
        return df.orderBy(asc_nulls_last(self.key)) if self.is_ordered else df

    def build(self, marketplace: Marketplace, run_number: int = 1) -> DataFrame:
        """Build the mart, including its audit columns."""
        df = with_updated_at(getattr(marketplace, self.model))
        return df.withColumn(LOADED_IN_RUN, lit(run_number)) if self.incremental else df

    def draft(
        self, marketplace: Marketplace, warehouse: Warehouse, run_number: int = 1
    ) -> StagedVersion:
        """Build the full mart and write it as a staged version, without publishing it."""
        with temporary_copies():
            return self.table(warehouse).draft_replace(
                self.build(marketplace, run_number)
            )

    def publish(self, draft: StagedVersion, warehouse: Warehouse) -> None:
        draft.publish()
        warehouse.expose(self.full_name)


ORDER_FACT = Mart(
    "core",
    "fct_orders",
    key="order_id",
    control_amount="order_total_usd",
    model="order_fact",
    partition_by="order_month",
    incremental=True,
)
DAILY_REVENUE = Mart(
    "core",
    "fct_daily_revenue",
    key="order_date",
    control_amount="gross_revenue_usd",
    model="daily_revenue",
    depends_on=(ORDER_FACT,),
    is_ordered=True,
)
CUSTOMER_DIMENSION = Mart(
    "core",
    "dim_customers",
    key=PERSON_KEY,
    control_amount="lifetime_value_usd",
    model="customer_dimension",
)
PRODUCT_DIMENSION = Mart(
    "core",
    "dim_products",
    key="product_id",
    control_amount="total_revenue",
    model="product_dimension",
)
PAYMENT_OPERATIONS = Mart(
    "finance",
    "fct_payment_operations",
    key="order_id",
    control_amount="transaction_value_usd",
    model="payment_operations",
    partition_by="transaction_month",
)
CUSTOMER_KPIS = Mart(
    "finance",
    "fct_customer_kpis",
    key=PERSON_KEY,
    control_amount="clv_usd",
    model="customer_kpis",
)

MARTS = (
    ORDER_FACT,
    DAILY_REVENUE,
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    PAYMENT_OPERATIONS,
    CUSTOMER_KPIS,
)


def load_marketplace(spark: SparkSession, input_dir: str) -> Marketplace:
    """Load the models for an input directory. If it is a warehouse, reuse its published marts."""
    warehouse = Warehouse(spark, input_dir)
    published = {
        mart.model: mart.read(warehouse)
        for mart in MARTS
        if mart.table(warehouse).exists()
    }
    if CUSTOMER_KPIS.model in published:
        published["personal_kpis"] = published["personal_kpis_with_payment_type"] = (
            published[CUSTOMER_KPIS.model]
        )
    return Marketplace.from_folder(spark, input_dir).using(**published)


def resolve_dependencies(names: Collection[str]) -> list[Mart]:
    """Return the named marts and their dependencies, in build order."""
    unknown = set(names) - {mart.name for mart in MARTS}
    if unknown:
        raise ValueError(f"Unknown marts: {', '.join(sorted(unknown))}")
    required = {
        dependency
        for mart in MARTS
        if mart.name in names
        for dependency in (mart, *mart.depends_on)
    }
    return [mart for mart in MARTS if mart in required]


def write_mart_drafts(
    marketplace: Marketplace,
    warehouse: Warehouse,
    marts: Collection[Mart] = MARTS,
    on_written: Callable[[Mart, StagedVersion], None] = lambda mart, draft: None,
) -> dict[Mart, StagedVersion]:
    """Write mart drafts concurrently, and call ``on_written`` as each one completes.

    The enriched orders are computed once and shared, and the daily mart reads the staged order fact.
    """
    drafts = {}
    fact_marts = (
        [DAILY_REVENUE] if DAILY_REVENUE in marts and ORDER_FACT in marts else []
    )
    product_marts = [mart for mart in marts if mart is PRODUCT_DIMENSION]
    order_marts = [mart for mart in marts if mart not in fact_marts + product_marts]

    def write(mart_group: list[Mart], source: Marketplace) -> None:
        def write_mart(mart: Mart) -> None:
            drafts[mart] = mart.draft(source, warehouse)
            on_written(mart, drafts[mart])
            if mart is ORDER_FACT and fact_marts:
                write(fact_marts, source.using(order_fact=drafts[mart].read()))

        map_concurrently(warehouse.spark, write_mart, mart_group)

    def build_shared_source() -> Marketplace:
        # The payment operations mart alone reads the orders twice, the second time for monthly totals.
        if len(order_marts) < 2 and PAYMENT_OPERATIONS not in order_marts:
            return marketplace
        if CUSTOMER_KPIS not in order_marts:
            return marketplace.using(
                enriched_orders=materialize(
                    marketplace.enriched_orders, "enriched-orders"
                )
            )
        enriched = materialize(marketplace.orders_with_payment_types, "enriched-orders")
        return marketplace.using(
            orders_with_payment_types=enriched,
            enriched_orders=enriched.drop(PAID_BY_TYPE),
        )

    with temporary_copies():
        run_concurrently(
            warehouse.spark,
            lambda: write(order_marts, build_shared_source()),
            lambda: write(product_marts, marketplace),
        )
    return drafts


def refresh_marts(
    marketplace: Marketplace, warehouse: Warehouse, marts: Collection[Mart] = MARTS
) -> None:
    """Fully refresh the marts, publishing each as soon as it is written."""
    write_mart_drafts(
        marketplace,
        warehouse,
        marts,
        lambda mart, draft: mart.publish(draft, warehouse),
    )


def find_missing_marts(
    warehouse: Warehouse, marts: Collection[Mart] = MARTS
) -> list[Mart]:
    """Return the ``marts`` that do not exist in the warehouse yet."""
    return [mart for mart in marts if not mart.table(warehouse).exists()]
