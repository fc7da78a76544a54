"""Write-audit-publish quality gate that runs seven checks before new marts are published."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from tillroll.concurrency import map_concurrently
from tillroll.models.marketplace import Marketplace
from tillroll.models.marts import (
    MARTS,
    Mart,
    write_mart_drafts,
    find_missing_marts,
    refresh_marts,
)
from tillroll.operators.rows import literal_rows
from tillroll.quality import integrity
from tillroll.quality.anomalies import detect_revenue_anomalies
from tillroll.quality.column_tests import find_failing_values
from tillroll.quality.freshness import check_order_freshness, filter_stale
from tillroll.quality.suites import MART_TESTS
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

GATE_REPORT = "quality.gate_report"


class PublishBlockedError(RuntimeError):
    """Raised when a job requires marts that the quality gate has blocked from being published."""


@dataclass(frozen=True)
class AuditContext:
    """Inputs to the quality checks: the sources, the marts under audit keyed by name, and the audit time."""

    market: Marketplace
    marts: Mapping[str, DataFrame]
    as_of: datetime


@dataclass(frozen=True)
class QualityCheck:
    name: str
    action: Literal["block", "alert", "warn"]
    failing_rows: Callable[[AuditContext], DataFrame]

    @property
    def table_name(self) -> str:
        return f"quality.failed_{self.name}"


def _check_duplicate_mart_keys(audit: AuditContext) -> DataFrame:
    return find_failing_values(
        [test for test in MART_TESTS if test.kind == "unique"],
        lambda name: audit.marts[name],
    )


def _check_unknown_customers(audit: AuditContext) -> DataFrame:
    return integrity.find_orders_with_unknown_customers(
        audit.marts["fct_orders"], audit.marts["dim_customers"]
    )


def _check_orphan_payments(audit: AuditContext) -> DataFrame:
    return integrity.find_orphan_payments(audit.market.payments, audit.market.orders)


def _check_delivered_without_items(audit: AuditContext) -> DataFrame:
    return integrity.find_delivered_without_items(
        audit.market.orders, audit.market.items
    )


CHECKS = (
    QualityCheck("mart_keys_unique", "block", _check_duplicate_mart_keys),
    QualityCheck("known_customer", "block", _check_unknown_customers),
    QualityCheck("payment_has_order", "block", _check_orphan_payments),
    QualityCheck(
        "positive_payment",
        "block",
        lambda audit: integrity.find_nonpositive_payments(audit.market.payments),
    ),
    QualityCheck("delivered_has_items", "block", _check_delivered_without_items),
    QualityCheck(
        "orders_fresh",
        "alert",
        lambda audit: filter_stale(
            check_order_freshness(audit.market.orders, [audit.as_of])
        ),
    ),
    QualityCheck(
        "revenue_within_3_sigma",
        "warn",
        lambda audit: detect_revenue_anomalies(audit.marts["fct_daily_revenue"]),
    ),
)


def run_checks(audit: AuditContext, warehouse: Warehouse) -> bool:
    """Run all checks, write their failing rows and the report, and return whether the run is blocked."""

    def write_and_count_failures(check: QualityCheck) -> int:
        return (
            warehouse.table(check.table_name).replace(check.failing_rows(audit)).count()
        )

    failure_counts = dict(
        zip(
            CHECKS,
            map_concurrently(warehouse.spark, write_and_count_failures, CHECKS),
            strict=True,
        )
    )
    is_blocked = any(
        count and check.action == "block" for check, count in failure_counts.items()
    )
    report_rows = []
    for check, count in failure_counts.items():
        report_rows.append(
            (
                check.name,
                check.action,
                count,
                check.action if count else "pass",
                is_blocked,
            )
        )
        if count:
            logger.warning(
                "%s: check %s has %d failing rows in %s",
                check.action,
                check.name,
                count,
                check.table_name,
            )
    columns = ["check_name", "action", "failures", "status", "run_blocked"]
    warehouse.table(GATE_REPORT).replace(
        literal_rows(warehouse.spark, columns, report_rows).coalesce(1)
    )
    return is_blocked


def write_audit_publish(
    market: Marketplace, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Write all marts as unpublished drafts, audit them, and publish them unless a blocking check fails.

    A blocked run leaves the previously published marts unchanged. The stored report is returned either way.
    """
    drafts = write_mart_drafts(market, warehouse)
    audit = AuditContext(
        market, {mart.name: draft.read() for mart, draft in drafts.items()}, as_of
    )
    if not run_checks(audit, warehouse):
        for mart in MARTS:
            mart.publish(drafts[mart], warehouse)
    return warehouse.read(GATE_REPORT)


def ensure_marts(
    market: Marketplace, warehouse: Warehouse, marts: Collection[Mart] = MARTS
) -> None:
    """Build any of ``marts`` that are missing, or raise ``PublishBlockedError`` if the gate has blocked them."""
    missing_marts = find_missing_marts(warehouse, marts)
    report_table = warehouse.table(GATE_REPORT)
    if (
        missing_marts
        and report_table.exists()
        and report_table.read().first()["run_blocked"]
    ):
        raise PublishBlockedError(
            f"{GATE_REPORT} blocks {', '.join(mart.full_name for mart in missing_marts)}"
        )
    refresh_marts(market, warehouse, missing_marts)
