"""End-to-end pipeline that produces raw tables, marts, test results and exports.

The inputs are CSV files and exchange rates, supplied either as a prepared table or as raw responses.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillroll.concurrency import map_concurrently
from tillroll.fx.store import write_rate_seed
from tillroll.ingest.delivery import LINE_TABLE, csv_pattern, read_delivery
from tillroll.ingest.raw_tables import load_delivery, load_seeds
from tillroll.models.marketplace import Marketplace
from tillroll.models.marts import MARTS
from tillroll.operators.rows import union_all
from tillroll.plans import export
from tillroll.plans.full_refresh import build_unfinished_marts, expose_staging, manifest
from tillroll.plans.run_log import BLOCKED, SUCCEEDED, RunLog, get_run_journal
from tillroll.quality import gate, suites
from tillroll.sources.folder import InputFolder
from tillroll.sources.schemas import RATE_TABLE, SCHEMAS, raw_table_name
from tillroll.storage import files
from tillroll.storage.warehouse import Warehouse

PLAN = "end_to_end"


def run_end_to_end(
    source: InputFolder, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Run all unfinished steps, record the run status, and return a summary of each mart.

    Test failures mark the run as blocked without aborting it, so all failures are reported together.
    """
    run_log = RunLog(
        warehouse, PLAN, {"as_of": as_of.isoformat(), **_fingerprint_inputs(source)}
    )

    def run_steps_concurrently(steps: dict) -> None:
        map_concurrently(
            warehouse.spark, lambda name: run_log.step(name, steps[name]), steps
        )

    warehouse_source = InputFolder(warehouse.spark, warehouse.folder)
    market = Marketplace(warehouse_source.read, as_of.date())
    run_steps_concurrently(
        {
            "seeds": lambda: _load_seeds(source, warehouse),
            "raw tables": lambda: load_delivery(
                read_delivery(source), warehouse, one_row_per_id=True
            ),
        }
    )
    run_steps_concurrently(
        {
            "staging views": lambda: expose_staging(warehouse_source, warehouse),
            "source tests": lambda: suites.run_source_tests(market, warehouse),
            "staging tests": lambda: suites.run_staging_tests(market, warehouse),
            "marts": lambda: build_unfinished_marts(market, warehouse, run_log),
        }
    )
    audit = gate.AuditContext(
        market, {mart.name: mart.read(warehouse) for mart in MARTS}, as_of
    )
    run_steps_concurrently(
        {
            "mart tests": lambda: suites.run_mart_tests(warehouse),
            "business rules": lambda: gate.run_checks(audit, warehouse),
            **{
                f"export {mart.name}": partial(export.export_mart, mart, warehouse)
                for mart in export.DASHBOARD_MARTS
            },
        }
    )
    run_log.close(BLOCKED if _has_blocking_failure(warehouse) else SUCCEEDED)
    return _summarize_marts(warehouse)


def was_blocked(warehouse: Warehouse) -> bool:
    """Return whether the last run ended with a failed test or blocking check."""
    return (get_run_journal(warehouse, PLAN).latest() or {}).get("status") == BLOCKED


def _fingerprint_inputs(source: InputFolder) -> dict[str, list[int]]:
    paths = (
        csv_pattern(source),
        source.path(LINE_TABLE),
        source.path("fx_rate_responses"),
    )
    return {
        path: files.compute_fingerprint(source.spark, path)
        for path in paths
        if files.glob_paths(source.spark, path)
    }


def _load_seeds(source: InputFolder, warehouse: Warehouse) -> None:
    """Refresh the exchange rate seed if responses are available, then load the seed tables.

    An empty rate table is created if none exists after loading.
    """
    if source.has("fx_rate_responses"):
        write_rate_seed(source.read("fx_rate_responses"), warehouse)
    load_seeds(source, warehouse)
    rate_table = warehouse.table(raw_table_name(RATE_TABLE))
    if not rate_table.exists():
        rate_table.replace(
            warehouse.spark.sql(files.empty_select_sql(SCHEMAS[RATE_TABLE]))
        )


def _has_blocking_failure(warehouse: Warehouse) -> bool:
    result_tables = (
        suites.SOURCE_RESULTS,
        suites.STAGING_RESULTS,
        suites.MART_RESULTS,
        gate.GATE_REPORT,
    )
    statuses = union_all(
        warehouse.read(name).select("status") for name in result_tables
    )
    return statuses.where(col("status").isin("fail", "block")).count() > 0


def _summarize_marts(warehouse: Warehouse) -> DataFrame:
    tests_by_mart = warehouse.read(suites.MART_RESULTS).groupBy(
        col("table_name").alias("mart")
    )
    failure_counts = tests_by_mart.agg(
        count_if(col("status") == "fail").alias("failed_tests")
    )
    export_counts = export.build_export_report(warehouse).select(
        "mart", col("row_count").alias("exported_rows")
    )
    mart_totals = manifest(warehouse).select("mart", "row_count", "control_total")
    return mart_totals.join(failure_counts, "mart").join(export_counts, "mart", "left")
