"""Declarative single-column tests. A suite scans each table once, regardless of the number of tests."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.operators.rows import literal_rows, union_all

ReadTable = Callable[[str], DataFrame]
TEST_KEY = ("table_name", "column_name", "test")


@dataclass(frozen=True)
class ColumnTest:
    table: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def unique(table: str, column: str) -> ColumnTest:
    """Define a test that counts one failure per duplicated non-null value."""
    return ColumnTest(table, column, "unique")


def not_null(table: str, column: str) -> ColumnTest:
    """Define a test that counts one failure per row with a null value."""
    return ColumnTest(table, column, "not_null")


def primary_key(table: str, column: str) -> tuple[ColumnTest, ColumnTest]:
    return unique(table, column), not_null(table, column)


def accepted_values(table: str, column: str, values: Iterable[str]) -> ColumnTest:
    """Define a test that counts one failure per distinct non-null value not in ``values``."""
    return ColumnTest(table, column, "accepted_values", accepted=tuple(values))


def relationship(
    table: str, column: str, parent_table: str, parent_column: str
) -> ColumnTest:
    """Define a test that counts one failure per row whose non-null foreign key is not in the parent table."""
    return ColumnTest(
        table, column, "relationships", parent=(parent_table, parent_column)
    )


def _build_test_metadata(spark: SparkSession, tests: Sequence[ColumnTest]) -> DataFrame:
    rows = [
        (test_id, test.table, test.column, test.kind)
        for test_id, test in enumerate(tests)
    ]
    return literal_rows(spark, ["test_id", *TEST_KEY], rows)


def _tag_failure_candidate(test_id: int, test: ColumnTest) -> Column:
    """Return a struct of the test id and column value, or null if the row cannot fail the test."""
    value = col(test.column)
    if test.kind == "not_null":
        can_fail = value.isNull()
    elif test.kind == "accepted_values":
        can_fail = ~value.isin(*test.accepted)
    else:
        can_fail = value.isNotNull()
    return when(
        can_fail,
        struct(lit(test_id).alias("test_id"), value.cast("string").alias("value")),
    )


def _find_failure_candidates(
    table: str, tests: Sequence[ColumnTest], read_table: ReadTable
) -> DataFrame:
    candidate_cols = (
        _tag_failure_candidate(test_id, test)
        for test_id, test in enumerate(tests)
        if test.table == table and not test.parent
    )
    candidates = read_table(table).select(
        inline(array(*candidate_cols)), lit(1).alias("row_count")
    )
    return candidates.where(isnotnull("test_id"))


def _find_orphan_values(
    test_id: int, test: ColumnTest, read_table: ReadTable
) -> DataFrame:
    parent_table, parent_column = test.parent
    child_keys = (
        read_table(test.table)
        .groupBy(col(test.column).alias("value"))
        .agg(count("*").alias("row_count"))
    )
    parent_keys = (
        read_table(parent_table).select(col(parent_column).alias("value")).distinct()
    )
    orphan_keys = child_keys.where(isnotnull("value")).join(
        parent_keys, "value", "left_anti"
    )
    return orphan_keys.select(
        lit(test_id).alias("test_id"), col("value").cast("string"), "row_count"
    )


def find_failing_values(
    tests: Sequence[ColumnTest], read_table: ReadTable
) -> DataFrame:
    """Return each value that fails a test, cast to string, with its row count."""
    tables_to_scan = dict.fromkeys(test.table for test in tests if not test.parent)
    candidates = union_all(
        [
            *(
                _find_failure_candidates(table, tests, read_table)
                for table in tables_to_scan
            ),
            *(
                _find_orphan_values(test_id, test, read_table)
                for test_id, test in enumerate(tests)
                if test.parent
            ),
        ]
    )
    value_counts = candidates.groupBy("test_id", "value").agg(
        F.sum("row_count").alias("row_count")
    )
    enriched_df = value_counts.join(
        broadcast(_build_test_metadata(candidates.sparkSession, tests)), "test_id"
    )
    return enriched_df.where((col("test") != "unique") | (col("row_count") > 1)).select(
        *TEST_KEY, "value", "row_count"
    )


def run_suite(tests: Sequence[ColumnTest], read_table: ReadTable) -> DataFrame:
    """Return one row per test, including passing tests, with its failure count and status."""
    failing_values = find_failing_values(tests, read_table)
    is_row_level = col("test").isin("not_null", "relationships")
    failures = failing_values.select(
        *TEST_KEY, when(is_row_level, col("row_count")).otherwise(1).alias("failures")
    )
    all_tests = _build_test_metadata(failing_values.sparkSession, tests).select(
        *TEST_KEY, lit(0).alias("failures")
    )
    totals = (
        failures.unionByName(all_tests)
        .groupBy(*TEST_KEY)
        .agg(F.sum("failures").alias("failures"))
    )
    return totals.withColumn(
        "status", when(col("failures") == 0, "pass").otherwise("fail")
    )
